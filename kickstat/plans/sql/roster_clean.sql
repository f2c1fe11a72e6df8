-- One typed row per player per match.
-- DuckDB SQL over the stored tables registered as views under their names.
SELECT match_id, id,
       MIN(CAST(TRY_CAST(match_date AS TIMESTAMP) AS DATE)) AS match_date,
       MIN(team) AS team,
       MIN(h_a) AS h_a,
       MIN(player_id) AS player_id,
       MIN(player) AS player,
       MIN(team_id) AS team_id,
       MIN(position) AS position,
       MIN(league) AS league,
       MIN(season) AS season,
       TRY_CAST(MAX(CASE WHEN regexp_full_match(trim(time), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(time) AS DOUBLE) END) AS INTEGER) AS time,
       MAX(CASE WHEN regexp_full_match(trim(goals), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(goals) AS DOUBLE) END) AS goals,
       MAX(CASE WHEN regexp_full_match(trim(own_goals), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(own_goals) AS DOUBLE) END) AS own_goals,
       MAX(CASE WHEN regexp_full_match(trim(shots), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(shots) AS DOUBLE) END) AS shots,
       MAX(CASE WHEN regexp_full_match(trim("xG"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xG") AS DOUBLE) END) AS xg,
       MAX(CASE WHEN regexp_full_match(trim(key_passes), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(key_passes) AS DOUBLE) END) AS key_passes,
       MAX(CASE WHEN regexp_full_match(trim(assists), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(assists) AS DOUBLE) END) AS assists,
       MAX(CASE WHEN regexp_full_match(trim("xA"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xA") AS DOUBLE) END) AS xa,
       MAX(CASE WHEN regexp_full_match(trim("xGChain"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xGChain") AS DOUBLE) END) AS xg_chain,
       MAX(CASE WHEN regexp_full_match(trim("xGBuildup"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xGBuildup") AS DOUBLE) END) AS xg_buildup,
       TRY_CAST(MAX(CASE WHEN regexp_full_match(trim(yellow_card), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(yellow_card) AS DOUBLE) END) AS INTEGER) AS yellow_card,
       TRY_CAST(MAX(CASE WHEN regexp_full_match(trim(red_card), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(red_card) AS DOUBLE) END) AS INTEGER) AS red_card,
       TRY_CAST(MAX(CASE WHEN regexp_full_match(trim("positionOrder"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("positionOrder") AS DOUBLE) END) AS INTEGER) AS position_order
FROM match_rosters GROUP BY match_id, id
