-- Each match named by its smallest EPL team.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH teams AS (
    SELECT DISTINCT team FROM team_match_log WHERE league = 'EPL' AND team <> ''),
players AS (
    SELECT match_id, id, team, h_a, CAST(TRY_CAST(match_date AS TIMESTAMP) AS DATE) AS match_date,
           MAX(CASE WHEN regexp_full_match(trim(goals), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(goals) AS DOUBLE) END) AS goals,
           MAX(CASE WHEN regexp_full_match(trim(shots), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(shots) AS DOUBLE) END) AS shots,
           MAX(CASE WHEN regexp_full_match(trim(xG), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(xG) AS DOUBLE) END) AS xg,
           MAX(CASE WHEN regexp_full_match(trim(key_passes), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(key_passes) AS DOUBLE) END) AS key_passes,
           MAX(CASE WHEN regexp_full_match(trim(assists), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(assists) AS DOUBLE) END) AS assists,
           MAX(CASE WHEN regexp_full_match(trim(xA), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(xA) AS DOUBLE) END) AS xa,
           MAX(CASE WHEN regexp_full_match(trim(xGChain), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(xGChain) AS DOUBLE) END) AS xg_chain,
           MAX(CASE WHEN regexp_full_match(trim(xGBuildup), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(xGBuildup) AS DOUBLE) END) AS xg_buildup
    FROM match_rosters
    WHERE team IN (SELECT team FROM teams)
    GROUP BY 1, 2, 3, 4, 5),
sides AS (
    SELECT match_id, team, h_a, match_date,
           COALESCE(SUM(goals), 0.0) AS goals,
           COALESCE(SUM(shots), 0.0) AS shots,
           COALESCE(SUM(xg), 0.0) AS xg,
           COALESCE(SUM(key_passes), 0.0) AS key_passes,
           COALESCE(SUM(assists), 0.0) AS assists,
           COALESCE(SUM(xa), 0.0) AS xa,
           COALESCE(SUM(xg_chain), 0.0) AS xg_chain,
           COALESCE(SUM(xg_buildup), 0.0) AS xg_buildup
    FROM players
    GROUP BY 1, 2, 3, 4),
totals AS (SELECT * FROM sides WHERE h_a IS NOT NULL),
ranks AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY team ORDER BY match_date DESC, match_id, h_a) AS INTEGER) AS match_rank
    FROM totals),
logd AS (
    SELECT *, TRY_CAST(date AS TIMESTAMP) AS ts, CAST(TRY_CAST(date AS TIMESTAMP) AS DATE) AS day
    FROM team_match_log WHERE league = 'EPL'),
loguniq AS (
    SELECT l.* FROM logd l
    JOIN (SELECT team, day FROM logd GROUP BY 1, 2 HAVING COUNT(*) = 1) u ON u.team = l.team AND u.day = l.day),
logrank AS (
    SELECT r.team, r.match_rank, l.wins, l.draws, l.loses AS losses,
           l.ppda_att, l.ppda_def, l.ppda_allowed_att, l.ppda_allowed_def
    FROM loguniq l JOIN ranks r ON r.team = l.team AND r.match_date = l.day),
anchors AS (
    SELECT match_id, match_date, MIN(team) AS anchor FROM sides GROUP BY 1, 2),
others AS (
    SELECT DISTINCT match_id, team AS other FROM match_rosters WHERE team IS NOT NULL),
pairs AS (
    SELECT a.match_id, a.match_date, a.anchor, o.other
    FROM anchors a LEFT JOIN others o ON o.match_id = a.match_id AND o.other <> a.anchor),
fixtures AS (
    SELECT match_id, match_date, anchor AS team, other AS opponent FROM pairs
    UNION ALL
    SELECT match_id, match_date, other AS team, anchor AS opponent FROM pairs),
lags AS (
    SELECT r.team, r.match_id, r.match_date, r.match_rank,
           l1.xg AS xg_lag_1, l2.xg AS xg_lag_2, l3.xg AS xg_lag_3,
           l1.goals AS goals_lag_1, l2.goals AS goals_lag_2, l3.goals AS goals_lag_3
    FROM ranks r
    LEFT JOIN ranks l1 ON l1.team = r.team AND l1.match_rank = r.match_rank + 1
    LEFT JOIN ranks l2 ON l2.team = r.team AND l2.match_rank = r.match_rank + 2
    LEFT JOIN ranks l3 ON l3.team = r.team AND l3.match_rank = r.match_rank + 3),
form AS (
    SELECT r.team, r.match_id, r.match_rank,
           COALESCE(SUM(l.wins), 0) / 5.0 AS win_rate,
           COALESCE(SUM(l.draws), 0) / 5.0 AS draw_rate,
           COALESCE(SUM(l.losses), 0) / 5.0 AS loss_rate
    FROM ranks r
    LEFT JOIN logrank l ON l.team = r.team AND l.match_rank BETWEEN r.match_rank + 1 AND r.match_rank + 5
    GROUP BY 1, 2, 3),
press AS (
    SELECT r.team, r.match_id, r.match_rank,
           CAST(l.ppda_att AS DOUBLE) AS ppda_att, CAST(l.ppda_def AS DOUBLE) AS ppda_def,
           CAST(l.ppda_allowed_att AS DOUBLE) AS ppda_allowed_att, CAST(l.ppda_allowed_def AS DOUBLE) AS ppda_allowed_def
    FROM ranks r LEFT JOIN logrank l ON l.team = r.team AND l.match_rank = r.match_rank + 1),
own AS (
    SELECT r.team, r.match_id, r.match_rank, r.h_a, r.goals,
           g.xg_lag_1, g.xg_lag_2, g.xg_lag_3, g.goals_lag_1, g.goals_lag_2, g.goals_lag_3,
           f.win_rate, f.draw_rate, f.loss_rate,
           p.ppda_att, p.ppda_def, p.ppda_allowed_att, p.ppda_allowed_def
    FROM ranks r
    JOIN lags g ON g.team = r.team AND g.match_rank = r.match_rank
    JOIN form f ON f.team = r.team AND f.match_rank = r.match_rank
    JOIN press p ON p.team = r.team AND p.match_rank = r.match_rank)
SELECT match_id, match_date, anchor FROM anchors
