-- Largest match date of the exported modelling table.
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
    JOIN press p ON p.team = r.team AND p.match_rank = r.match_rank),
tt AS (
SELECT f.match_id, f.match_date, f.team, f.opponent, o.match_rank, f.match_date AS short_date, o.h_a,
       o.xg_lag_1, o.xg_lag_2, o.xg_lag_3, o.goals_lag_1, o.goals_lag_2, o.goals_lag_3,
       COALESCE(o.win_rate, 0.0) AS win_rate, COALESCE(o.draw_rate, 0.0) AS draw_rate,
       COALESCE(o.loss_rate, 0.0) AS loss_rate,
       o.ppda_att, o.ppda_def, o.ppda_allowed_def, o.ppda_allowed_att,
       p.ppda_att AS ppda_att_opp, p.ppda_def AS ppda_def_opp,
       p.ppda_allowed_def AS ppda_allowed_def_opp, p.ppda_allowed_att AS ppda_allowed_att_opp,
       o.goals
FROM fixtures f
LEFT JOIN own o ON o.team = f.team AND o.match_id = f.match_id
LEFT JOIN own p ON p.team = f.opponent AND p.match_id = f.match_id),
matrix AS (
    SELECT match_id, team, opponent, CAST(CASE h_a WHEN 'h' THEN 1.0 WHEN 'a' THEN 0.0 END AS DOUBLE) AS h_a,
           CAST(xg_lag_1 AS DOUBLE) AS xg_lag_1, CAST(xg_lag_2 AS DOUBLE) AS xg_lag_2, CAST(xg_lag_3 AS DOUBLE) AS xg_lag_3, CAST(goals_lag_1 AS DOUBLE) AS goals_lag_1, CAST(goals_lag_2 AS DOUBLE) AS goals_lag_2, CAST(goals_lag_3 AS DOUBLE) AS goals_lag_3, CAST(win_rate AS DOUBLE) AS win_rate, CAST(draw_rate AS DOUBLE) AS draw_rate, CAST(loss_rate AS DOUBLE) AS loss_rate, CAST(ppda_att AS DOUBLE) AS ppda_att, CAST(ppda_def AS DOUBLE) AS ppda_def, CAST(ppda_allowed_def AS DOUBLE) AS ppda_allowed_def, CAST(ppda_allowed_att AS DOUBLE) AS ppda_allowed_att, CAST(ppda_att_opp AS DOUBLE) AS ppda_att_opp, CAST(ppda_def_opp AS DOUBLE) AS ppda_def_opp, CAST(ppda_allowed_def_opp AS DOUBLE) AS ppda_allowed_def_opp, CAST(ppda_allowed_att_opp AS DOUBLE) AS ppda_allowed_att_opp, CAST(goals AS DOUBLE) AS goals
    FROM tt WHERE match_id IS NOT NULL AND match_date IS NOT NULL AND team IS NOT NULL AND opponent IS NOT NULL AND match_rank IS NOT NULL AND short_date IS NOT NULL AND h_a IS NOT NULL AND xg_lag_1 IS NOT NULL AND xg_lag_2 IS NOT NULL AND xg_lag_3 IS NOT NULL AND goals_lag_1 IS NOT NULL AND goals_lag_2 IS NOT NULL AND goals_lag_3 IS NOT NULL AND win_rate IS NOT NULL AND draw_rate IS NOT NULL AND loss_rate IS NOT NULL AND ppda_att IS NOT NULL AND ppda_def IS NOT NULL AND ppda_allowed_def IS NOT NULL AND ppda_allowed_att IS NOT NULL AND ppda_att_opp IS NOT NULL AND ppda_def_opp IS NOT NULL AND ppda_allowed_def_opp IS NOT NULL AND ppda_allowed_att_opp IS NOT NULL AND goals IS NOT NULL),
split AS (
    SELECT *, CASE WHEN bucket < 0.33 * 4294967296 THEN 'test' ELSE 'train' END AS split
    FROM (SELECT *, CAST(('0x' || substr(md5('42|' || match_id || '|' || team), 1, 8))::UBIGINT AS BIGINT) AS bucket
          FROM matrix)),
stats AS (
    SELECT avg(h_a) AS m_h_a, stddev_pop(h_a) AS s_h_a, avg(xg_lag_1) AS m_xg_lag_1, stddev_pop(xg_lag_1) AS s_xg_lag_1, avg(xg_lag_2) AS m_xg_lag_2, stddev_pop(xg_lag_2) AS s_xg_lag_2, avg(xg_lag_3) AS m_xg_lag_3, stddev_pop(xg_lag_3) AS s_xg_lag_3, avg(goals_lag_1) AS m_goals_lag_1, stddev_pop(goals_lag_1) AS s_goals_lag_1, avg(goals_lag_2) AS m_goals_lag_2, stddev_pop(goals_lag_2) AS s_goals_lag_2, avg(goals_lag_3) AS m_goals_lag_3, stddev_pop(goals_lag_3) AS s_goals_lag_3, avg(win_rate) AS m_win_rate, stddev_pop(win_rate) AS s_win_rate, avg(draw_rate) AS m_draw_rate, stddev_pop(draw_rate) AS s_draw_rate, avg(loss_rate) AS m_loss_rate, stddev_pop(loss_rate) AS s_loss_rate, avg(ppda_att) AS m_ppda_att, stddev_pop(ppda_att) AS s_ppda_att, avg(ppda_def) AS m_ppda_def, stddev_pop(ppda_def) AS s_ppda_def, avg(ppda_allowed_def) AS m_ppda_allowed_def, stddev_pop(ppda_allowed_def) AS s_ppda_allowed_def, avg(ppda_allowed_att) AS m_ppda_allowed_att, stddev_pop(ppda_allowed_att) AS s_ppda_allowed_att, avg(ppda_att_opp) AS m_ppda_att_opp, stddev_pop(ppda_att_opp) AS s_ppda_att_opp, avg(ppda_def_opp) AS m_ppda_def_opp, stddev_pop(ppda_def_opp) AS s_ppda_def_opp, avg(ppda_allowed_def_opp) AS m_ppda_allowed_def_opp, stddev_pop(ppda_allowed_def_opp) AS s_ppda_allowed_def_opp, avg(ppda_allowed_att_opp) AS m_ppda_allowed_att_opp, stddev_pop(ppda_allowed_att_opp) AS s_ppda_allowed_att_opp
    FROM split WHERE split = 'train'),
scaled AS (
    SELECT match_id, team, opponent, bucket, split,
           CASE WHEN s_h_a = 0 THEN 0.0 ELSE (h_a - m_h_a) / s_h_a END AS h_a, CASE WHEN s_xg_lag_1 = 0 THEN 0.0 ELSE (xg_lag_1 - m_xg_lag_1) / s_xg_lag_1 END AS xg_lag_1, CASE WHEN s_xg_lag_2 = 0 THEN 0.0 ELSE (xg_lag_2 - m_xg_lag_2) / s_xg_lag_2 END AS xg_lag_2, CASE WHEN s_xg_lag_3 = 0 THEN 0.0 ELSE (xg_lag_3 - m_xg_lag_3) / s_xg_lag_3 END AS xg_lag_3, CASE WHEN s_goals_lag_1 = 0 THEN 0.0 ELSE (goals_lag_1 - m_goals_lag_1) / s_goals_lag_1 END AS goals_lag_1, CASE WHEN s_goals_lag_2 = 0 THEN 0.0 ELSE (goals_lag_2 - m_goals_lag_2) / s_goals_lag_2 END AS goals_lag_2, CASE WHEN s_goals_lag_3 = 0 THEN 0.0 ELSE (goals_lag_3 - m_goals_lag_3) / s_goals_lag_3 END AS goals_lag_3, CASE WHEN s_win_rate = 0 THEN 0.0 ELSE (win_rate - m_win_rate) / s_win_rate END AS win_rate, CASE WHEN s_draw_rate = 0 THEN 0.0 ELSE (draw_rate - m_draw_rate) / s_draw_rate END AS draw_rate, CASE WHEN s_loss_rate = 0 THEN 0.0 ELSE (loss_rate - m_loss_rate) / s_loss_rate END AS loss_rate, CASE WHEN s_ppda_att = 0 THEN 0.0 ELSE (ppda_att - m_ppda_att) / s_ppda_att END AS ppda_att, CASE WHEN s_ppda_def = 0 THEN 0.0 ELSE (ppda_def - m_ppda_def) / s_ppda_def END AS ppda_def, CASE WHEN s_ppda_allowed_def = 0 THEN 0.0 ELSE (ppda_allowed_def - m_ppda_allowed_def) / s_ppda_allowed_def END AS ppda_allowed_def, CASE WHEN s_ppda_allowed_att = 0 THEN 0.0 ELSE (ppda_allowed_att - m_ppda_allowed_att) / s_ppda_allowed_att END AS ppda_allowed_att, CASE WHEN s_ppda_att_opp = 0 THEN 0.0 ELSE (ppda_att_opp - m_ppda_att_opp) / s_ppda_att_opp END AS ppda_att_opp, CASE WHEN s_ppda_def_opp = 0 THEN 0.0 ELSE (ppda_def_opp - m_ppda_def_opp) / s_ppda_def_opp END AS ppda_def_opp, CASE WHEN s_ppda_allowed_def_opp = 0 THEN 0.0 ELSE (ppda_allowed_def_opp - m_ppda_allowed_def_opp) / s_ppda_allowed_def_opp END AS ppda_allowed_def_opp, CASE WHEN s_ppda_allowed_att_opp = 0 THEN 0.0 ELSE (ppda_allowed_att_opp - m_ppda_allowed_att_opp) / s_ppda_allowed_att_opp END AS ppda_allowed_att_opp,
           goals
    FROM split, stats)
SELECT 'match_date' AS "column", CAST(MAX(match_date) AS VARCHAR) AS max_value FROM tt
