-- Each starting line-up with its players' own earlier expected goals and assists per 90 minutes.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH players AS (
    SELECT c.match_id, c.team, c.player_id, c.position, c.time, c.xg, c.xa, r.match_date
    FROM ({roster_clean}) c JOIN ({match_results}) r USING (match_id)),
starters AS (
    SELECT DISTINCT match_id, team, match_date, player_id FROM players
    WHERE team <> '' AND player_id IS NOT NULL AND position <> 'Sub'),
rates AS (
    SELECT s.match_id, s.team, s.player_id, COUNT(p.time) AS played,
           90 * SUM(coalesce(p.xg, 0)) / SUM(p.time) AS xg, 90 * SUM(coalesce(p.xa, 0)) / SUM(p.time) AS xa
    FROM starters s LEFT JOIN players p
      ON p.player_id = s.player_id AND p.match_date < s.match_date AND p.time > 0
    GROUP BY 1, 2, 3)
SELECT t.match_id, t.team, t.match_date, COUNT(r.player_id) AS starters,
       COUNT(r.player_id) FILTER (WHERE r.played = 0) AS debutants,
       coalesce(SUM(r.xg), 0.0) AS xg_per_90, coalesce(SUM(r.xa), 0.0) AS xa_per_90
FROM (SELECT DISTINCT match_id, team, match_date FROM players WHERE team <> '') t
LEFT JOIN rates r USING (match_id, team)
GROUP BY ALL
