-- Matches whose player rows were stored more than once.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH pairs AS (
    SELECT match_id, id, COUNT(*) AS n FROM match_rosters GROUP BY 1, 2),
variants AS (
    SELECT match_id, id, COUNT(*) AS v FROM (SELECT DISTINCT * FROM match_rosters) GROUP BY 1, 2),
pm AS (
    SELECT p.match_id, SUM(p.n) AS rows, COUNT(p.id) AS players,
           COUNT(*) FILTER (WHERE p.n > 1) AS repeated,
           COUNT(*) FILTER (WHERE p.n > 1 AND v.v > 1) AS differing
    FROM pairs p JOIN variants v ON v.match_id = p.match_id AND v.id = p.id
    GROUP BY 1)
SELECT match_id, CAST(rows AS BIGINT) AS rows, players, repeated, differing FROM pm WHERE repeated > 0
