-- Each team's points and expected-goal difference over its previous 5 and 10 league matches.
-- DuckDB SQL over the stored tables registered as views under their names: previous rows are
-- found by numbering each team's history and joining on the number, not by a sliding frame.
WITH r AS (
    SELECT league, year, team, h_a, TRY_CAST(date AS TIMESTAMP) AS date, pts AS points,
           "xG" - "xGA" AS xg_diff,
           ROW_NUMBER() OVER (PARTITION BY league, team ORDER BY TRY_CAST(date AS TIMESTAMP) NULLS LAST,
                h_a NULLS LAST, pts NULLS LAST, "xG" NULLS LAST, "xGA" NULLS LAST) AS n
    FROM team_match_log
)
SELECT r.league, r.year, r.team, r.date, r.h_a, r.points, r.xg_diff,
       COUNT(p5.n) AS matches_last_5, SUM(p5.points) AS points_last_5, SUM(p5.xg_diff) AS xg_diff_last_5,
       (SELECT COUNT(*) FROM r p WHERE p.league IS NOT DISTINCT FROM r.league AND p.team IS NOT DISTINCT FROM r.team
            AND p.n BETWEEN r.n - 10 AND r.n - 1) AS matches_last_10,
       (SELECT SUM(p.points) FROM r p WHERE p.league IS NOT DISTINCT FROM r.league AND p.team IS NOT DISTINCT FROM r.team
            AND p.n BETWEEN r.n - 10 AND r.n - 1) AS points_last_10,
       (SELECT SUM(p.xg_diff) FROM r p WHERE p.league IS NOT DISTINCT FROM r.league AND p.team IS NOT DISTINCT FROM r.team
            AND p.n BETWEEN r.n - 10 AND r.n - 1) AS xg_diff_last_10
FROM r
LEFT JOIN r p5 ON p5.league IS NOT DISTINCT FROM r.league AND p5.team IS NOT DISTINCT FROM r.team
     AND p5.n BETWEEN r.n - 5 AND r.n - 1
GROUP BY r.league, r.year, r.team, r.date, r.h_a, r.points, r.xg_diff, r.n
