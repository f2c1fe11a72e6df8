-- Points against expected points per league season and team, with the place by each.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH t AS (
    SELECT league, year, team, COUNT(*) AS played, SUM(pts) AS points, ROUND(SUM(xpts), 6) AS xpts,
           SUM(scored) - SUM(missed) AS goal_difference, SUM(scored) AS goals_for
    FROM team_match_log GROUP BY league, year, team
), ranked AS (
    SELECT *,
           CAST(ROW_NUMBER() OVER (PARTITION BY league, year ORDER BY points DESC NULLS LAST,
                goal_difference DESC NULLS LAST, goals_for DESC NULLS LAST, team) AS INTEGER) AS position,
           CAST(ROW_NUMBER() OVER (PARTITION BY league, year ORDER BY xpts DESC NULLS LAST, team) AS INTEGER)
               AS xpts_position
    FROM t
)
SELECT league, year, team, played, points, xpts, points - xpts AS points_minus_xpts, position, xpts_position,
       xpts_position - position AS position_gain
FROM ranked
