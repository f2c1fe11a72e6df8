-- League table per league and season.
-- DuckDB SQL over the stored tables registered as views under their names.
SELECT league, year, team, COUNT(*) AS played, SUM(wins) AS wins, SUM(draws) AS draws, SUM(loses) AS losses,
       SUM(scored) AS goals_for, SUM(missed) AS goals_against, SUM(pts) AS points, SUM("xG") AS xg, SUM("xGA") AS xga,
       CAST(ROW_NUMBER() OVER (PARTITION BY league, year
            ORDER BY SUM(pts) DESC, SUM(scored) - SUM(missed) DESC, SUM(scored) DESC, team) AS INTEGER) AS position
FROM team_match_log GROUP BY league, year, team
