-- Each side of a match with its record in earlier meetings with the same opponent.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH results AS (SELECT * FROM ({match_results}) WHERE home <> '' AND away <> '' AND home <> away),
sides AS (
    SELECT match_id, match_date, home AS team, away AS opponent, home_goals AS own, away_goals AS other FROM results
    UNION ALL
    SELECT match_id, match_date, away, home, away_goals, home_goals FROM results)
SELECT s.match_id, s.match_date, s.team, s.opponent, COUNT(p.match_id) AS meetings,
       COUNT(*) FILTER (WHERE p.own > p.other) AS wins, COUNT(*) FILTER (WHERE p.own = p.other) AS draws,
       COUNT(*) FILTER (WHERE p.own < p.other) AS losses,
       coalesce(SUM(p.own), 0.0) AS goals_for, coalesce(SUM(p.other), 0.0) AS goals_against
FROM sides s LEFT JOIN sides p
  ON p.team = s.team AND p.opponent = s.opponent AND p.match_date < s.match_date
GROUP BY ALL
