-- Stored matches without exactly two named teams on two sides.
-- DuckDB SQL over the stored tables registered as views under their names.
SELECT match_id, COUNT(DISTINCT team) AS teams, COUNT(DISTINCT h_a) AS sides,
       coalesce(bool_or(team = ''), false) AS blank_team
FROM match_rosters GROUP BY 1
HAVING COUNT(DISTINCT team) <> 2 OR COUNT(DISTINCT h_a) <> 2 OR coalesce(bool_or(team = ''), false)
