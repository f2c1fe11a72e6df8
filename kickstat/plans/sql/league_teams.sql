-- Teams that ever played in the EPL.
-- DuckDB SQL over the stored tables registered as views under their names.
SELECT team, MIN(year) AS first_year, MAX(year) AS last_year, COUNT(*) AS log_rows
FROM team_match_log WHERE league = 'EPL' GROUP BY team
