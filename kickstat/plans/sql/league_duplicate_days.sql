-- Teams with more than one league-history row on a calendar day.
-- DuckDB SQL over the stored tables registered as views under their names.
SELECT team, CAST(TRY_CAST(date AS TIMESTAMP) AS DATE) AS day, MIN(league) AS league, COUNT(*) AS rows,
       MIN(TRY_CAST(date AS TIMESTAMP)) AS first_date, MAX(TRY_CAST(date AS TIMESTAMP)) AS last_date
FROM team_match_log GROUP BY 1, 2 HAVING COUNT(*) > 1
