-- Stored team names matching no league-history team exactly.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH names AS (
    SELECT team, COUNT(*) AS rows FROM match_rosters WHERE team IS NOT NULL AND team <> '' GROUP BY 1),
log_teams AS (SELECT DISTINCT team FROM team_match_log),
folded AS (SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(replace(replace(replace(replace(replace(team, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'))), '\s+', ' ', 'g')) AS f FROM log_teams)
SELECT n.team, n.rows, trim(regexp_replace(lower(nfc_normalize(replace(replace(replace(replace(replace(n.team, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'))), '\s+', ' ', 'g')) IN (SELECT f FROM folded) AS folded_match
FROM names n WHERE n.team NOT IN (SELECT team FROM log_teams)
