-- Decoded payload behind each data marker of every page.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH s AS (
    SELECT page_id, url, regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script>', 1) AS scripts FROM web_pages WHERE html IS NOT NULL),
found AS (
    SELECT page_id, url, 'teamsData' AS marker, list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1] AS script FROM s
    UNION ALL
    SELECT page_id, url, 'playersData' AS marker, list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1] AS script FROM s
    UNION ALL
    SELECT page_id, url, 'rostersData' AS marker, list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1] AS script FROM s
    UNION ALL
    SELECT page_id, url, 'match_info' AS marker, list_filter(scripts, lambda s: instr(s, 'match_info') > 0)[-1] AS script FROM s)
SELECT page_id, url, marker, url_decode(regexp_replace(replace(regexp_replace(replace(replace(CASE WHEN instr(script, '(''') > 0 AND instr(script, ''')') > 0 THEN substr(script, instr(script, '(''') + 2, greatest(instr(script, ''')') - instr(script, '(''') - 2, 0)) END, '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\''', '%27'), '\\x([0-9A-Fa-f]{2})', '%\1', 'g')) AS payload
FROM found WHERE script IS NOT NULL
