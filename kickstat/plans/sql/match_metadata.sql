-- Home, away and date of each good match-page fetch.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH addressed AS (
    SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path FROM web_pages),
match_pages AS (
    SELECT *, regexp_extract(path, '^/match/([0-9]+)$', 1) AS match_id, regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script>', 1) AS scripts
    FROM addressed WHERE regexp_matches(path, '^/match/([0-9]+)$'))
SELECT page_id, match_id, coalesce(replace(replace(replace(replace(replace(regexp_extract_all(html, '(?is)<label\b[^>]*\sfor\s*=\s*["'']team-home["''][^>]*>(.*?)</label>', 1)[-1], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '') AS home, coalesce(replace(replace(replace(replace(replace(regexp_extract_all(html, '(?is)<label\b[^>]*\sfor\s*=\s*["'']team-away["''][^>]*>(.*?)</label>', 1)[-1], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '') AS away, CAST(try_strptime(CASE WHEN instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') > 0 AND instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), ')') > 0 THEN substr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') + 1, greatest(instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), ')') - instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') - 1, 0)) END, '%B %d %Y') AS DATE) AS match_date
FROM match_pages WHERE status = 200 AND html IS NOT NULL
