-- Match-page fetches more than 28 days after the match.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH addressed AS (
    SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path FROM web_pages),
match_pages AS (
    SELECT *, regexp_extract(path, '^/match/([0-9]+)$', 1) AS match_id, regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script>', 1) AS scripts
    FROM addressed WHERE regexp_matches(path, '^/match/([0-9]+)$')),
meta AS (
    SELECT page_id, match_id, fetched_at, CAST(try_strptime(CASE WHEN instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') > 0 AND instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), ')') > 0 THEN substr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') + 1, greatest(instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), ')') - instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') - 1, 0)) END, '%B %d %Y') AS DATE) AS match_date
    FROM match_pages WHERE status = 200 AND html IS NOT NULL),
stored AS (SELECT DISTINCT match_id FROM match_rosters)
SELECT m.page_id, m.match_id, m.match_date, m.fetched_at,
       CAST(date_diff('day', m.match_date, CAST(m.fetched_at AS DATE)) AS INTEGER) AS days_late,
       s.match_id IS NOT NULL AS stored
FROM meta m LEFT JOIN stored s ON s.match_id = m.match_id
WHERE m.match_date IS NOT NULL AND date_diff('day', m.match_date, CAST(m.fetched_at AS DATE)) > 28
