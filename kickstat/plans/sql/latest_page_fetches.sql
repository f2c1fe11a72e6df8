-- The fetch used per match URL, with fetch counts.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH m AS (
    SELECT * FROM web_pages WHERE regexp_matches(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '^/match/([0-9]+)$')),
pick AS (
    SELECT url, page_id, fetched_at,
           ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM m WHERE status = 200 AND html IS NOT NULL),
counts AS (
    SELECT url, COUNT(*) AS fetches,
           COUNT(*) FILTER (WHERE status IS NULL OR status <> 200 OR html IS NULL) AS failed
    FROM m GROUP BY url)
SELECT p.url, p.page_id, p.fetched_at, c.fetches, c.failed
FROM pick p JOIN counts c ON c.url = p.url WHERE p.rn = 1
