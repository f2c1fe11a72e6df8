-- Fetches per day, page kind and status.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH k AS (
    SELECT *, regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '^/([^/]*)', 1) AS first FROM web_pages)
SELECT CAST(fetched_at AS DATE) AS day,
       CASE WHEN starts_with(first, 'sitemap') THEN 'sitemap'
            WHEN first IN ('league', 'match', 'player', 'team') THEN first ELSE 'other' END AS kind,
       status, COUNT(*) AS fetches, COUNT(html) AS with_html, coalesce(SUM(octet_length(encode(html))), 0) AS bytes
FROM k GROUP BY 1, 2, 3
