-- Listed match ids with their number of listings.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH maps AS (
    SELECT html FROM web_pages
    WHERE status = 200 AND html IS NOT NULL
      AND starts_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '/sitemap') AND ends_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '.xml'))
SELECT match_id, COUNT(*) AS listings
FROM (SELECT unnest(regexp_extract_all(html, '/match/([0-9]+)', 1)) AS match_id FROM maps)
GROUP BY match_id
