-- Wanted league pages with their good fetches.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH wanted AS (
    SELECT l AS league, CAST(y AS VARCHAR) AS year,
           'https://www.pitchfeed.example/league/' || l || '/' || CAST(y AS VARCHAR) AS url
    FROM unnest(['EPL', 'La_liga', 'Bundesliga', 'Serie_A', 'Ligue_1', 'RFPL']) t(l),
         range(2014, 2022) r(y)),
good AS (
    SELECT url, COUNT(*) AS good_fetches, MAX(fetched_at) AS latest_fetched_at
    FROM web_pages WHERE status = 200 AND html IS NOT NULL GROUP BY url)
SELECT w.league, w.year, w.url, coalesce(g.good_fetches, 0) AS good_fetches, g.latest_fetched_at
FROM wanted w LEFT JOIN good g ON g.url = w.url
