-- Listed ids the store lacks, and whether a good page gives rows.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH addressed AS (
    SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path FROM web_pages),
match_pages AS (
    SELECT *, regexp_extract(path, '^/match/([0-9]+)$', 1) AS match_id, regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script>', 1) AS scripts
    FROM addressed WHERE regexp_matches(path, '^/match/([0-9]+)$')),
parsed AS (
    SELECT *, CASE WHEN json_valid(rosters_text) THEN json_transform(rosters_text, '"MAP(VARCHAR, MAP(VARCHAR, STRUCT(\"id\" VARCHAR, \"goals\" VARCHAR, \"own_goals\" VARCHAR, \"shots\" VARCHAR, \"xG\" VARCHAR, \"time\" VARCHAR, \"player_id\" VARCHAR, \"team_id\" VARCHAR, \"position\" VARCHAR, \"player\" VARCHAR, \"h_a\" VARCHAR, \"yellow_card\" VARCHAR, \"red_card\" VARCHAR, \"key_passes\" VARCHAR, \"assists\" VARCHAR, \"xA\" VARCHAR, \"xGChain\" VARCHAR, \"xGBuildup\" VARCHAR, \"positionOrder\" VARCHAR)))"') END AS rosters0, CASE WHEN json_valid(info_text) THEN json_transform(info_text, '"STRUCT(league VARCHAR, season VARCHAR)"') END AS info
    FROM (SELECT *, url_decode(regexp_replace(replace(regexp_replace(replace(replace(CASE WHEN instr(list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1], '(''') > 0 AND instr(list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1], ''')') > 0 THEN substr(list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1], instr(list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1], '(''') + 2, greatest(instr(list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1], ''')') - instr(list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1], '(''') - 2, 0)) END, '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\''', '%27'), '\\x([0-9A-Fa-f]{2})', '%\1', 'g')) AS rosters_text,
                 list_filter(scripts, lambda s: instr(s, 'rostersData') > 0)[-1] AS rosters_script,
                 url_decode(regexp_replace(replace(regexp_replace(replace(replace(CASE WHEN instr(list_filter(scripts, lambda s: instr(s, 'match_info') > 0)[-1], '(''') > 0 AND instr(list_filter(scripts, lambda s: instr(s, 'match_info') > 0)[-1], ''')') > 0 THEN substr(list_filter(scripts, lambda s: instr(s, 'match_info') > 0)[-1], instr(list_filter(scripts, lambda s: instr(s, 'match_info') > 0)[-1], '(''') + 2, greatest(instr(list_filter(scripts, lambda s: instr(s, 'match_info') > 0)[-1], ''')') - instr(list_filter(scripts, lambda s: instr(s, 'match_info') > 0)[-1], '(''') - 2, 0)) END, '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\''', '%27'), '\\x([0-9A-Fa-f]{2})', '%\1', 'g')) AS info_text,
                 coalesce(replace(replace(replace(replace(replace(regexp_extract_all(html, '(?is)<label\b[^>]*\sfor\s*=\s*["'']team-home["''][^>]*>(.*?)</label>', 1)[-1], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '') AS home, coalesce(replace(replace(replace(replace(replace(regexp_extract_all(html, '(?is)<label\b[^>]*\sfor\s*=\s*["'']team-away["''][^>]*>(.*?)</label>', 1)[-1], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '') AS away,
                 CAST(try_strptime(CASE WHEN instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') > 0 AND instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), ')') > 0 THEN substr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') + 1, greatest(instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), ')') - instr(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '(') - 1, 0)) END, '%B %d %Y') AS DATE) AS match_date
          FROM match_pages)),
checked AS (
    SELECT *, CASE
        WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
        WHEN html IS NULL THEN 'no_html'
        WHEN rosters_script IS NULL THEN 'no_payload'
        WHEN rosters IS NULL THEN 'bad_json'
        WHEN match_date IS NULL THEN 'no_date'
        WHEN coalesce(cardinality(rosters['h']), 0) + coalesce(cardinality(rosters['a']), 0) = 0 THEN 'empty'
        END AS reason
    FROM (SELECT *, map_from_entries(list_filter(map_entries(rosters0), lambda e: e.key IN ('h', 'a'))) AS rosters0f,
                 CASE WHEN rosters0 IS NULL THEN NULL
                      ELSE map_from_entries(list_filter(map_entries(rosters0), lambda e: e.key IN ('h', 'a'))) END AS rosters
          FROM parsed)),
latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM checked WHERE status = 200 AND html IS NOT NULL) WHERE rn = 1 AND reason IS NULL),
sides AS (
    SELECT match_id, match_date, home, away, info, s.key AS side, s.value AS entries
    FROM latest, unnest(map_entries(rosters)) u(s)),
entries AS (
    SELECT match_id, match_date, home, away, info, side, en.key AS roster_id, en.value AS e
    FROM sides, unnest(map_entries(entries)) u(en)),
listed AS (
    SELECT DISTINCT unnest(regexp_extract_all(html, '/match/([0-9]+)', 1)) AS match_id
    FROM web_pages
    WHERE status = 200 AND html IS NOT NULL
      AND starts_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '/sitemap') AND ends_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '.xml')),
loadable AS (SELECT DISTINCT match_id FROM entries)
SELECT l.match_id, l.match_id IN (SELECT match_id FROM loadable) AS has_good_page
FROM listed l
WHERE l.match_id NOT IN (SELECT match_id FROM match_rosters WHERE match_id IS NOT NULL)
