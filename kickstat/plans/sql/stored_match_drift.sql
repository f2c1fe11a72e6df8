-- Stored player rows against the latest good page of the match.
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
page AS (SELECT match_id, match_date, CASE WHEN side = 'h' THEN home ELSE away END AS team, side AS h_a,
       roster_id, e.player_id AS player_id, e.player AS player, e.team_id AS team_id, e.position AS position,
       TRY_CAST(CASE WHEN regexp_full_match(trim(e.time), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.time) AS DOUBLE) END AS INTEGER) AS time,
       CASE WHEN regexp_full_match(trim(e.goals), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.goals) AS DOUBLE) END AS goals, CASE WHEN regexp_full_match(trim(e.own_goals), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.own_goals) AS DOUBLE) END AS own_goals, CASE WHEN regexp_full_match(trim(e.shots), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.shots) AS DOUBLE) END AS shots, CASE WHEN regexp_full_match(trim(e."xG"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e."xG") AS DOUBLE) END AS xg,
       CASE WHEN regexp_full_match(trim(e.key_passes), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.key_passes) AS DOUBLE) END AS key_passes, CASE WHEN regexp_full_match(trim(e.assists), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.assists) AS DOUBLE) END AS assists, CASE WHEN regexp_full_match(trim(e."xA"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e."xA") AS DOUBLE) END AS xa,
       CASE WHEN regexp_full_match(trim(e."xGChain"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e."xGChain") AS DOUBLE) END AS xg_chain, CASE WHEN regexp_full_match(trim(e."xGBuildup"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e."xGBuildup") AS DOUBLE) END AS xg_buildup,
       TRY_CAST(CASE WHEN regexp_full_match(trim(e.yellow_card), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.yellow_card) AS DOUBLE) END AS INTEGER) AS yellow_card, TRY_CAST(CASE WHEN regexp_full_match(trim(e.red_card), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.red_card) AS DOUBLE) END AS INTEGER) AS red_card,
       TRY_CAST(CASE WHEN regexp_full_match(trim(e."positionOrder"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e."positionOrder") AS DOUBLE) END AS INTEGER) AS position_order, info.league AS league, info.season AS season FROM entries),
stored AS (
    SELECT match_id, id AS roster_id, team, h_a, MAX(CASE WHEN regexp_full_match(trim(goals), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(goals) AS DOUBLE) END) AS goals, MAX(CASE WHEN regexp_full_match(trim(shots), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(shots) AS DOUBLE) END) AS shots, MAX(CASE WHEN regexp_full_match(trim("xG"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xG") AS DOUBLE) END) AS xg, MAX(CASE WHEN regexp_full_match(trim(key_passes), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(key_passes) AS DOUBLE) END) AS key_passes, MAX(CASE WHEN regexp_full_match(trim(assists), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(assists) AS DOUBLE) END) AS assists, MAX(CASE WHEN regexp_full_match(trim("xA"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xA") AS DOUBLE) END) AS xa, MAX(CASE WHEN regexp_full_match(trim("xGChain"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xGChain") AS DOUBLE) END) AS xg_chain, MAX(CASE WHEN regexp_full_match(trim("xGBuildup"), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim("xGBuildup") AS DOUBLE) END) AS xg_buildup
    FROM match_rosters GROUP BY match_id, id, team, h_a, CAST(TRY_CAST(match_date AS TIMESTAMP) AS DATE)),
both_sides AS (
    SELECT coalesce(p.match_id, s.match_id) AS match_id, coalesce(p.roster_id, s.roster_id) AS roster_id,
           p.roster_id IS NOT NULL AS on_page, s.roster_id IS NOT NULL AS in_store,
           coalesce((p.goals IS NULL) <> (s.goals IS NULL) OR abs(p.goals - s.goals) > 1e-9 OR (p.shots IS NULL) <> (s.shots IS NULL) OR abs(p.shots - s.shots) > 1e-9 OR (p.xg IS NULL) <> (s.xg IS NULL) OR abs(p.xg - s.xg) > 1e-9 OR (p.key_passes IS NULL) <> (s.key_passes IS NULL) OR abs(p.key_passes - s.key_passes) > 1e-9 OR (p.assists IS NULL) <> (s.assists IS NULL) OR abs(p.assists - s.assists) > 1e-9 OR (p.xa IS NULL) <> (s.xa IS NULL) OR abs(p.xa - s.xa) > 1e-9 OR (p.xg_chain IS NULL) <> (s.xg_chain IS NULL) OR abs(p.xg_chain - s.xg_chain) > 1e-9 OR (p.xg_buildup IS NULL) <> (s.xg_buildup IS NULL) OR abs(p.xg_buildup - s.xg_buildup) > 1e-9 OR p.team IS DISTINCT FROM s.team OR p.h_a IS DISTINCT FROM s.h_a, false) AS differs
    FROM page p FULL JOIN stored s ON p.match_id = s.match_id AND p.roster_id = s.roster_id),
pm AS (
    SELECT match_id,
           COUNT(DISTINCT roster_id) FILTER (WHERE on_page) AS page_rows,
           COUNT(DISTINCT roster_id) FILTER (WHERE in_store) AS stored_rows,
           COUNT(DISTINCT roster_id) FILTER (WHERE on_page AND NOT in_store) AS only_page,
           COUNT(DISTINCT roster_id) FILTER (WHERE in_store AND NOT on_page) AS only_stored,
           COUNT(DISTINCT roster_id) FILTER (WHERE on_page AND in_store AND differs) AS changed
    FROM both_sides GROUP BY 1)
SELECT * FROM pm WHERE page_rows > 0 AND stored_rows > 0
