-- The league history rebuilt from every fetched league page.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH addressed AS (
    SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path FROM web_pages),
match_pages AS (
    SELECT *, regexp_extract(path, '^/match/([0-9]+)$', 1) AS match_id, regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script>', 1) AS scripts
    FROM addressed WHERE regexp_matches(path, '^/match/([0-9]+)$')),
league_pages AS (
    SELECT *, regexp_extract(path, '^/league/([^/]+)/([^/]+)$', 1) AS league, regexp_extract(path, '^/league/([^/]+)/([^/]+)$', 2) AS year,
           regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script>', 1) AS scripts
    FROM addressed WHERE regexp_matches(path, '^/league/([^/]+)/([^/]+)$')),
lparsed AS (
    SELECT *, CASE WHEN json_valid(teams_text) THEN json_transform(teams_text, '"MAP(VARCHAR, STRUCT(id VARCHAR, title VARCHAR, history STRUCT(h_a VARCHAR, \"xG\" DOUBLE, \"xGA\" DOUBLE, \"npxG\" DOUBLE, \"npxGA\" DOUBLE, ppda STRUCT(att DOUBLE, def DOUBLE), ppda_allowed STRUCT(att DOUBLE, def DOUBLE), deep BIGINT, deep_allowed BIGINT, scored BIGINT, missed BIGINT, xpts DOUBLE, result VARCHAR, date VARCHAR, wins INTEGER, draws INTEGER, loses INTEGER, pts INTEGER, \"npxGD\" DOUBLE)[]))"') END AS teams
    FROM (SELECT *, url_decode(regexp_replace(replace(regexp_replace(replace(replace(CASE WHEN instr(list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1], '(''') > 0 AND instr(list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1], ''')') > 0 THEN substr(list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1], instr(list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1], '(''') + 2, greatest(instr(list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1], ''')') - instr(list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1], '(''') - 2, 0)) END, '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\''', '%27'), '\\x([0-9A-Fa-f]{2})', '%\1', 'g')) AS teams_text, list_filter(scripts, lambda s: instr(s, 'teamsData') > 0)[-1] AS teams_script
          FROM league_pages)),
lchecked AS (
    SELECT *, CASE
        WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
        WHEN html IS NULL THEN 'no_html'
        WHEN teams_script IS NULL THEN 'no_payload'
        WHEN teams IS NULL THEN 'bad_json'
        WHEN coalesce(list_sum(list_transform(map_values(teams), lambda t: coalesce(len(t.history), 0))), 0) = 0 THEN 'empty'
        END AS reason
    FROM lparsed),
teams AS (
    SELECT page_id, fetched_at, league, year, t
    FROM lchecked, unnest(map_values(teams)) u(t) WHERE reason IS NULL),
items AS (
    SELECT page_id, fetched_at, league, year, t.title AS team, t.id AS team_id, TRY_CAST(h.date AS TIMESTAMP) AS date, h.h_a AS h_a,
       h."xG" AS xg, h."xGA" AS xga, h."npxG" AS npxg, h."npxGA" AS npxga, h.deep AS deep, h.deep_allowed AS deep_allowed,
       h.scored AS scored, h.missed AS missed, h.xpts AS xpts, h.result AS result, h.wins AS wins, h.draws AS draws,
       h.loses AS losses, h.pts AS pts, h."npxGD" AS npxgd, h.ppda.att AS ppda_att, h.ppda.def AS ppda_def,
       h.ppda_allowed.att AS ppda_allowed_att, h.ppda_allowed.def AS ppda_allowed_def
    FROM teams, unnest(t.history) v(h))
SELECT league, year, team, team_id, date, h_a, xg, xga, npxg, npxga, deep, deep_allowed, scored, missed, xpts,
       result, wins, draws, losses, pts, npxgd, ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY league, team, date ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM items) WHERE rn = 1
