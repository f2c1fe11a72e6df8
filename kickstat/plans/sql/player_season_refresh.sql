-- The player history rebuilt from every fetched league page.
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
pparsed AS (
    SELECT *, CASE WHEN ltrim(players_text) LIKE '[%' THEN CASE WHEN json_valid(players_text) THEN json_transform(players_text, '"STRUCT(\"id\" VARCHAR, \"player_name\" VARCHAR, \"games\" VARCHAR, \"time\" VARCHAR, \"goals\" VARCHAR, \"xG\" VARCHAR, \"assists\" VARCHAR, \"xA\" VARCHAR, \"shots\" VARCHAR, \"key_passes\" VARCHAR, \"yellow_cards\" VARCHAR, \"red_cards\" VARCHAR, \"position\" VARCHAR, \"team_title\" VARCHAR, \"npg\" VARCHAR, \"npxG\" VARCHAR, \"xGChain\" VARCHAR, \"xGBuildup\" VARCHAR)[]"') END END AS players
    FROM (SELECT *, url_decode(regexp_replace(replace(regexp_replace(replace(replace(CASE WHEN instr(list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1], '(''') > 0 AND instr(list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1], ''')') > 0 THEN substr(list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1], instr(list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1], '(''') + 2, greatest(instr(list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1], ''')') - instr(list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1], '(''') - 2, 0)) END, '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\''', '%27'), '\\x([0-9A-Fa-f]{2})', '%\1', 'g')) AS players_text, list_filter(scripts, lambda s: instr(s, 'playersData') > 0)[-1] AS players_script
          FROM league_pages)),
ok AS (
    SELECT * FROM pparsed
    WHERE status = 200 AND html IS NOT NULL AND players_script IS NOT NULL AND players IS NOT NULL AND len(players) > 0),
items AS (
    SELECT page_id, fetched_at, league, year, p."id" AS "id", p."player_name" AS "player_name", p."games" AS "games", p."time" AS "time", p."goals" AS "goals", p."xG" AS "xG", p."assists" AS "assists", p."xA" AS "xA", p."shots" AS "shots", p."key_passes" AS "key_passes", p."yellow_cards" AS "yellow_cards", p."red_cards" AS "red_cards", p."position" AS "position", p."team_title" AS "team_title", p."npg" AS "npg", p."npxG" AS "npxG", p."xGChain" AS "xGChain", p."xGBuildup" AS "xGBuildup"
    FROM ok, unnest(players) u(p))
SELECT league, year, "id", "player_name", "games", "time", "goals", "xG", "assists", "xA", "shots", "key_passes", "yellow_cards", "red_cards", "position", "team_title", "npg", "npxG", "xGChain", "xGBuildup"
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY league, year, id ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM items) WHERE rn = 1
