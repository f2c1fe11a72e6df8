"""Extraction jobs over the crawl table ``pages(page_id, url, fetched_at, status, html)``.

Each job is a projection over the pages, plus at most one shuffle to pick
the latest fetch of a URL or to merge repeated rows. Page text is cut with
regular expressions fitted to the site's fixed templates, payloads are
decoded with built-in string functions, and JSON is read with declared
schemas, so no page content is ever evaluated and no Python UDF runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kickstat.functions.text import cut_between, decode_payload, plain_number, unescape_entities, url_path

MARKERS = ["teamsData", "playersData", "rostersData", "match_info"]

SCRIPT_BODY = r"(?is)<script\b[^>]*>(.*?)</script>"
TITLE_TEXT = r"(?is)<title\b[^>]*>(.*?)</title>"
LABEL_TEXT = r"(?is)<label\b[^>]*\sfor\s*=\s*[\"']{side}[\"'][^>]*>(.*?)</label>"
MATCH_ID_IN_TEXT = r"/match/([0-9]+)"
TITLE_DATE_FORMAT = "MMMM d yyyy"

LEAGUE_PATH = r"^/league/([^/]+)/([^/]+)$"
MATCH_PATH = r"^/match/([0-9]+)$"

# ---- payload schemas ------------------------------------------------------
# Pages may quote numbers, so every value is read as text and cast afterwards.
_PRESS = T.StructType([T.StructField("att", T.StringType()), T.StructField("def", T.StringType())])
_HISTORY_TYPES = {
    "date": "timestamp_ntz", "h_a": "string", "xG": "double", "xGA": "double", "npxG": "double",
    "npxGA": "double", "deep": "bigint", "deep_allowed": "bigint", "scored": "bigint",
    "missed": "bigint", "xpts": "double", "result": "string", "wins": "int", "draws": "int",
    "loses": "int", "pts": "int", "npxGD": "double",
}
HISTORY_ITEM = T.StructType(
    [T.StructField(f, T.StringType()) for f in _HISTORY_TYPES]
    + [T.StructField("ppda", _PRESS), T.StructField("ppda_allowed", _PRESS)])
TEAMS_SCHEMA = T.MapType(T.StringType(), T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("history", T.ArrayType(HISTORY_ITEM)),
]))

PLAYER_FIELDS = ["id", "player_name", "games", "time", "goals", "xG", "assists", "xA", "shots",
                 "key_passes", "yellow_cards", "red_cards", "position", "team_title", "npg",
                 "npxG", "xGChain", "xGBuildup"]
PLAYERS_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in PLAYER_FIELDS]))

ROSTER_FIELDS = ["id", "goals", "own_goals", "shots", "xG", "time", "player_id", "team_id",
                 "position", "player", "h_a", "yellow_card", "red_card", "key_passes", "assists",
                 "xA", "xGChain", "xGBuildup", "positionOrder"]
ROSTERS_SCHEMA = T.MapType(T.StringType(), T.MapType(
    T.StringType(), T.StructType([T.StructField(f, T.StringType()) for f in ROSTER_FIELDS])))
MATCH_INFO_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in
                                  ["id", "league", "season", "h", "a", "team_h", "team_a", "date"]])

# League-history columns produced from a history item, in output order.
LEAGUE_HISTORY_COLUMNS = [
    "league", "year", "team", "team_id", "date", "h_a", "xg", "xga", "npxg", "npxga", "deep",
    "deep_allowed", "scored", "missed", "xpts", "result", "wins", "draws", "losses", "pts",
    "npxgd", "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def",
]

ROSTER_ROW_COLUMNS = [
    "match_id", "match_date", "team", "h_a", "roster_id", "player_id", "player", "team_id",
    "position", "time", "goals", "own_goals", "shots", "xg", "key_passes", "assists", "xa",
    "xg_chain", "xg_buildup", "yellow_card", "red_card", "position_order", "league", "season",
]
_ROSTER_DOUBLES = {"goals": "goals", "own_goals": "own_goals", "shots": "shots", "xg": "xG",
                   "key_passes": "key_passes", "assists": "assists", "xa": "xA",
                   "xg_chain": "xGChain", "xg_buildup": "xGBuildup"}
_ROSTER_INTS = {"time": "time", "yellow_card": "yellow_card", "red_card": "red_card",
                "position_order": "positionOrder"}


# ---- page addressing ------------------------------------------------------
def with_address(pages: DataFrame) -> DataFrame:
    """Add ``path``, ``kind`` (league, match or NULL), ``match_id``, ``league`` and ``year``.

    Only exact paths count: ``/league/<league>/<year>`` and ``/match/<digits>``.
    """
    path = url_path("url")
    league = F.regexp_extract(path, LEAGUE_PATH, 1)
    year = F.regexp_extract(path, LEAGUE_PATH, 2)
    match_id = F.regexp_extract(path, MATCH_PATH, 1)
    return (pages
            .withColumn("path", path)
            .withColumn("kind", F.when(F.col("path").rlike(LEAGUE_PATH), "league")
                        .when(F.col("path").rlike(MATCH_PATH), "match"))
            .withColumn("match_id", F.when(F.col("kind") == "match", match_id))
            .withColumn("league", F.when(F.col("kind") == "league", league))
            .withColumn("year", F.when(F.col("kind") == "league", year)))


def is_good(pages_status: str = "status", html: str = "html") -> Column:
    return (F.col(pages_status) == 200) & F.col(html).isNotNull()


def newest_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key: the one from the latest fetch, then the largest page id."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (rows.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


# ---- payloads ---------------------------------------------------------------
def scripts(html: Column | str = "html") -> Column:
    """Bodies of all <script> elements, in page order."""
    h = F.col(html) if isinstance(html, str) else html
    return F.regexp_extract_all(h, F.lit(SCRIPT_BODY), 1)


def marker_script(script_list: Column, marker: str) -> Column:
    """The last script body that contains ``marker`` (NULL when none does)."""
    holders = F.filter(script_list, lambda s: F.instr(s, marker) > 0)
    return F.try_element_at(holders, F.lit(-1))


def payload(script: Column) -> Column:
    """Decoded text between the first (' and the first ') of a script."""
    return decode_payload(cut_between(script, "('", "')"))


def with_payloads(pages: DataFrame, markers: list[str]) -> DataFrame:
    """Add ``<marker>_script`` and ``<marker>_payload`` for each marker."""
    out = pages.withColumn("_scripts", scripts())
    for m in markers:
        out = out.withColumn(f"{m}_script", marker_script(F.col("_scripts"), m))
        out = out.withColumn(f"{m}_payload", payload(F.col(f"{m}_script")))
    return out.drop("_scripts")


def embedded_payloads(pages: DataFrame, markers: list[str] = MARKERS) -> DataFrame:
    """One row per page and marker found in a script: the decoded payload text."""
    p = with_payloads(pages.where(F.col("html").isNotNull()), markers)
    found = F.array(*[
        F.struct(F.lit(m).alias("marker"), F.col(f"{m}_script").isNotNull().alias("found"),
                 F.col(f"{m}_payload").alias("payload"))
        for m in markers])
    return (p.select("page_id", "url", F.inline(found))
            .where(F.col("found")).drop("found"))


# ---- match pages ------------------------------------------------------------
def metadata_columns(html: Column | str = "html") -> dict[str, Column]:
    """Home and away names from the team labels and the date from the title.

    The last label whose ``for`` is team-home (team-away) wins; names have
    HTML entities decoded and are '' when there is no such label. The date is
    the title text inside the first parentheses, read as 'Month d yyyy'.
    """
    h = F.col(html) if isinstance(html, str) else html

    def label(side: str) -> Column:
        found = F.regexp_extract_all(h, F.lit(LABEL_TEXT.format(side=side)), 1)
        return F.coalesce(unescape_entities(F.try_element_at(found, F.lit(-1))), F.lit(""))

    title = F.regexp_extract(h, TITLE_TEXT, 1)
    date_text = cut_between(title, "(", ")")
    return {"home": label("team-home"), "away": label("team-away"),
            "match_date": F.try_to_date(date_text, TITLE_DATE_FORMAT)}


def match_metadata(pages: DataFrame) -> DataFrame:
    """(page_id, match_id, home, away, match_date) for addressed match pages."""
    return pages.select("page_id", "match_id",
                        *[c.alias(n) for n, c in metadata_columns().items()])


def good_match_pages(pages: DataFrame) -> DataFrame:
    return with_address(pages).where((F.col("kind") == "match") & is_good())


def match_page_rows(pages: DataFrame) -> DataFrame:
    """Match pages with metadata, parsed rosters and a reject reason (NULL when fine)."""
    p = with_payloads(pages, ["rostersData", "match_info"]).withColumns(metadata_columns())
    rosters = F.from_json(F.col("rostersData_payload"), ROSTERS_SCHEMA)
    info = F.from_json(F.col("match_info_payload"), MATCH_INFO_SCHEMA)
    p = (p.withColumn("rosters", F.map_filter(rosters, lambda k, v: k.isin("h", "a")))
         .withColumn("info", info))
    entries = F.aggregate(F.map_values(F.col("rosters")), F.lit(0),
                          lambda acc, side: acc + F.coalesce(F.size(side), F.lit(0)))
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
              .when(F.col("html").isNull(), "no_html")
              .when(F.col("rostersData_script").isNull(), "no_payload")
              .when(F.col("rosters").isNull(), "bad_json")
              .when(F.col("match_date").isNull(), "no_date")
              .when(entries == 0, "empty"))
    return p.withColumn("reason", reason)


def roster_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per roster entry of parsed, accepted match pages."""
    sides = parsed.select(
        "match_id", "match_date", "home", "away",
        F.col("info.league").alias("league"), F.col("info.season").alias("season"),
        F.explode(accepted("rosters")).alias("side", "entries"))
    entries = sides.select("*", F.explode("entries").alias("roster_id", "e")).drop("entries")
    cols = {
        "match_id": F.col("match_id"),
        "match_date": F.col("match_date"),
        "team": F.when(F.col("side") == "h", F.col("home")).otherwise(F.col("away")),
        "h_a": F.col("side"),
        "roster_id": F.col("roster_id"),
        "player_id": F.col("e.player_id"),
        "player": F.col("e.player"),
        "team_id": F.col("e.team_id"),
        "position": F.col("e.position"),
        "league": F.col("league"),
        "season": F.col("season"),
    }
    for dst, src in _ROSTER_DOUBLES.items():
        cols[dst] = plain_number(F.col(f"e.{src}"))
    for dst, src in _ROSTER_INTS.items():
        cols[dst] = plain_number(F.col(f"e.{src}")).try_cast("int")
    return entries.select(*[cols[c].alias(c) for c in ROSTER_ROW_COLUMNS])


def parsed_match_pages(pages: DataFrame) -> DataFrame:
    """Good match pages with their parsed values in place of the page text."""
    return match_page_rows(good_match_pages(pages)).select(
        "url", "fetched_at", "page_id", "match_id", "match_date", "home", "away", "info", "rosters",
        "reason")


def latest_roster_rows(parsed: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Player-match rows from the latest fetch of each parsed match page.

    ``wanted`` holds distinct match ids to narrow the result to. (An inner join
    narrows it, as a semi join would be pushed below the parsing and move page text.)
    """
    if wanted is not None:
        parsed = parsed.join(wanted.select("match_id"), "match_id")
    return roster_rows(newest_per_key(parsed, "url"))


def match_roster_extract(pages: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Player-match rows from the latest good fetch of every match page.

    Pages are parsed where they are read, so that only parsed values, not page
    text, are moved to find the latest fetch of a URL.
    """
    return latest_roster_rows(parsed_match_pages(pages), wanted)


# ---- league pages -----------------------------------------------------------
def league_page_rows(pages: DataFrame, marker: str) -> DataFrame:
    """League-page fetches with the parsed ``marker`` payload and a reject reason."""
    p = with_payloads(with_address(pages).where(F.col("kind") == "league"), [marker])
    text = F.col(f"{marker}_payload")
    if marker == "teamsData":
        parsed = F.from_json(text, TEAMS_SCHEMA)
        entries = F.aggregate(F.map_values(F.col("parsed")), F.lit(0),
                              lambda acc, t: acc + F.coalesce(F.size(t.history), F.lit(0)))
    elif marker == "playersData":
        parsed = F.when(F.ltrim(text).startswith("["), F.from_json(text, PLAYERS_SCHEMA))
        entries = F.size(F.col("parsed"))
    else:
        raise ValueError(f"no league payload called {marker!r}")
    p = p.withColumn("parsed", parsed)
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
              .when(F.col("html").isNull(), "no_html")
              .when(F.col(f"{marker}_script").isNull(), "no_payload")
              .when(F.col("parsed").isNull(), "bad_json")
              .when(entries == 0, "empty"))
    return p.withColumn("reason", reason)


def league_history_rows(parsed: DataFrame) -> DataFrame:
    """One row per team history item of accepted league pages, newest fetch per key."""
    teams = parsed.select(
        "page_id", "fetched_at", "league", "year", F.explode(accepted(F.map_values("parsed"))).alias("t"))
    items = teams.select("page_id", "fetched_at", "league", "year",
                         F.col("t.title").alias("team"), F.col("t.id").alias("team_id"),
                         F.explode("t.history").alias("h"))
    renamed = {"loses": "losses"}
    values = [F.col(f"h.{field}").try_cast(kind).alias(renamed.get(field, field.lower()))
              for field, kind in _HISTORY_TYPES.items()]
    pressing = [F.col(f"h.{field}.{part}").try_cast("double").alias(f"{field}_{part}")
                for field in ("ppda", "ppda_allowed") for part in ("att", "def")]
    rows = items.select("page_id", "fetched_at", "league", "year", "team", "team_id", *values, *pressing)
    return newest_per_key(rows, "league", "team", "date").select(*LEAGUE_HISTORY_COLUMNS)


def player_season_rows(parsed: DataFrame) -> DataFrame:
    """One row per player element of accepted league pages, newest fetch per key."""
    rows = parsed.select("page_id", "fetched_at", "league", "year", F.inline(accepted("parsed")))
    out = newest_per_key(rows, "league", "year", "id")
    return out.select("league", "year", *PLAYER_FIELDS)


def accepted(c: Column | str) -> Column:
    """The parsed value of an accepted page, NULL for a rejected one.

    Rows are generated from this instead of filtering on the reason first: a
    filter on the reason would be pushed below the projection and make Spark
    decode and parse every page twice.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.when(F.col("reason").isNull(), value)


def rejects(parsed: DataFrame) -> DataFrame:
    """(page_id, url, kind, reason) for every page that yields no rows.

    The one-row generator keeps the reason filter above the parse (a filter on
    generated columns is not pushed below the generator).
    """
    one = F.array(F.struct("page_id", "url", "kind", "reason"))
    return parsed.select(F.inline(one)).where(F.col("reason").isNotNull())


# ---- sitemaps ---------------------------------------------------------------
def sitemap_listings(pages: DataFrame) -> DataFrame:
    """Every /match/<digits> occurrence in the good sitemap fetches, one row each."""
    path = url_path("url")
    maps = pages.where(is_good() & path.startswith("/sitemap") & path.endswith(".xml"))
    return maps.select(F.explode(F.regexp_extract_all("html", F.lit(MATCH_ID_IN_TEXT), 1))
                       .alias("match_id"))


def sitemap_match_ids(pages: DataFrame) -> DataFrame:
    """Distinct listed match ids with their number of listings."""
    return sitemap_listings(pages).groupBy("match_id").agg(F.count(F.lit(1)).alias("listings"))
