"""Incremental loads, the CSV copy and the streaming jobs on pages built in the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kickstat.functions.text import plain_number, plain_text
from kickstat.plans import features
from kickstat.plans.refresh import read_training_store, refresh_training_store, write_training_store
from kickstat.operators.features import TRAINING_COLUMNS, FeatureBuild
from kickstat.sources import tables
from tests.pages import WEB_PAGES_DDL, fetch, match_page
from tests.test_golden import tables as golden_tables

SITEMAP = "<urlset>" + "".join(f"<url><loc>https://x/match/{i}</loc></url>" for i in (500, 501, 502)) + "</urlset>"


def player(pid, side, team, goals="1"):
    # Made-up player entry.
    return {"id": pid, "goals": goals, "own_goals": "0", "shots": "2", "xG": "0.4", "time": "90",
            "player_id": "p" + pid, "team_id": "t", "position": "FW", "player": "Ann, \"Jo\"",
            "h_a": side, "yellow_card": "0", "red_card": "0", "key_passes": "1", "assists": "0",
            "xA": "0.1", "xGChain": "0.2", "xGBuildup": "0.1", "positionOrder": "1"}


def page(mid, day="May 2 2021"):
    rost = {"h": {f"{mid}1": player(f"{mid}1", "h", "Home")}, "a": {f"{mid}2": player(f"{mid}2", "a", "Away")}}
    return match_page(str(mid), "Home", "Away", day, rost)


def crawl_pages(spark):
    return spark.createDataFrame([
        fetch(1, "/sitemap-00-0.xml", SITEMAP),
        fetch(2, "/match/500", page(500)),
        fetch(3, "/match/501", None, status=500),
        fetch(4, "/match/501", page(501), at="2022-01-17 11:00:00"),
        fetch(5, "/match/502", "<html>not found</html>", status=404),
    ], WEB_PAGES_DDL)


def write_files(spark, pages, folder, groups):
    for i, ids in enumerate(groups):
        pages.where(pages.page_id.isin(ids)).coalesce(1).write.mode("append").parquet(folder)


def test_training_store_refresh_equals_rebuild(spark, workdir, root):
    d = os.path.join(root, "sf0.001")
    rosters, log = tables.match_rosters(spark, d), tables.team_match_log(spark, d)
    store = os.path.join(workdir, "training")
    refresh_training_store(spark, store, rosters.where("match_date < '2020-01-01'"),
                           log.where("date < '2020-01-01'"), "EPL")
    refresh_training_store(spark, store, rosters, log, "EPL")
    rebuilt = FeatureBuild(rosters, log, ["EPL"]).training().select(*TRAINING_COLUMNS)
    got = sorted(str(r) for r in read_training_store(spark, store).collect())
    assert got == sorted(str(r) for r in rebuilt.collect())
    assert refresh_training_store(spark, store, rosters, log, "EPL").isEmpty()


def test_training_refresh_leaves_other_teams_alone(spark, workdir):
    """A load for one pair of teams computes neither teams they never met nor all matches of those they did."""
    rosters, log = golden_tables(spark)
    for copy in ("x", "y"):  # more groups of teams that never meet the first
        renamed = F.concat("team", F.lit(copy))
        more, more_log = golden_tables(spark)
        rosters = rosters.unionByName(more.withColumns({"team": renamed, "match_id": F.concat("match_id", F.lit(copy))}))
        log = log.unionByName(more_log.withColumn("team", renamed))
    store = os.path.join(workdir, "training")

    def check(rosters, log, teams):
        written = refresh_training_store(spark, store, rosters, log, "L")
        assert {r.team for r in written.collect()} == teams
        rebuilt = FeatureBuild(rosters, log, ["L"]).training().select(*TRAINING_COLUMNS)
        assert sorted(str(r) for r in read_training_store(spark, store).collect()) == sorted(
            str(r) for r in rebuilt.collect())

    every = {team + copy for team in "ABC" for copy in ("", "x", "y")}
    check(rosters.where("match_id <> '6x'"), log, every)
    check(rosters, log, {"Ax", "Bx", "Cx"})
    # A side loses its rows: the match of the other, whose own rows stay, has no opponent any more.
    check(rosters.where("NOT (match_id = '3y' AND team = 'Cy')"), log, {"Ay", "By", "Cy", None})
    check(rosters.where("team NOT LIKE '%x'"), log, {"Ay", "By", "Cy"})


def test_training_refresh_stores_no_teams_of_other_leagues(spark, workdir):
    rosters, log = golden_tables(spark)
    more, more_log = golden_tables(spark)
    renamed = F.concat("team", F.lit("x"))
    rosters = rosters.unionByName(more.withColumns({"team": renamed, "match_id": F.concat("match_id", F.lit("x"))}))
    log = log.unionByName(more_log.withColumns({"team": renamed, "league": F.lit("other")}))
    store = os.path.join(workdir, "training")
    refresh_training_store(spark, store, rosters.where("match_id NOT LIKE '6%'"), log, "L")
    refresh_training_store(spark, store, rosters, log, "L")
    folders = {name for name in os.listdir(store) if name.startswith("team_part=")}
    assert folders == {f"team_part=team {team}" for team in "ABC"}


def test_training_store_drops_vanished_teams_and_keeps_empty_names(spark, workdir, root):
    d = os.path.join(root, "sf0.001")
    rosters, log = tables.match_rosters(spark, d), tables.team_match_log(spark, d)
    rebuilt = FeatureBuild(rosters, log, ["EPL"]).training()
    store = os.path.join(workdir, "training")
    extra = rebuilt.limit(3).withColumn("team", F.lit("Gone Rovers"))  # a team made up for the test
    unnamed = rebuilt.limit(2).withColumn("team", F.lit("")).unionByName(
        rebuilt.limit(2).withColumn("team", F.lit(None).cast("string")))
    write_training_store(rebuilt.unionByName(extra).unionByName(unnamed), store)
    names = [r.team for r in read_training_store(spark, store).collect()]
    assert (names.count("Gone Rovers"), names.count(""), names.count(None)) == (3, 2, 2)
    refresh_training_store(spark, store, rosters, log, "EPL")
    got = [str(r) for r in read_training_store(spark, store).collect()]
    assert sorted(got) == sorted(str(r) for r in rebuilt.select(*TRAINING_COLUMNS).collect())


def test_small_measures_are_stored_as_plain_decimals(spark):
    values = spark.createDataFrame([(0.0005,), (7.0,), (-1.5e-7,), (None,), (2.5e8,)], "x double")
    text = [r[0] for r in values.select(plain_text("x")).collect()]
    assert text == ["0.0005", "7.0", "-0.00000015", None, "250000000"]
    back = values.select(plain_number(plain_text("x"))).collect()
    assert [r[0] for r in back] == [0.0005, 7.0, -1.5e-7, None, 2.5e8]


def test_all_leagues_hold_the_rows_of_each_league(spark, root):
    folder = os.path.join(root, "sf0.001")
    every = features.training_table_all_leagues(spark, folder).persist()
    leagues = [r.league for r in every.select("league").distinct().collect()]
    assert len(leagues) > 1
    for league in leagues[:2]:
        alone = features.training_table(spark, folder, league)
        rows = every.where(F.col("league") == league).select(*alone.columns)
        assert rows.exceptAll(alone).isEmpty() and alone.exceptAll(rows).isEmpty()
