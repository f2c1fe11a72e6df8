"""Season backtest and upcoming matches, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstat.operators import prepare
from kickstat.operators.features import PPDA_TRAINING, TRAINING_COLUMNS, FeatureBuild
from kickstat.operators.regression import fit_ridge
from kickstat.operators.upcoming import upcoming_fixtures, upcoming_rows
from tests.pages import WEB_PAGES_DDL, fetch, match_page
from tests.test_golden import tables


@pytest.fixture(scope="module")
def rows(spark):
    """Modelling rows of four seasons whose goals follow two features; one feature is constant."""
    random = np.random.default_rng(4)
    made = []
    for number in range(120):
        values = random.normal(size=18)
        values[5] = 3.0
        goals = float(max(0, round(1 + values[1] + values[2] / 2)))
        made.append((f"{number:03}", "A", "B", *map(float, values), goals, str(2014 + number // 30)))
    columns = ", ".join(f"{c} double" for c in (*prepare.FEATURES, prepare.LABEL))
    return spark.createDataFrame(made, f"match_id string, team string, opponent string, {columns}, season string").cache()


def split_at(rows, season):
    split = F.when(F.col("season") < season, "train").otherwise("test")
    return prepare.scale(rows.where(F.col("season") <= season).withColumns({"split": split, "bucket": F.lit(0)}))


def arrays(scaled, split):
    known = scaled.where(F.col("split") == split).orderBy(*prepare.KEYS).collect()
    return np.array([[r[c] for c in prepare.FEATURES] for r in known]), np.array([r.goals for r in known])


def test_ridge_solves_the_normal_equations(rows):
    scaled = split_at(rows, "2016")
    (x, y), (test, _) = arrays(scaled, "train"), arrays(scaled, "test")
    weights = np.linalg.solve(x.T @ x + np.eye(18), x.T @ (y - y.mean()))
    found = [r.regression for r in fit_ridge(scaled).orderBy(*prepare.KEYS).collect()]
    assert np.allclose(found, y.mean() + test @ weights, atol=1e-9)


def test_upcoming_features_are_those_after_the_match(spark):
    rosters, log = tables(spark)
    later = F.col("match_id") == "6"
    fixtures = spark.createDataFrame(
        [("6", dt.date(2021, 9, 5), "A", "B"), ("7", dt.date(2021, 8, 22), "A", "B"), ("8", None, "A", "B"),
         ("9", dt.date(2021, 9, 5), "A", "elsewhere"), ("10", dt.date(2021, 9, 5), "A", "A")],
        "match_id string, match_date date, home string, away string")
    build = FeatureBuild(rosters.where(~later), log.where("date < '2021-09-05'"), ["L"])
    found = {r.team: r for r in upcoming_rows(build, fixtures).collect()}
    stored = {r.team: r for r in FeatureBuild(rosters, log, ["L"]).training().where(later).collect()}
    assert set(found) == {"A", "B"}
    for team, row in found.items():
        for column in set(TRAINING_COLUMNS) - {"match_rank", "goals"}:
            assert row[column] == stored[team][column], column
        assert all(row[c] is not None for c in PPDA_TRAINING)


def test_upcoming_fixtures_use_the_latest_page(spark):
    def page(away: str) -> str:
        return match_page("1", "A", away, "May 2 2022", None)

    pages = spark.createDataFrame([
        fetch(1, "/match/1", page("old"), at="2022-01-17 10:00:00"), fetch(2, "/match/1", page("B")),
        fetch(3, "/match/1", page("error"), 500, "2022-01-19 10:00:00"), fetch(4, "/match/2", page("B"))], WEB_PAGES_DDL)
    stored = spark.createDataFrame([("2",)], "match_id string")
    assert [tuple(r) for r in upcoming_fixtures(pages, stored).collect()] == [("1", dt.date(2022, 5, 2), "A", "B")]
