"""Past meetings, line-up form and repaired matches on small leagues made up for the tests."""

from __future__ import annotations

import datetime as dt
from kickstat.operators.matchups import head_to_head, lineup_form

RESULTS = "match_id string, match_date date, home string, away string, home_goals double, away_goals double"


def day(n: int | None) -> dt.date | None:
    return n and dt.date(2021, 1, n)


def test_meetings_mirror_and_ignore_the_same_day(spark):
    rows = [("1", day(1), "A", "B", 2.0, 0.0), ("2", day(5), "B", "A", 1.0, 1.0), ("3", day(5), "A", "B", 0.0, 4.0),
            ("4", day(9), "A", "B", 0.0, 0.0), ("5", day(9), "A", "", 1.0, 0.0), ("6", day(9), "A", None, 1.0, 0.0),
            ("7", None, "A", "B", 9.0, 9.0), ("8", day(2), "A", "A", 9.0, 9.0)]
    found = {(r.match_id, r.team): tuple(r)[4:] for r in head_to_head(spark.createDataFrame(rows, RESULTS)).collect()}
    none = (0, 0, 0, 0, 0.0, 0.0)
    assert found == {
        ("1", "A"): none, ("1", "B"): none, ("7", "A"): none, ("7", "B"): none,
        ("2", "A"): (1, 1, 0, 0, 2.0, 0.0), ("2", "B"): (1, 0, 0, 1, 0.0, 2.0),
        ("3", "A"): (1, 1, 0, 0, 2.0, 0.0), ("3", "B"): (1, 0, 0, 1, 0.0, 2.0),
        ("4", "A"): (3, 1, 1, 1, 3.0, 5.0), ("4", "B"): (3, 1, 1, 1, 5.0, 3.0)}
