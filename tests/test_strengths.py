"""Team strengths: the penalised likelihood is at its top, over groups of teams that never meet."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from kickstat.operators.strengths import team_strengths

RESULTS = "league string, season string, home string, away string, home_goals double, away_goals double"


@pytest.fixture(scope="module")
def matches():
    """Results made up for the test: two groups of teams in season 1, a chain of teams in season 2."""
    random = np.random.default_rng(3)
    rows = []
    for group in ("A", "B"):
        teams = [f"{group}{i}" for i in range(7)]
        rows += [("L", "1", home, away, float(random.poisson(1.5 + (home < away))), float(random.poisson(1.0)))
                 for home in teams for away in teams if home != away]
    rows += [("L", "2", f"C{i}", f"C{i + 1}", float(i % 3), 1.0) for i in range(9)]
    return rows


def test_gradient_is_zero(spark, matches):
    found = team_strengths(spark.createDataFrame(matches, RESULTS)).collect()
    assert len(found) == 14 + 10
    for season in ("1", "2"):
        rows = [r for r in matches if r[1] == season]
        teams = {r.team: r for r in found if r.season == season}
        advantage, = {round(r.home_advantage, 12) for r in teams.values()}
        sides = [(h, a, goals, advantage) for _, _, h, a, goals, _ in rows] + [
            (a, h, goals, 1.0) for _, _, h, a, _, goals in rows]
        shares = [v * teams[own].attack * teams[other].defence for own, other, _, v in sides]
        base = sum(goals for *_, goals, _ in sides) / sum(shares)  # solves the gradient by m
        attack, defence, home = defaultdict(float), defaultdict(float), 0.0
        for (own, other, goals, v), share in zip(sides, shares, strict=True):
            attack[own] += goals - base * share
            defence[other] += goals - base * share
        home = sum(goals - base * share for (_, _, goals, _), share in zip(sides[:len(rows)], shares, strict=False))
        assert abs(home) < 1e-7
        for name, r in teams.items():
            assert abs(attack[name] - math.log(r.attack)) < 1e-7
            assert abs(defence[name] - math.log(r.defence)) < 1e-7
            assert r.matches == sum(name in row for row in rows)


def test_seasons_without_a_solution(spark):
    rows = [("L", "1", "A", "B", 1.0, 0.0), ("L", "2", "A", "B", 0.0, 0.0), ("L", "3", "A", "", 1.0, 1.0),
            ("L", "4", "A", None, 1.0, 1.0), ("L", "5", "A", "A", 1.0, 1.0)]
    assert team_strengths(spark.createDataFrame(rows, RESULTS)).isEmpty()
    alone = team_strengths(spark.createDataFrame([("L", "6", "A", "B", 1.0, 1.0)], RESULTS)).collect()
    assert [(r.team, r.matches, round(r.attack, 9), round(r.home_advantage, 9)) for r in sorted(alone)] == [
        ("A", 1, 1.0, 1.0), ("B", 1, 1.0, 1.0)]
