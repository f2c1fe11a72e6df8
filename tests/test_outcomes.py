"""Outcome chances against strengths fitted to each match's past, and seasons against all their endings."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from kickstat.operators.outcomes import match_outcome_odds, outcome_chances, season_projection
from kickstat.operators.strengths import team_strengths

RESULTS = ("match_id string, match_date date, league string, season string, home string, away string, "
           "home_goals double, away_goals double, result string")
MONDAY = dt.date(2021, 8, 2)


def row(number, day, home, away, own, other, league="L", season="1"):
    result = "H" if own > other else "A" if own < other else "D"
    date = None if day is None else MONDAY + dt.timedelta(day)
    return str(number), date, league, season, home, away, float(own), float(other), result


def expected_goals(spark, past, home, away):
    """Expected goals by the strengths of ``past`` as one season; the level follows from the goals."""
    one_season = [(*r[:3], "", *r[4:]) for r in past]
    teams = {r.team: (r.attack, r.defence, r.home_advantage)
             for r in team_strengths(spark.createDataFrame(one_season, RESULTS)).collect()}
    advantage = next(iter(teams.values()))[2]

    def sides(own, other):
        (a, d, _), (b, e, _) = (teams.get(t, (1.0, 1.0, None)) for t in (own, other))
        return advantage * a * e, b * d

    level = sum(r[6] + r[7] for r in past) / sum(sum(sides(r[4], r[5])) for r in past)
    return [level * side for side in sides(home, away)]


def poisson(mean, count):
    return math.exp(-mean) * mean ** count / math.factorial(count)


def test_outcome_chances():
    for home, away in ((1.4, 0.9), (0.01, 6.0), (3.0, 3.0)):
        ends = {(i, j): poisson(home, i) * poisson(away, j) for i in range(60) for j in range(60)}
        want = [sum(p for (i, j), p in ends.items() if test(i, j)) for test in (int.__gt__, int.__eq__, int.__lt__)]
        assert np.allclose(outcome_chances(home, away), want, atol=1e-12)
    assert sum(outcome_chances(900.0, 1e-6)) == pytest.approx(1)


def test_outcome_chances_of_many_matches_at_once():
    home, away = np.array([1.4, 0.2, 30.0]), np.array([1.1, 2.5, 0.01])
    want = [outcome_chances(*means) for means in zip(home, away, strict=True)]
    assert np.allclose(np.transpose(outcome_chances(home, away)), want, atol=1e-12)


@pytest.fixture(scope="module")
def matches():
    """Results made up for the test: two groups that never meet, five matches a week."""
    random = np.random.default_rng(5)
    pairs = [p for group in ("ABCD", "WXYZ") for p in itertools.permutations(group, 2)]
    return [row(n, 7 * (n // 5) + n % 7, *pairs[i], *random.poisson((1.8, 1.1)), season=str(1 + n // 12))
            for n, i in enumerate(random.permutation(len(pairs)))]


def test_odds_use_earlier_weeks_only(spark, matches):
    odd = [row("sunday", 6, "A", "new", 1, 0, "M"), row("monday", 7, "A", "new", 0, 2, "M"),
           row("undated", None, "A", "B", 9, 9), row("unnamed", 3, "", "B", 9, 9), row("later", 14, "new", "A", 1, 0, "M")]
    found = {r.match_id: r for r in match_outcome_odds(spark.createDataFrame(matches + odd, RESULTS)).collect()}
    assert set(found) == {r[0] for r in matches + odd} - {"unnamed"}
    for name in ("sunday", "monday", "undated", "0"):  # no past, one without away goals, no date, no past
        assert found[name].home_expected is None and found[name].draw is None
    assert found["later"].home_expected is not None
    for number in (7, 16, 23):
        match = matches[number]
        start = match[1] - dt.timedelta(match[1].weekday())
        got = found[match[0]]
        want = expected_goals(spark, [r for r in matches if r[1] < start], match[4], match[5])
        assert np.allclose([got.home_expected, got.away_expected], want, atol=1e-7)
        assert np.allclose([got.home_win, got.draw, got.away_win], outcome_chances(*want), atol=1e-7)
        assert got.result == match[8]


def test_later_goals_change_no_earlier_odds(spark, matches):
    changed = [(*r[:6], r[6] + 3, *r[7:]) if r[1] >= MONDAY + dt.timedelta(14) else r for r in matches]
    before, after = ({r.match_id: r for r in match_outcome_odds(spark.createDataFrame(m, RESULTS)).collect()}
                     for m in (matches, changed))
    same = {r[0] for r in matches if r[1] < MONDAY + dt.timedelta(21)}
    for name in before:
        assert (before[name].home_expected == after[name].home_expected) == (name in same)


def test_projection_equals_all_endings(spark):
    played = [row(1, 0, "A", "B", 1, 0), row(2, 1, "B", "C", 2, 2), row(3, 2, "C", "A", 0, 1), row(4, 3, "B", "A", 1, 1)]
    others = [row(5, 0, "A", "B", 5, 1, season="0"), row(6, 0, "X", "Y", 0, 0, league="M"),
              row(7, 0, "D", "E", 2, 1)]
    table = spark.createDataFrame(played + others, RESULTS)
    found = {r.team: r for r in season_projection(table).collect()}
    assert set(found) == set("ABCDE")  # neither the old season nor the league without goals
    left = [("A", "C"), ("C", "B")]
    means = [expected_goals(spark, [*played, others[2]], *pair) for pair in left]
    points, places, titles = dict.fromkeys("ABC", 0.0), dict.fromkeys("ABC", 0.0), dict.fromkeys("ABC", 0.0)
    for goals in itertools.product(range(9), repeat=4):
        chance = math.prod(poisson(m, g) for m, g in zip([*means[0], *means[1]], goals, strict=True))
        table = {t: [0, 0, 0] for t in "ABC"}
        for home, away, own, other in [(r[4], r[5], r[6], r[7]) for r in played] + [
                (*left[0], *goals[:2]), (*left[1], *goals[2:])]:
            for team, scored, conceded in ((home, own, other), (away, other, own)):
                won = 3 if scored > conceded else int(scored == conceded)
                table[team] = [a + b for a, b in zip(table[team], (won, scored - conceded, scored), strict=True)]
        order = sorted("ABC", key=lambda t: ([-v for v in table[t]], t))
        for place, team in enumerate(order, 1):
            points[team] += chance * table[team][0]
            places[team] += chance * place
        titles[order[0]] += chance
    for team in "ABC":
        got = found[team]
        assert got.expected_points == pytest.approx(points[team], abs=0.01)
        assert got.mean_place == pytest.approx(places[team], abs=0.03)
        assert got.title_chance == pytest.approx(titles[team], abs=0.02)
    assert {t: (r.played, r.points, r.remaining) for t, r in found.items()} == {
        "A": (3, 7, 1), "B": (3, 2, 1), "C": (2, 1, 2), "D": (1, 3, 1), "E": (1, 0, 1)}
    assert sum(found[t].title_chance for t in "ABC") == pytest.approx(1)
    again = {r.team: r for r in season_projection(spark.createDataFrame((played + others)[::-1], RESULTS)).collect()}
    assert again == found


def test_empty_results(spark):
    empty = spark.createDataFrame([], RESULTS)
    assert match_outcome_odds(empty).isEmpty() and season_projection(empty).isEmpty()
