"""Chances of match outcomes from team strengths: before each match, and for the rest of a season."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstat.operators.reports import paired_matches
from kickstat.operators.strengths import (SEASON, Goals, Group, by_group, dealt, first_levels, season_group,
                                          season_pairs, settled_levels, team_places, with_groups)
from kickstat.session import materialize

SEED = 42
#: Seasons played out per pool. A chance is then off by 0.0035 (one standard deviation) at most.
SIMULATIONS = 20_000
#: Numbers in the largest temporary array of a task.
CHUNK = 2_000_000
WIN, DRAW = 3, 1

WEEK = ["league", "week"]
_WEEK_REPORT = "league string, week long, gm double, gv double, hmm double, hmv double, hvv double"
_ODDS = ("league string, week long, home string, away string, home_expected double, away_expected double, "
         "home_win double, draw double, away_win double")
_PROJECTION = ("league string, season string, team string, played long, points long, remaining long, "
               "expected_points double, mean_place double, title_chance double")


def outcome_chances(home: float | np.ndarray, away: float | np.ndarray) -> tuple:
    """Chances of a home win, a draw and an away win of independent Poisson goals with these means."""
    means = np.stack([home, away])[..., None]
    most = means.max()
    counts = np.arange(int(most + 12 * np.sqrt(most)) + 40)  # more goals have a chance below 1e-15
    log_factorial = np.cumsum(np.log(np.maximum(counts, 1)))
    own, other = np.exp(counts * np.log(means) - means - log_factorial)
    fewer_own, fewer_other = (np.cumsum(side, axis=-1)[..., :-1] for side in (own, other))
    chances = np.stack([(own[..., 1:] * fewer_other).sum(axis=-1), (own * other).sum(axis=-1),
                        (other[..., 1:] * fewer_own).sum(axis=-1)])
    return tuple(chances / chances.sum(axis=0))


# ---- forecasts before each match ---------------------------------------------
def _weeks(rows: pd.DataFrame, levels: pd.DataFrame) -> Iterator[tuple[int, Group, np.ndarray, np.ndarray, np.ndarray]]:
    """Per week: the strengths that earlier weeks give, the week's rows, and the places of their teams."""
    teams, home, away = team_places(rows)
    order = np.argsort(rows["week"].to_numpy(), kind="stable")
    weeks, home, away = rows["week"].to_numpy()[order], home[order], away[order]
    counts = {name: rows[name].to_numpy()[order] for name in ("home_goals", "away_goals", "matches")}
    goals, seen, start = Goals(len(teams)), 0, None
    for week, m, v in levels.sort_values("week")[["week", "m", "v"]].itertuples(index=False):
        first, last = np.searchsorted(weeks, [week, week + 1])
        past = slice(seen, first)
        goals.add(home[past], away[past], {name: values[past] for name, values in counts.items()})
        group = Group(goals, m, v, start)
        seen, start = first, group.strengths
        yield week, group, order[first:last], home[first:last], away[first:last]


def _report(rows: pd.DataFrame, levels: pd.DataFrame) -> pd.DataFrame:
    league = rows["league"].iloc[0]
    return pd.DataFrame([(league, week, *group.report()) for week, group, *_ in _weeks(rows, levels)],
                        columns=[*WEEK, "gm", "gv", "hmm", "hmv", "hvv"])


def _odds(rows: pd.DataFrame, levels: pd.DataFrame) -> pd.DataFrame:
    places, found = [np.zeros(0, dtype=int)], [np.zeros((5, 0))]
    for _, group, own, home, away in _weeks(rows, levels):
        if len(own):
            rates = [rate[home, away] for rate in group.rates()]
            places.append(own)
            found.append(np.stack([*rates, *outcome_chances(*rates)]))
    names = ["home_expected", "away_expected", "home_win", "draw", "away_win"]
    return rows[[*WEEK, "home", "away"]].iloc[np.concatenate(places)].assign(
        **dict(zip(names, np.concatenate(found, axis=1), strict=True)))


def match_outcome_odds(results: DataFrame) -> DataFrame:
    """Expected goals and chances of each outcome, per match, from the matches of earlier weeks alone.

    Weeks begin on Monday. The strengths are fitted to all earlier matches of the league as if they
    were one season. One task follows a group of teams through all weeks, adding each week's goals to
    the past, so no match is copied to later weeks. Matches without a date, or with a past without
    home or away goals, have no forecast.
    """
    matches = materialize(paired_matches(results).withColumn(
        "week", F.floor((F.unix_date("match_date") + 3) / 7)))  # day 0 was a Thursday
    rows = materialize(with_groups(matches.where("week IS NOT NULL").groupBy(*WEEK, "home", "away").agg(
        F.count("*").alias("matches"), F.sum("home_goals").alias("home_goals"),
        F.sum("away_goals").alias("away_goals")).withColumn("season", F.lit(""))).drop("season"))
    groups = materialize(rows.select("league", "group").distinct())
    past = Window.partitionBy("league").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    sums = ("matches", "home_goals", "away_goals")
    totals = rows.groupBy(*WEEK).agg(*[F.sum(c).alias(c) for c in sums]).select(
        *WEEK, *[F.sum(c).over(past).alias(c) for c in sums])

    def follow(level: DataFrame, task: Callable, schema: str) -> DataFrame:
        # Fresh aliases: both sides come from the same rows, and the cogroup needs distinct columns.
        levels = level.join(groups, "league").select(*[F.col(c).alias(c) for c in (*WEEK, "group", "m", "v")])
        open_rows = rows.join(level, "league", "left_semi")
        return (dealt(open_rows, "league", "group").groupBy("league", "group")
                .cogroup(levels.groupBy("league", "group")).applyInPandas(task, schema))

    level = materialize(settled_levels(first_levels(totals, WEEK), WEEK,
                                       lambda level: follow(level, _report, _WEEK_REPORT)))
    return matches.join(follow(level, _odds, _ODDS), [*WEEK, "home", "away"], "left").select(
        "match_id", "match_date", "league", "home", "away", "home_expected", "away_expected",
        "home_win", "draw", "away_win", "result")


# ---- the rest of the season -----------------------------------------------------
def _project(pairs: pd.DataFrame) -> pd.DataFrame:
    """Play out the outstanding matches of one pool of teams."""
    teams, group = season_group(pairs)
    _, home, away = team_places(pairs)
    league, season = pairs.loc[pairs.index[0], SEASON]
    n = len(teams)
    points = np.zeros(n)
    lost = pairs["matches"] - pairs["home_wins"] - pairs["draws"]
    np.add.at(points, home, WIN * pairs["home_wins"] + DRAW * pairs["draws"])
    np.add.at(points, away, WIN * lost + DRAW * pairs["draws"])
    scored = group.goals.sum(axis=(0, 2))
    ahead = scored - group.goals.sum(axis=(0, 1))

    hosts, guests = np.nonzero((group.played[0] == 0) & ~np.eye(n, dtype=bool))
    means = [rate[hosts, guests] for rate in group.rates()]
    expected = points.copy()
    for host, guest, *rates in zip(hosts, guests, *means, strict=True):
        win, draw, loss = outcome_chances(*rates)
        expected[host] += WIN * win + DRAW * draw
        expected[guest] += WIN * loss + DRAW * draw

    random = np.random.default_rng([SEED, zlib.crc32("\n".join([league, season, *teams]).encode())])
    places, titles, done = np.zeros(n), np.zeros(n), 0
    while done < SIMULATIONS:
        size = min(SIMULATIONS - done, max(1, CHUNK // n ** 2))
        own, other = np.zeros((2, size, n, n))
        own[:, hosts, guests], other[:, hosts, guests] = (random.poisson(mean, (size, len(hosts))) for mean in means)
        met = np.zeros((n, n), dtype=bool)
        met[hosts, guests] = True
        drawn = DRAW * (own == other)
        home_points, away_points = ((WIN * won + drawn) * met for won in (own > other, own < other))
        final = points + home_points.sum(axis=2) + away_points.sum(axis=1)
        goals = own.sum(axis=2) + other.sum(axis=1)
        difference = ahead + goals - own.sum(axis=1) - other.sum(axis=2)
        names = np.broadcast_to(np.arange(n), final.shape)
        order = np.lexsort((names, -(scored + goals), -difference, -final), axis=1)
        np.add.at(places, order, np.broadcast_to(np.arange(1, n + 1), order.shape))
        titles += np.bincount(order[:, 0], minlength=n)
        done += size
    return pd.DataFrame({
        "league": league, "season": season, "team": teams,
        "played": group.played.sum(axis=(0, 2)).astype(int), "points": points.astype(int),
        "remaining": np.bincount(np.r_[hosts, guests], minlength=n), "expected_points": expected,
        "mean_place": places / SIMULATIONS, "title_chance": titles / SIMULATIONS})


def season_projection(results: DataFrame) -> DataFrame:
    """Expected points, mean final place and title chance of every team in its league's latest season.

    Teams that meet, directly or through others, form a pool in which each hosts every other once; one
    task plays out the outstanding matches of a pool. Final order: points, goal difference, goals
    scored, name. The expected points are exact; places and titles are means of simulated seasons,
    seeded by the pool, so a rerun gives the same rows. A season without goals on a side gives none.
    """
    matches = materialize(paired_matches(results))
    latest = matches.groupBy("league").agg(F.max("season").alias("season"))
    return by_group(season_pairs(matches.join(latest, SEASON, "left_semi"))).applyInPandas(_project, _PROJECTION)
