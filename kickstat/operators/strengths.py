"""Attack and defence strength of every team in a league season, from the goals of its matches.

Goals follow a Poisson model: exp(m + v + a[home] + d[away]) are expected for the home side and
exp(m + a[away] + d[home]) for the away side, and half the squares of all a and d are taken off the
log-likelihood. All teams of a season share m and v. Given these two, teams that never meet, directly
or through others, don't depend on each other, so each such group is solved by one task. Newton's
method then moves m and v by what the groups report together, which are five numbers each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kickstat.operators.reports import paired_matches
from kickstat.session import materialize

SEASON = ["league", "season"]
TOLERANCE = 1e-11
#: Both Newton searches end far earlier; a search that doesn't is an error.
MOST_STEPS = 100
#: No step changes m, v or a strength by more, which keeps early steps from overshooting.
LONGEST_STEP = 1.0

_REPORT = "league string, season string, gm double, gv double, hmm double, hmv double, hvv double"
_TEAMS = ("league string, season string, team string, matches long, attack double, defence double, "
          "home_advantage double")


def _limited(step: np.ndarray) -> np.ndarray:
    return step * min(1.0, LONGEST_STEP / max(np.abs(step).max(), TOLERANCE))


def team_places(pairs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The teams in order, and the places of each row's home and away team among them."""
    teams, places = np.unique(np.r_[pairs["home"], pairs["away"]].astype(object), return_inverse=True)
    return teams, *places.reshape(2, -1)


class Goals:
    """Goals and matches between the teams of a group.

    scored[0, i, j] are the goals of team i at home against j, scored[1, i, j] those of i away at j.
    """

    def __init__(self, teams: int):
        self.scored, self.played = np.zeros((2, 2, teams, teams))

    def add(self, home: np.ndarray, away: np.ndarray, pairs: Mapping[str, np.ndarray] | pd.DataFrame) -> None:
        np.add.at(self.scored[0], (home, away), pairs["home_goals"])
        np.add.at(self.scored[1], (away, home), pairs["away_goals"])
        np.add.at(self.played[0], (home, away), pairs["matches"])
        np.add.at(self.played[1], (away, home), pairs["matches"])


class Group:
    """The strengths of a group of teams, given m and v; the search begins at ``start``."""

    def __init__(self, goals: Goals, m: float, v: float, start: np.ndarray | None = None):
        self.goals, self.played, self.m, self.v = goals.scored, goals.played, m, v
        n = self.goals.shape[1]
        self.strengths = np.zeros(2 * n) if start is None else start.copy()  # all a, then all d
        for _ in range(MOST_STEPS):
            expected, curvature = self._expected()
            missed = (self.goals - expected).sum(axis=0)
            gradient = np.r_[missed.sum(axis=1), missed.sum(axis=0)] - self.strengths
            step = _limited(np.linalg.solve(curvature, gradient))
            self.strengths += step
            if np.abs(step).max() < TOLERANCE:
                return
        raise RuntimeError("the strengths of a group of teams were not found")

    def rates(self) -> tuple[np.ndarray, np.ndarray]:
        """Goals expected in a match of team i (row) at home to team j: those of i, and those of j."""
        attack, defence = np.split(self.strengths, 2)
        rate = np.exp(self.m + attack[:, None] + defence)
        return rate * np.exp(self.v), rate.T

    def _expected(self) -> tuple[np.ndarray, np.ndarray]:
        """Expected goals, and the negative second derivatives by the strengths."""
        home, away = self.rates()
        expected = self.played * np.stack([home, away.T])
        both = expected.sum(axis=0)
        n = len(both)
        curvature = np.eye(2 * n)
        curvature[:n, n:], curvature[n:, :n] = both, both.T
        curvature.flat[:: 2 * n + 1] += np.concatenate([both.sum(axis=1), both.sum(axis=0)])
        return expected, curvature

    def report(self) -> tuple[float, ...]:
        """First and negative second derivatives by m and v when the strengths follow them."""
        expected, curvature = self._expected()
        missed = (self.goals - expected).sum(axis=(1, 2))
        sides = np.stack([expected.sum(axis=0), expected[0]])  # what m and v change
        mixed = np.concatenate([sides.sum(axis=2), sides.sum(axis=1)], axis=1)
        total, home = expected.sum(), expected[0].sum()
        seen = np.array([[total, home], [home, home]]) - mixed @ np.linalg.solve(curvature, mixed.T)
        return missed.sum(), missed[0], seen[0, 0], seen[0, 1], seen[1, 1]


def season_group(pairs: pd.DataFrame) -> tuple[np.ndarray, Group]:
    """Teams and strengths of one group of a season, whose rows carry m and v."""
    teams, home, away = team_places(pairs)
    goals = Goals(len(teams))
    goals.add(home, away, pairs)
    return teams, Group(goals, *pairs.loc[pairs.index[0], ["m", "v"]].astype(float))


def _report(pairs: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([(*pairs.loc[pairs.index[0], SEASON], *season_group(pairs)[1].report())])


def _teams(pairs: pd.DataFrame) -> pd.DataFrame:
    teams, group = season_group(pairs)
    attack, defence = np.exp(np.split(group.strengths, 2))
    played = group.played.sum(axis=(0, 2)).astype(int)
    return pd.DataFrame({"league": pairs["league"].iloc[0], "season": pairs["season"].iloc[0],
                         "team": teams, "matches": played, "attack": attack, "defence": defence,
                         "home_advantage": np.exp(group.v)})


def with_groups(pairs: DataFrame) -> DataFrame:
    """Add ``group``, the smallest team that a team reaches over matches of its season.

    Every pass hands the smallest name on to all opponents. Teams of a league meet within a few
    matches of each other, so a few passes do.
    """
    links = materialize(pairs.select(*SEASON, F.inline(F.array(
        F.struct(F.col("home").alias("team"), F.col("away").alias("opponent")),
        F.struct(F.col("away").alias("team"), F.col("home").alias("opponent"))))).distinct())
    names = links.groupBy(*SEASON, "team").agg(F.least("team", F.min("opponent")).alias("group"))
    while True:
        offered = links.join(names.withColumnsRenamed({"team": "opponent", "group": "offer"}),
                             [*SEASON, "opponent"]).groupBy(*SEASON, "team").agg(F.min("offer").alias("offer"))
        moved = materialize(names.join(offered, [*SEASON, "team"]).select(
            *SEASON, "team", F.least("group", "offer").alias("group"), (F.col("offer") < F.col("group")).alias("moved")))
        names = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return pairs.join(names.withColumnRenamed("team", "home"), [*SEASON, "home"])


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal groups to a fixed number of tasks. Their rows are few but slow, and Spark would join them into one task."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def first_levels(totals: DataFrame, keys: list[str]) -> DataFrame:
    """m and v to begin with, from summed matches and goals; keys without home or away goals have none."""
    return totals.where("home_goals > 0 AND away_goals > 0").select(
        *keys, F.log(F.col("away_goals") / F.col("matches")).alias("m"),
        F.log(F.col("home_goals") / F.col("away_goals")).alias("v"))


def settled_levels(level: DataFrame, keys: list[str], reports: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Move m and v of each key by Newton steps until they settle.

    ``reports`` gives what every group of teams reports at the levels handed to it. Each key stops on
    its own, so its levels don't depend on other keys.
    """
    level, settled = materialize(level), []
    for _ in range(MOST_STEPS):
        total = reports(level).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("gm", "gv", "hmm", "hmv", "hvv")])
        size = F.col("hmm") * F.col("hvv") - F.col("hmv") ** 2
        dm = (F.col("hvv") * F.col("gm") - F.col("hmv") * F.col("gv")) / size
        dv = (F.col("hmm") * F.col("gv") - F.col("hmv") * F.col("gm")) / size
        moved = materialize(level.join(total, keys).withColumns({"dm": dm, "dv": dv}).withColumn(
            "share", F.least(F.lit(1.0), LONGEST_STEP / F.greatest(F.abs("dm"), F.abs("dv"), F.lit(TOLERANCE)))).select(
            *keys, (F.col("m") + F.col("share") * F.col("dm")).alias("m"),
            (F.col("v") + F.col("share") * F.col("dv")).alias("v"),
            (F.greatest(F.abs("dm"), F.abs("dv")) > TOLERANCE * 100).alias("moving")))
        settled.append(moved.where("NOT moving").drop("moving"))
        level = moved.where("moving").drop("moving")
        if level.isEmpty():
            return reduce(DataFrame.unionAll, settled)
    raise RuntimeError("the goal levels were not found")


def by_group(pairs: DataFrame) -> GroupedData:
    return dealt(pairs, *SEASON, "group").groupBy(*SEASON, "group")


def season_pairs(results: DataFrame) -> DataFrame:
    """Per season and pair of home and away team: matches, results and goals, with group, m and v.

    A season whose home or away goals total 0 or less has no solution and gives no rows. One row per
    pair of teams and season is all that is moved; a group is as large as one competition, however
    many competitions a league name covers.
    """
    pairs = materialize(with_groups(paired_matches(results).groupBy(*SEASON, "home", "away").agg(
        F.count("*").alias("matches"), F.sum("home_goals").alias("home_goals"),
        F.sum("away_goals").alias("away_goals"), F.count_if(F.col("home_goals") > F.col("away_goals")).alias("home_wins"),
        F.count_if(F.col("home_goals") == F.col("away_goals")).alias("draws"))))
    totals = pairs.groupBy(*SEASON).agg(*[F.sum(c).alias(c) for c in ("matches", "home_goals", "away_goals")])
    return pairs.join(settled_levels(
        first_levels(totals, SEASON), SEASON,
        lambda level: by_group(pairs.join(level, SEASON)).applyInPandas(_report, _REPORT)), SEASON)


def team_strengths(results: DataFrame) -> DataFrame:
    """Per league, season and team: matches, attack, defence and the season's home advantage.

    Seasons without a solution give no rows, and an empty table gives an empty result.
    """
    return by_group(season_pairs(results)).applyInPandas(_teams, _TEAMS)
