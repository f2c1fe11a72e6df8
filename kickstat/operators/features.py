"""Look-back features for paired teams: the modelling table and its parts.

The build works on one or several leagues at once; every intermediate table
carries a ``league`` column, so that a multi-league build equals the union of
single-league builds. Shuffles, in order:

1. the league's roster rows, once, by ``match_id``: repeated loads are merged,
   sides are summed and each match's anchor team is chosen without another
   exchange;
2. the distinct teams of every match, joined to the anchors by ``match_id``;
3. the team-match rows joined to the league history by team and day;
4. one window per (league, team): recency rank, lags, form rates and the
   previous match's pressing all come out of the same sort;
5. the fixture rows joined to the features of the team and of the opponent.

A team's history is one row per match it played (a few hundred rows over
many seasons), so the per-team window never holds more than that, however
large the data grows: more data means more teams, not longer partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstat.operators.rosters import TEAM_MEASURES, merged_players, side_totals
from kickstat.session import materialize

PPDA = ["ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def"]
# Column order of the pressing features in the modelling table.
PPDA_TRAINING = ["ppda_att", "ppda_def", "ppda_allowed_def", "ppda_allowed_att"]
FORM = {"wins": "win_rate", "draws": "draw_rate", "losses": "loss_rate"}
FORM_WINDOW = 5

TRAINING_COLUMNS = [
    "match_id", "match_date", "team", "opponent", "match_rank", "short_date", "h_a",
    "xg_lag_1", "xg_lag_2", "xg_lag_3", "goals_lag_1", "goals_lag_2", "goals_lag_3",
    "win_rate", "draw_rate", "loss_rate",
    *PPDA_TRAINING, *[f"{c}_opp" for c in PPDA_TRAINING],
    "goals",
]

OPPONENT_MODES = ("previous", "own_rank")


def recency_window(*partition: str) -> Window:
    """Per team, latest match first; ties by match id as text, then venue."""
    return (Window.partitionBy(*partition, "team")
            .orderBy(F.col("match_date").desc(), F.col("match_id").asc(), F.col("h_a").asc()))


def log_days(log: DataFrame) -> DataFrame:
    """League-history rows with their calendar day and ``losses`` for ``loses``."""
    return (log
            .withColumn("date", F.col("date").try_cast("timestamp_ntz"))
            .withColumn("day", F.to_date("date"))
            .withColumnRenamed("loses", "losses"))


@dataclass
class FeatureBuild:
    """Lazily built parts of the modelling table for a set of leagues.

    ``rosters`` is the stored player-match table, ``log`` the stored league
    history. ``leagues`` restricts the build; ``None`` builds every league of
    the history.
    """

    rosters: DataFrame
    log: DataFrame
    leagues: list[str] | None = None

    # ---- league membership -------------------------------------------------
    @cached_property
    def league_log(self) -> DataFrame:
        if self.leagues is None:
            return self.log
        return self.log.where(F.col("league").isin(list(self.leagues)))

    @cached_property
    def teams(self) -> DataFrame:
        """(league, team): teams that ever played in each league."""
        return self.league_log.where(F.col("team") != "").select("league", "team").distinct()

    # ---- team-match rows ---------------------------------------------------
    @cached_property
    def sides(self) -> DataFrame:
        """Summed sides of every match involving a league team, NULL venues kept.

        One exchange by ``match_id`` serves the player merge, the side sums and
        the anchor choice. The list of teams, which is short however many matches
        they played, goes to every task, so that player rows stay in place until then.
        """
        rows = (self.rosters
                .select("match_id", "id", "team", "h_a", "match_date", *TEAM_MEASURES.values())
                .join(F.broadcast(self.teams), "team")
                .repartition("match_id"))
        players = merged_players(rows, extra_keys=("league",))
        return side_totals(players, extra_keys=("league",))

    @cached_property
    def totals(self) -> DataFrame:
        """One row per (league, match_id, team, h_a, match_date) with summed measures."""
        return self.sides.where(F.col("h_a").isNotNull())

    @cached_property
    def anchors(self) -> DataFrame:
        """(league, match_id, match_date, anchor): the smallest league team of a match."""
        return (self.sides.groupBy("league", "match_id", "match_date")
                .agg(F.min("team").alias("anchor")))

    @cached_property
    def ranks(self) -> DataFrame:
        return self.totals.withColumn(
            "match_rank", F.row_number().over(recency_window("league")))

    # ---- league history ----------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        """League-history rows keyed by (league, team, day), repeated days dropped.

        A team with two rows on one calendar day cannot be placed by date, so
        such rows are left out of the features (and reported separately).
        """
        cols = ["wins", "draws", "losses", *PPDA]
        return (log_days(self.league_log)
                .groupBy("league", "team", "day")
                .agg(F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in cols])
                .where(F.col("_rows") == 1)
                .drop("_rows"))

    # ---- features ----------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """Per team match: rank, own venue and goals, lags, form and previous pressing."""
        joined = self.totals.join(
            self.history.withColumnRenamed("day", "match_date"),
            ["league", "team", "match_date"], "left")
        w = recency_window("league")
        prior = w.rowsBetween(1, FORM_WINDOW)
        cols = [F.row_number().over(w).alias("match_rank")]
        for k in (1, 2, 3):
            cols.append(F.lead("xg", k).over(w).alias(f"xg_lag_{k}"))
        for k in (1, 2, 3):
            cols.append(F.lead("goals", k).over(w).alias(f"goals_lag_{k}"))
        for src, dst in FORM.items():
            cols.append((F.coalesce(F.sum(src).over(prior), F.lit(0)) / F.lit(float(FORM_WINDOW)))
                        .alias(dst))
        for c in PPDA:
            cols.append(F.lead(c, 1).over(w).cast("double").alias(c))
        return joined.select("league", "match_id", "team", "h_a", "match_date",
                             "goals", "xg", *cols)

    # ---- fixtures ----------------------------------------------------------
    @cached_property
    def fixtures(self) -> DataFrame:
        """(league, match_id, match_date, team, opponent): two rows per anchored match."""
        others = (self.rosters.where(F.col("team").isNotNull())
                  .select("match_id", F.col("team").alias("other")).distinct())
        a = self.anchors.alias("a")
        pairs = a.join(others.alias("o"),
                       (F.col("a.match_id") == F.col("o.match_id"))
                       & (F.col("o.other") != F.col("a.anchor")), "left")
        mirrored = F.array(
            F.struct(F.col("a.anchor").alias("team"), F.col("o.other").alias("opponent")),
            F.struct(F.col("o.other").alias("team"), F.col("a.anchor").alias("opponent")))
        return (pairs.select("a.league", "a.match_id", "a.match_date",
                             F.inline(mirrored)))

    def opponent_pressing(self, mode: str = "previous") -> DataFrame:
        """Fixture rows with the opponent's pressing counts.

        ``previous``: the opponent's own previous match before this one.
        ``own_rank``: the opponent's history at the focal team's rank plus one,
        which is how the original lookup aligned them (it can read the same or
        a later match of the opponent).
        """
        if mode not in OPPONENT_MODES:
            raise ValueError(f"mode must be one of {OPPONENT_MODES}, got {mode!r}")
        fx = self.fixtures.alias("x")
        opp = self.features.select(
            "league", F.col("team").alias("_opp_team"), F.col("match_id").alias("_opp_match"),
            F.col("match_rank").alias("_opp_rank"),
            *[F.col(c).alias(f"{c}_opp") for c in PPDA_TRAINING]).alias("o")
        if mode == "previous":
            out = fx.join(opp, (F.col("x.league") == F.col("o.league"))
                          & (F.col("x.opponent") == F.col("_opp_team"))
                          & (F.col("x.match_id") == F.col("_opp_match")), "left")
        else:
            own = self.features.select(
                "league", "team", "match_id", F.col("match_rank").alias("_own_rank"))
            with_rank = fx.join(own, ["league", "team", "match_id"], "left").alias("x")
            out = with_rank.join(opp, (F.col("x.league") == F.col("o.league"))
                                 & (F.col("x.opponent") == F.col("_opp_team"))
                                 & (F.col("x._own_rank") == F.col("_opp_rank")), "left")
        return out.select("x.league", "x.match_id", "x.match_date", "x.team", "x.opponent",
                          *[f"{c}_opp" for c in PPDA_TRAINING])

    def training(self, mode: str = "previous") -> DataFrame:
        """The 25-column modelling table, plus ``league``.

        In the default mode each fixture row looks up two feature rows, its
        own team's and its opponent's, in one join on (league, match_id, team);
        one aggregation by the fixture key then puts them side by side. The
        per-team window is therefore computed once, not once per side. The
        summed sides, a few rows per match, are stored first, as both the
        fixtures and the features start from them.
        """
        return replace(self)._training(mode)

    def _training(self, mode: str) -> DataFrame:
        self.sides = materialize(self.sides)
        if mode == "previous":
            return _lookup_training(self)
        own = self.features.select(
            "league", "team", "match_id", "match_rank", "h_a", "goals",
            "xg_lag_1", "xg_lag_2", "xg_lag_3", "goals_lag_1", "goals_lag_2", "goals_lag_3",
            *FORM.values(), *PPDA_TRAINING)
        rows = self.opponent_pressing(mode).join(own, ["league", "team", "match_id"], "left")
        return rows.select(
            "league", "match_id", "match_date", "team", "opponent", "match_rank",
            F.col("match_date").alias("short_date"), "h_a",
            "xg_lag_1", "xg_lag_2", "xg_lag_3", "goals_lag_1", "goals_lag_2", "goals_lag_3",
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FORM.values()],
            *PPDA_TRAINING, *[f"{c}_opp" for c in PPDA_TRAINING], "goals")


OWN_COLUMNS = ["match_rank", "h_a", "goals", "xg_lag_1", "xg_lag_2", "xg_lag_3",
               "goals_lag_1", "goals_lag_2", "goals_lag_3", *FORM.values(), *PPDA_TRAINING]


def _lookup_training(build: FeatureBuild) -> DataFrame:
    key = ["league", "match_id", "match_date", "team", "opponent"]
    lookups = build.fixtures.select(*key, F.inline(F.array(
        F.struct(F.col("team").alias("who"), F.lit(True).alias("is_own")),
        F.struct(F.col("opponent").alias("who"), F.lit(False).alias("is_own")))))
    feats = build.features.select(
        "league", "match_id", F.col("team").alias("who"), *OWN_COLUMNS)
    found = lookups.join(feats, ["league", "match_id", "who"], "left")
    own = F.col("is_own")
    # A team with two rows in one match gives the values of its newest row, never a mixture.
    def newest(c: str, side: Column) -> Column:
        return F.min_by(F.col(c), F.when(side, F.col("match_rank")))

    aggs = [newest(c, own).alias(c) for c in OWN_COLUMNS]
    aggs += [newest(c, ~own).alias(f"{c}_opp") for c in PPDA_TRAINING]
    rows = found.groupBy(*key).agg(*aggs)
    return rows.select(
        "league", "match_id", "match_date", "team", "opponent", "match_rank",
        F.col("match_date").alias("short_date"), "h_a",
        "xg_lag_1", "xg_lag_2", "xg_lag_3", "goals_lag_1", "goals_lag_2", "goals_lag_3",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FORM.values()],
        *PPDA_TRAINING, *[f"{c}_opp" for c in PPDA_TRAINING], "goals")


def league_teams_report(log: DataFrame, league: str) -> DataFrame:
    """Teams that ever played in ``league``: first and last season, history rows."""
    return (log.where(F.col("league") == league)
            .groupBy("team")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).alias("log_rows")))


def league_rows_ranked(build: FeatureBuild) -> DataFrame:
    """Every league-history row with the rank of the same team's match that day.

    Rows on a day with no ranked match keep a NULL rank; repeated days stay.
    """
    ranks = build.ranks.select("league", "team", F.col("match_date").alias("day"), "match_rank")
    return (log_days(build.league_log)
            .join(ranks, ["league", "team", "day"], "left")
            .select("league", "team", "date", "match_rank", "wins", "draws", "losses", *PPDA))


def duplicate_days(log: DataFrame) -> DataFrame:
    """Teams with more than one league-history row on one calendar day."""
    return (log_days(log)
            .groupBy("team", "day")
            .agg(F.min("league").alias("league"), F.count(F.lit(1)).alias("rows"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .where(F.col("rows") > 1))


def historic_stat(build: FeatureBuild, feature: str, lag: int) -> DataFrame:
    """One measure of the same team's match ``lag`` matches earlier (0 = itself)."""
    if feature not in TEAM_MEASURES:
        raise ValueError(f"feature must be one of {sorted(TEAM_MEASURES)}, got {feature!r}")
    if lag < 0:
        raise ValueError("lag must be 0 or more")
    w = recency_window("league")
    value = F.col(feature) if lag == 0 else F.lead(feature, lag).over(w)
    return build.ranks.select("league", "team", "match_id", "match_rank",
                              value.cast("double").alias("value"))


def alignment_status(build: FeatureBuild) -> DataFrame:
    """How the original opponent lookup lines up with the opponent's previous match."""
    ranks = build.features.select("league", "team", "match_id", "match_rank")
    fx = build.fixtures
    own = fx.join(ranks, ["league", "team", "match_id"])
    opp = ranks.select("league", F.col("team").alias("opponent"), "match_id",
                       F.col("match_rank").alias("opp_rank"))
    both = own.join(opp, ["league", "opponent", "match_id"])
    r, q = F.col("match_rank"), F.col("opp_rank")
    status = (F.when(r == q, "aligned").when(r > q, "older")
              .when(r + 1 == q, "same").otherwise("future"))
    return both.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))
