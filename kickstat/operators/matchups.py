"""What a match's teams and line-ups did before: past meetings and the players' own form.

Only earlier days count, so a match never reads itself or another one of its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstat.operators.reports import match_results, paired_matches
from kickstat.operators.rosters import clean_rosters

SUBSTITUTE = "Sub"


def _earlier_days(*keys: str | Column):
    """All rows of the same keys on an earlier day; a missing day comes last."""
    return (Window.partitionBy(*keys).orderBy(F.unix_date("match_date").asc_nulls_last())
            .rangeBetween(Window.unboundedPreceding, -1))


def head_to_head(results: DataFrame) -> DataFrame:
    """Two rows per match, each side with its record in earlier meetings with the same opponent.

    One window per unordered pair of teams serves both sides, which mirror each other. Its rows are
    the matches that two teams ever played, so they don't grow with the number of teams. Matches
    without a date have no earlier meetings and are none.
    """
    first_home = F.col("home") < F.col("away")
    pairs = paired_matches(results).select(
        "match_id", "match_date", F.least("home", "away").alias("first"),
        F.greatest("home", "away").alias("second"),
        F.when(first_home, F.col("home_goals")).otherwise(F.col("away_goals")).alias("goals"),
        F.when(first_home, F.col("away_goals")).otherwise(F.col("home_goals")).alias("other_goals"))
    dated = F.col("match_date").isNotNull()

    def total(value: Column, zero: Column) -> Column:
        past = F.sum(F.when(dated, value)).over(_earlier_days("first", "second"))
        return F.when(dated, F.coalesce(past, zero)).otherwise(zero)

    def count(condition: Column) -> Column:
        return total(condition.cast("long"), F.lit(0).cast("long"))

    record = pairs.select(
        "match_id", "match_date", "first", "second", count(F.lit(True)).alias("meetings"),
        count(F.col("goals") > F.col("other_goals")).alias("won"),
        count(F.col("goals") == F.col("other_goals")).alias("draws"),
        count(F.col("goals") < F.col("other_goals")).alias("lost"),
        total(F.col("goals"), F.lit(0.0)).alias("scored"),
        total(F.col("other_goals"), F.lit(0.0)).alias("conceded"))

    def side(team: str, opponent: str, wins: str, losses: str, own: str, other: str) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), "meetings",
                        F.col(wins).alias("wins"), "draws", F.col(losses).alias("losses"),
                        F.col(own).alias("goals_for"), F.col(other).alias("goals_against"))

    return record.select("match_id", "match_date", F.inline(F.array(
        side("first", "second", "won", "lost", "scored", "conceded"),
        side("second", "first", "lost", "won", "conceded", "scored"))))


def lineup_form(rosters: DataFrame) -> DataFrame:
    """One row per match and team: starters, debutants, and the starters' earlier xG and xA per 90 minutes.

    Running totals over each player's own matches give the record before every day, for any team and
    position. A player's rows don't grow with the data. Rows without a player id can't be starters;
    they are spread by match, as they may be many.
    """
    dates = match_results(rosters).select("match_id", "match_date")
    rows = clean_rosters(rosters).drop("match_date").join(dates, "match_id")
    played = F.col("match_date").isNotNull() & (F.col("time") > 0)
    past = _earlier_days("player_id", F.when(F.col("player_id").isNull(), F.col("match_id")))
    minutes = F.sum(F.when(played, F.col("time"))).over(past)
    rates = {f"{c}_rate": 90 * F.sum(F.when(played, F.coalesce(c, F.lit(0.0)))).over(past) / minutes
             for c in ("xg", "xa")}
    starter = F.col("player_id").isNotNull() & (F.col("position") != SUBSTITUTE)
    known = rows.select(
        "match_id", "team", "match_date", F.when(starter, F.col("player_id")).alias("starter"),
        *[F.when(starter & F.col("match_date").isNotNull(), rate).alias(name) for name, rate in rates.items()])
    # Dealt by match and team at once, for the distinct starters and for their sums.
    each = (known.where("team <> ''").repartition("match_id", "team")
            .groupBy("match_id", "team", "match_date", "starter")
            .agg(*[F.max(name).alias(name) for name in rates]))
    return each.groupBy("match_id", "team", "match_date").agg(
        F.count("starter").alias("starters"),
        F.count(F.when(F.col("xg_rate").isNull(), F.col("starter"))).alias("debutants"),
        F.coalesce(F.sum("xg_rate"), F.lit(0.0)).alias("xg_per_90"),
        F.coalesce(F.sum("xa_rate"), F.lit(0.0)).alias("xa_per_90"))
