"""Modelling rows of matches that haven't been played yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstat.operators.extract import good_match_pages, metadata_columns, newest_per_key
from kickstat.operators.features import (FORM, FORM_WINDOW, PPDA_TRAINING, TRAINING_COLUMNS, FeatureBuild,
                                         recency_window)


def next_features(build: FeatureBuild) -> DataFrame:
    """Per league and team: the features of a match that directly follows the stored ones.

    The match of recency rank k is lag k. ``last_date`` is the day of the latest stored match.
    """
    matches = build.totals.join(build.history.withColumnRenamed("day", "match_date"),
                                ["league", "team", "match_date"], "left")
    recent = matches.withColumn("match_rank", F.row_number().over(recency_window("league"))).where(
        F.col("match_rank") <= FORM_WINDOW)

    def at(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("match_rank") == rank, F.col(column)))

    return recent.groupBy("league", "team").agg(
        F.max("match_date").alias("last_date"),
        *[at(k, c).alias(f"{c}_lag_{k}") for c in ("xg", "goals") for k in (1, 2, 3)],
        *[(F.coalesce(F.sum(src), F.lit(0)) / float(FORM_WINDOW)).alias(dst) for src, dst in FORM.items()],
        *[at(1, c).cast("double").alias(c) for c in PPDA_TRAINING])


def upcoming_fixtures(pages: DataFrame, rosters: DataFrame) -> DataFrame:
    """(match_id, match_date, home, away) of match pages whose match the store lacks, by their latest fetch."""
    known = good_match_pages(pages).select(
        "match_id", "fetched_at", "page_id", *[c.alias(name) for name, c in metadata_columns().items()])
    return (newest_per_key(known, "match_id").join(rosters.select("match_id").distinct(), "match_id", "left_anti")
            .select("match_id", "match_date", "home", "away"))


def upcoming_rows(build: FeatureBuild, fixtures: DataFrame) -> DataFrame:
    """Two rows in the layout of the modelling table per fixture that comes after its teams' stored matches.

    Both teams must be different ones of the league. Goals and recency rank are 0, as the match is the
    next one; features without history are missing.
    """
    sides = fixtures.where("home <> away AND match_date IS NOT NULL").select("match_id", "match_date", F.inline(F.array(
        F.struct(F.col("home").alias("team"), F.col("away").alias("opponent"), F.lit("h").alias("h_a")),
        F.struct(F.col("away").alias("team"), F.col("home").alias("opponent"), F.lit("a").alias("h_a")))))
    known = build.teams.join(next_features(build), ["league", "team"], "left")
    opponents = known.select("league", F.col("team").alias("opponent"), F.col("last_date").alias("_last_date"),
                             *[F.col(c).alias(f"{c}_opp") for c in PPDA_TRAINING])
    rows = sides.join(known, "team").join(opponents, ["league", "opponent"])
    after = F.coalesce(F.col("match_date") > F.greatest("last_date", "_last_date"), F.lit(True))
    return rows.where(after).withColumns({
        "match_rank": F.lit(0), "short_date": F.col("match_date"), "goals": F.lit(0.0),
        **{rate: F.coalesce(rate, F.lit(0.0)) for rate in FORM.values()}}).select(*TRAINING_COLUMNS)
