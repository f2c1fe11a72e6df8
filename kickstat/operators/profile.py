"""Distribution profiles of the model's features: histograms, densities, quantiles.

All profiles start from the long form ``(feature, value)`` and reduce it to
``(feature, value, count)`` with a partial aggregation, so repeated values
(rates, goal counts, venue) never travel more than once per task. Exact
order statistics are found without sorting a whole feature in one task:
approximate quantiles just below and above each wanted one cut a feature into
ranges, exact counts place the wanted ranks in a range, and only those ranges,
about n/500 rows each, are sorted. Per-feature tables have one row per feature column, a size fixed by
the caller's column list, so they are broadcast without counting them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MAX_BINS = 50
GRID_POINTS = 100
APPROX_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
APPROX_ACCURACY = 10_000
# Share of the rows on either side of a wanted quantile that are sorted with it.
MARGIN = 0.001


def long_form(matrix: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, value) rows for the given numeric columns; NULL values dropped."""
    return (matrix.select(*[F.col(c).cast("double") for c in columns])
            .unpivot([], columns, "feature", "value")
            .where(F.col("value").isNotNull()))


def value_counts(long: DataFrame) -> DataFrame:
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))


def feature_stats(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("sd"))


def exact_quantiles(long: DataFrame, probs: list[float]) -> DataFrame:
    """(feature, p, q): linear interpolation between order statistics, as numpy does."""
    vc = value_counts(long)
    stats = feature_stats(long).select("feature", "n")
    around = sorted({min(max(p + side, 0.0), 1.0) for p in probs for side in (-MARGIN, MARGIN)})
    cuts = (long.groupBy("feature")
            .agg(F.percentile_approx("value", around, APPROX_ACCURACY).alias("cuts")))
    # One row per feature column: the size is fixed by the caller's column list.
    cuts = F.broadcast(cuts.select("feature", F.array_distinct("cuts").alias("cuts")))
    ranged = vc.join(cuts, "feature").withColumn(
        "rng", F.aggregate("cuts", F.lit(0), lambda acc, c: acc + F.when(F.col("value") > c, 1).otherwise(0)))
    per_range = ranged.groupBy("feature", "rng").agg(F.sum("cnt").alias("rcnt"))
    before = Window.partitionBy("feature").orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("start", F.coalesce(F.sum("rcnt").over(before), F.lit(0)))
    # Wanted 0-based positions: floor((n - 1) p) and the next one.
    pos_rows = stats.select("feature", "n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"))
    pos_rows = pos_rows.withColumn("h", (F.col("n") - 1) * F.col("p"))
    pos_rows = pos_rows.withColumn("lo_pos", F.floor("h").cast("long"))
    positions = pos_rows.select("feature", "p", F.explode(F.array(
        F.struct(F.lit(0).alias("which"), F.col("lo_pos").alias("pos")),
        F.struct(F.lit(1).alias("which"), F.least(F.col("lo_pos") + 1, F.col("n") - 1).alias("pos")))
    ).alias("w")).select("feature", "p", "w.which", "w.pos")
    located = (positions.join(offsets, "feature")
               .where((F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("start") + F.col("rcnt"))))
    # Two rows per feature and probability.
    located = F.broadcast(located.select("feature", "rng", "start", "p", "which", "pos"))
    targets = located.select("feature", "rng").distinct()
    in_targets = ranged.join(F.broadcast(targets), ["feature", "rng"], "left_semi")
    upto = Window.partitionBy("feature", "rng").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = in_targets.withColumn("cum", F.sum("cnt").over(upto))
    picked = (cum.join(located, ["feature", "rng"])
              .where((F.col("pos") - F.col("start") < F.col("cum"))
                     & (F.col("pos") - F.col("start") >= F.col("cum") - F.col("cnt")))
              .select("feature", "p", "which", "value"))
    pair = picked.groupBy("feature", "p").agg(
        F.max(F.when(F.col("which") == 0, F.col("value"))).alias("v0"),
        F.max(F.when(F.col("which") == 1, F.col("value"))).alias("v1"))
    frac = pos_rows.select("feature", "p", (F.col("h") - F.col("lo_pos")).alias("frac"))
    return (pair.join(frac, ["feature", "p"])
            .select("feature", "p", (F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("frac")).alias("q")))


def histograms(long: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Density histograms with Freedman-Diaconis bins (sqrt(n) when the IQR is 0), at most 50."""
    q = exact_quantiles(long, [0.25, 0.75])
    iqr = q.groupBy("feature").agg(
        (F.max(F.when(F.col("p") == 0.75, F.col("q"))) - F.max(F.when(F.col("p") == 0.25, F.col("q"))))
        .alias("iqr"))
    stats = feature_stats(long).join(iqr, "feature")
    h = 2 * F.col("iqr") * F.pow(F.col("n"), F.lit(-1.0 / 3.0))
    bins = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
            .when(h > 0, F.ceil((F.col("hi") - F.col("lo")) / h))
            .otherwise(F.floor(F.sqrt(F.col("n")))))
    stats = (stats.withColumn("bins", F.least(bins, F.lit(max_bins)).cast("int"))
             .withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins")))
    stats = F.broadcast(stats.select("feature", "n", "lo", "hi", "bins", "width"))
    idx = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1, F.col("bins")))
    counts = (value_counts(long).join(stats, "feature")
              .groupBy("feature", idx.cast("int").alias("bin")).agg(F.sum("cnt").alias("rows")))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = grid.join(counts, ["feature", "bin"], "left")
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    upper = F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("width"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("feature", "bin", lower.alias("lower"), upper.alias("upper"), rows.alias("rows"),
                      F.when(F.col("width") > 0, rows / (F.col("n") * F.col("width"))).alias("density"))


def densities(long: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott bandwidth s * n^(-1/5).

    Each distinct value meets the grid points of its own feature only (a
    fixed fan-out of ``points``), and the kernel sums are partial aggregates.
    """
    stats = feature_stats(long).where((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("bw", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
    stats = (stats.withColumn("g0", F.col("lo") - 3 * F.col("bw"))
             .withColumn("step", ((F.col("hi") + 3 * F.col("bw")) - (F.col("lo") - 3 * F.col("bw")))
                         / F.lit(points - 1)))
    stats = F.broadcast(stats.select("feature", "n", "bw", "g0", "step"))
    grid = stats.select("feature", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    terms = (value_counts(long).join(stats, "feature")
             .select("feature", "value", "cnt", "bw", "g0", "step",
                     F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")))
    x = F.col("g0") + (F.col("point") - 1) * F.col("step")
    z = (x - F.col("value")) / F.col("bw")
    kernel = F.col("cnt") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    sums = terms.groupBy("feature", "point").agg(F.sum(kernel).alias("ksum"))
    return (grid.join(sums, ["feature", "point"]).join(stats, "feature")
            .select("feature", "point", x.alias("x"), (F.col("ksum") / (F.col("n") * F.col("bw"))).alias("density")))


def approx_quantiles(long: DataFrame, probs: list[float] = APPROX_PROBS,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles per feature: rank error at most n / accuracy (1 % needs 100)."""
    q = long.groupBy("feature").agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
    return q.select("feature", F.posexplode("qs").alias("i", "value")).select(
        "feature", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value")
