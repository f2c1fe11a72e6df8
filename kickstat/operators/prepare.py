"""From the modelling table to model input: cleaning, splitting, scaling, folds.

Every step is a DataFrame transformation. Splits and folds come from a seeded
hash of each row's own keys, so they never depend on row order, partitioning
or the number of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstat.functions.hashing import TWO_POW_32, md5_bucket
from kickstat.operators.features import TRAINING_COLUMNS

KEYS = ["match_id", "team", "opponent"]
FEATURES = [
    "h_a", "xg_lag_1", "xg_lag_2", "xg_lag_3", "goals_lag_1", "goals_lag_2", "goals_lag_3",
    "win_rate", "draw_rate", "loss_rate", "ppda_att", "ppda_def", "ppda_allowed_def",
    "ppda_allowed_att", "ppda_att_opp", "ppda_def_opp", "ppda_allowed_def_opp",
    "ppda_allowed_att_opp",
]
LABEL = "goals"
SEED = 42
TEST_SHARE = 0.33
SPLIT_KEYS = ("row", "match")
# Leading bits of the split bucket used to cut each goals class into ordered ranges.
FOLD_RANGE_BITS = 8


def feature_matrix(training: DataFrame) -> DataFrame:
    """Complete rows only, venue encoded 1.0 (h) / 0.0 (a); any other venue fails the job."""
    complete = training.na.drop(how="any", subset=TRAINING_COLUMNS)
    venue = (F.when(F.col("h_a") == "h", F.lit(1.0))
             .when(F.col("h_a") == "a", F.lit(0.0))
             .otherwise(F.raise_error(F.concat(F.lit("venue must be h or a, got "),
                                               F.col("h_a")))))
    return complete.select(*KEYS, venue.alias("h_a"),
                           *[F.col(c).cast("double") for c in FEATURES[1:]],
                           F.col(LABEL).cast("double"))


def assign_split(matrix: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE,
                 split_key: str = "row") -> DataFrame:
    """Add ``bucket`` and ``split``: test when the seeded key hash falls under the share."""
    if split_key not in SPLIT_KEYS:
        raise ValueError(f"split_key must be one of {SPLIT_KEYS}")
    parts = [F.lit(str(seed)), F.col("match_id")] + ([F.col("team")] if split_key == "row" else [])
    bucket = md5_bucket(*parts)
    return (matrix.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < F.lit(test_share * TWO_POW_32), "test")
                        .otherwise("train")))


def scale(split_rows: DataFrame, refit: bool = False) -> DataFrame:
    """Z-score the features with train means and population deviations (0.0 when sd is 0).

    The statistics are one aggregate row of 2 x 18 numbers; they are read back
    and applied as literals, so scaling is a plain projection. ``refit`` scales
    test rows with test statistics instead, as the original study did.
    """
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    stats = {r["split"]: r for r in split_rows.groupBy("split").agg(*aggs).collect()}
    train = stats.get("train")

    def scaled(c: str, row):
        if row is None:
            return F.lit(None).cast("double")
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        if m is None or s is None or s == 0:
            return F.lit(0.0)
        return (F.col(c) - F.lit(m)) / F.lit(s)

    cols = []
    for c in FEATURES:
        expr = scaled(c, train)
        if refit:
            expr = F.when(F.col("split") == "test", scaled(c, stats.get("test"))).otherwise(expr)
        cols.append(expr.alias(c))
    return split_rows.select(*KEYS, "bucket", "split", *cols, LABEL)


def assign_folds(train_rows: DataFrame, k: int) -> DataFrame:
    """Stratified folds: within each goals class, rows numbered by (bucket, keys); fold = (n-1) mod k.

    A goals class can hold a third of all rows, so the numbering is not one
    window per class: each class is cut into ordered ranges by the leading
    bits of the bucket, ranges are numbered in parallel, and each range adds
    the row count of the ranges before it (a table of classes x 256 rows).
    """
    rows = train_rows.withColumn("_range", F.shiftright(F.col("bucket"), 32 - FOLD_RANGE_BITS))
    counts = rows.groupBy(LABEL, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(LABEL).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(LABEL, "_range",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(LABEL, "_range").orderBy("bucket", *KEYS)
    numbered = (rows.join(offsets, [LABEL, "_range"])
                .withColumn("_number", F.col("_offset") + F.row_number().over(within)))
    return numbered.select(*KEYS, LABEL, ((F.col("_number") - 1) % k).cast("int").alias("fold"))


def label_counts(matrix: DataFrame) -> DataFrame:
    """Rows and share per goals value, flagging the majority class (ties to the smaller)."""
    counts = matrix.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    top = Window.orderBy(F.col("rows").desc(), F.col(LABEL).asc())
    return counts.select(LABEL, "rows", (F.col("rows") / F.sum("rows").over(whole)).alias("share"),
                         (F.row_number().over(top) == 1).alias("is_majority"))
