"""Cleaning, splitting, scaling and folds of the modelling rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kickstat.operators import prepare as prep
from kickstat.operators.features import TRAINING_COLUMNS


def matrix(spark, n=200):
    rows = []
    for i in range(n):
        feats = [float((i * (j + 3)) % 7) for j in range(len(prep.FEATURES) - 1)]
        rows.append((str(1000 + i // 2), f"T{i % 2}", f"T{(i + 1) % 2}", float(i % 2), *feats, float(i % 4 == 0) * 2))
    cols = ", ".join(["match_id string, team string, opponent string"]
                     + [f"{c} double" for c in prep.FEATURES] + ["goals double"])
    return spark.createDataFrame(rows, cols)


def test_split_is_repeatable_and_partition_free(spark):
    m = matrix(spark)
    a = {(r.match_id, r.team): r.split for r in prep.assign_split(m).collect()}
    b = {(r.match_id, r.team): r.split for r in prep.assign_split(m.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.2 < share < 0.45
    by_match = prep.assign_split(m, split_key="match").groupBy("match_id").agg(F.countDistinct("split").alias("n"))
    assert by_match.where("n > 1").count() == 0


def test_scaling_uses_train_rows_with_population_deviation(spark):
    s = prep.scale(prep.assign_split(matrix(spark)))
    stats = s.where("split = 'train'").agg(
        *[F.avg(c).alias(f"m_{c}") for c in prep.FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in prep.FEATURES]).first()
    for c in prep.FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1.0) < 1e-9 or stats[f"s_{c}"] == 0.0


def test_constant_feature_scales_to_zero(spark):
    m = matrix(spark).withColumn("draw_rate", F.lit(0.4))
    assert {r.draw_rate for r in prep.scale(prep.assign_split(m)).collect()} == {0.0}


def test_folds_are_stratified_disjoint_and_balanced(spark):
    train = prep.assign_split(matrix(spark, 400)).where("split = 'train'")
    folds = prep.assign_folds(train, 3)
    assert folds.count() == train.count()
    assert folds.select("match_id", "team", "opponent").distinct().count() == train.count()
    sizes = folds.groupBy("goals", "fold").count().collect()
    for g in {r.goals for r in sizes}:
        counts = [r["count"] for r in sizes if r.goals == g]
        assert max(counts) - min(counts) <= 1


def test_unknown_venue_fails(spark):
    row = {c: 1.0 for c in TRAINING_COLUMNS}
    row.update(match_id="1", team="A", opponent="B", h_a="x")
    df = spark.createDataFrame([tuple(row[c] if c not in ("match_date", "short_date") else None
                                      for c in TRAINING_COLUMNS)],
                               ", ".join(f"{c} {'string' if c in ('match_id', 'team', 'opponent', 'h_a') else 'double'}"
                                         for c in TRAINING_COLUMNS))
    df = df.withColumn("match_date", F.current_date()).withColumn("short_date", F.current_date())
    with pytest.raises(PySparkException):
        prep.feature_matrix(df).collect()
