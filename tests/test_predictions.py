"""The published predictions, errors and confusion counts agree with each other and with brute force."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from kickstat.operators import prepare
from kickstat.plans import modelling


@pytest.fixture(scope="module")
def data_dir(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="module")
def scaled(spark, data_dir):
    return {tuple(r[c] for c in prepare.KEYS): r for r in modelling.scaled_features(spark, data_dir).collect()}


def nearest_vote(row, train):
    """The most frequent goals value of the 26 nearest train rows; ties go to the nearer key and smaller value."""
    def distance(other):
        return round(float(np.sqrt(sum((row[c] - other[c]) ** 2 for c in prepare.FEATURES))), 9)

    near = sorted(train, key=lambda r: (distance(r), *[r[c] for c in prepare.KEYS]))[:26]
    votes = Counter(r.goals for r in near)
    return min(votes, key=lambda goals: (-votes[goals], goals))


def test_published_table(spark, data_dir, scaled, workdir):
    path = os.path.join(workdir, "predictions")
    found = modelling.prediction_table(spark, data_dir, publish_to=path).collect()
    assert sorted(found) == sorted(spark.read.parquet(path).collect())
    train = [r for r in scaled.values() if r.split == "train"]
    assert {tuple(r[c] for c in prepare.KEYS) for r in found} == {k for k, r in scaled.items() if r.split == "test"}
    assert len(found) > 0
    for row in found:
        own = scaled[tuple(row[c] for c in prepare.KEYS)]
        assert all(row[c] == own[c] for c in (*prepare.FEATURES, "goals"))
        assert row.knn_goal_pred == nearest_vote(own, train)
        assert row.goal_pred in {r.goals for r in train}


def test_errors_follow_from_confusion_counts(spark, data_dir, scaled):
    counts = modelling.prediction_confusion(spark, data_dir).collect()
    errors = {(r.model, r.split): r for r in modelling.model_comparison(spark, data_dir).collect()}
    assert set(errors) == {(model, split) for model in ("forest", "knn") for split in ("train", "test")}
    train = [r for r in scaled.values() if r.split == "train"]
    for (model, split), row in errors.items():
        own = [r for r in counts if (r.model, r.split) == (model, split)]
        rows = [r for r in scaled.values() if r.split == split]
        assert row.rows == len(rows) == sum(r.rows for r in own)
        assert row.mse == pytest.approx(sum(r.rows * (r.goals - r.predicted) ** 2 for r in own) / row.rows)
        if model == "knn":
            assert {(r.goals, r.predicted): r.rows for r in own} == Counter(
                (r.goals, nearest_vote(r, train)) for r in rows)
