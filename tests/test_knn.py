"""The blocked k-NN search equals a brute-force search, whatever the blocks."""

from __future__ import annotations

import numpy as np
import pytest

from kickstat.operators import knn


def brute(queries, train, k, p, folds=None):
    out = {}
    for qk, qv, qf in queries:
        cands = []
        for tk, tv, tf, lab in train:
            if folds and tf == qf:
                continue
            d = np.sum(np.abs(np.array(qv) - np.array(tv)) ** p) ** (1.0 / p)
            cands.append((round(float(d), 9), tk, lab))
        cands.sort()
        top = cands[:k]
        labels = [c[2] for c in top]
        best = sorted(set(labels), key=lambda x: (-labels.count(x), x))[0]
        out[qk] = ([c[1] for c in top], best)
    return out


@pytest.mark.parametrize("p", [1, 2])
@pytest.mark.parametrize("block_rows", [7, 1000])
def test_blocked_search_equals_brute_force(spark, p, block_rows):
    rng = np.random.default_rng(7)
    # Coarse integer grid: many tied distances, so the key tie-break matters.
    pts = [(f"r{i:03d}", [float(x) for x in rng.integers(0, 3, size=4)], i % 5, float(rng.integers(0, 3)))
           for i in range(60)]
    df = spark.createDataFrame(pts, "key string, vec array<double>, fold int, label double")
    nb = knn.neighbours(df, df, ["key"], "vec", "label", 5, [p], block_rows=block_rows)
    votes = {r.q_key: r.pred for r in knn.vote(nb, ["key"]).collect()}
    got = {}
    for r in nb.orderBy("q_key", "place").collect():
        got.setdefault(r.q_key, []).append(r.nb_key)
    want = brute([(k, v, f) for k, v, f, _ in pts], [(k, v, f, lab) for k, v, f, lab in pts], 5, p)
    assert got == {k: v[0] for k, v in want.items()}
    assert votes == {k: v[1] for k, v in want.items()}


def test_fold_exclusion_and_prefix_votes(spark):
    rng = np.random.default_rng(3)
    pts = [(f"r{i:02d}", [float(x) for x in rng.normal(size=3)], i % 3, float(i % 2)) for i in range(30)]
    df = spark.createDataFrame(pts, "key string, vec array<double>, fold int, label double")
    nb = knn.neighbours(df, df, ["key"], "vec", "label", 4, [2], fold_col="fold", block_rows=11)
    fold_of = {k: f for k, _, f, _ in pts}
    assert all(fold_of[r.nb_key] != r.q_fold for r in nb.collect())
    pv = {(r.q_key, r.k): r.pred for r in knn.prefix_votes(nb, ["key"], 4).collect()}
    want = brute([(k, v, f) for k, v, f, _ in pts], [(k, v, f, lab) for k, v, f, lab in pts], 2, 2, folds=True)
    assert all(pv[(k, 2)] == v[1] for k, v in want.items())


def test_self_is_nearest_and_label_ties_go_low(spark):
    pts = [("a", [0.0], 0, 1.0), ("b", [1.0], 0, 0.0), ("c", [5.0], 0, 2.0)]
    df = spark.createDataFrame(pts, "key string, vec array<double>, fold int, label double")
    nb = knn.neighbours(df, df, ["key"], "vec", "label", 2, [2])
    first = {r.q_key: r.nb_key for r in nb.where("place = 1").collect()}
    assert first == {"a": "a", "b": "b", "c": "c"}
    votes = {r.q_key: r.pred for r in knn.vote(nb, ["key"]).collect()}
    assert votes["a"] == 0.0  # one vote each for 1.0 and 0.0: the smaller label wins


@pytest.mark.parametrize("p", [1, 2])
def test_block_finds_what_all_distances_give_and_computes_few_of_them_exactly(p, monkeypatch):
    """Copies, far outliers and vectors that can't be compared, all made up, are ranked as by full distances."""
    rng = np.random.default_rng(5)
    known = rng.normal(size=(3000, 6))
    known[:40] = known[40]
    known[50] *= 1e4
    asked = np.concatenate([known[:60], rng.normal(size=(30, 6))])
    rank = rng.permutation(len(known))

    def expected():
        apart = asked[:, None] - known
        full = np.round(np.abs(apart).sum(axis=2) if p == 1 else np.sqrt((apart * apart).sum(axis=2)), 9)
        return np.concatenate([np.lexsort((rank, row))[:7] for row in full])

    pairs = []
    monkeypatch.setattr(knn.np, "lexsort", lambda keys, sort=np.lexsort: pairs.append(len(keys[0])) or sort(keys))
    row, place, _ = knn.nearest(asked, known, rank, 7, p)
    assert sum(pairs) < 0.05 * len(asked) * len(known)
    assert (row == np.repeat(np.arange(len(asked)), 7)).all()
    assert (place == expected()).all()
    known[60], asked[61] = np.nan, np.inf
    assert (knn.nearest(asked, known, rank, 7, p)[1] == expected()).all()


@pytest.mark.parametrize("p", [1, 2])
def test_tiles_give_what_all_distances_give(p, monkeypatch):
    """Also for a made-up vector so far off that its distances to all others are infinite and tie."""
    monkeypatch.setattr(knn, "TILE_ROWS", 32)
    monkeypatch.setattr(knn, "TILE_QUERIES", 16)
    rng = np.random.default_rng(9)
    known = rng.normal(size=(500, 5))
    known[3] *= 1e200
    rank = rng.permutation(len(known))
    with np.errstate(over="ignore"):
        apart = known[:50, None] - known
        full = np.round(np.abs(apart).sum(axis=2) if p == 1 else np.sqrt((apart * apart).sum(axis=2)), 9)
    expected = np.concatenate([np.lexsort((rank, row))[:7] for row in full])
    assert (knn.nearest(known[:50], known, rank, 7, p)[1] == expected).all()
