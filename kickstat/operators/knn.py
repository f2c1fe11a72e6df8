"""Exact k-nearest-neighbour search and voting on Spark.

MLlib has no exact k-NN, and its LSH is approximate and has no Manhattan
metric, so the search is built from DataFrame operations:

1. both sides are hashed into blocks, those of the training rows being the larger ones;
2. each query block is paired with each training block by replicating rows
   with ``explode`` (no join, no pairs of rows are materialised);
3. a cogrouped pandas kernel rules out most pairs of the two blocks by rough
   distances, computes those of the rest exactly and emits each query's local top-k;
4. a window keeps the global top-k per query from the per-block candidates.

Distances are rounded to 9 decimals and ties go to the smaller training key,
so the result is exact and independent of how rows fall into blocks. Work
is queries x training rows, spread over (query blocks x training blocks)
tasks; no task ever holds more than one block of each side.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 16_384
#: Training rows of a block for each of its queries: every block gives out k rows per query, so few should do.
TRAIN_SHARE = 8
#: Few queries are still split into blocks of at least so many rows, up to so many blocks.
SMALL_BLOCK_ROWS = 1024
SMALL_BLOCKS = 24
#: Queries and training rows whose rough distances are computed at a time; they should stay in a processor's cache.
TILE_QUERIES = 128
TILE_ROWS = 4096
#: Pairs whose exact distances are computed at a time.
EXACT_PAIRS = 1 << 18
DECIMALS = 9
#: Distances this close may be equal once they are rounded.
TIE = 2 * 10.0 ** -DECIMALS


def _single(vectors: np.ndarray, p: int, known: bool) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in single precision for :func:`_rough`, and what each of them may add to its error."""
    share = 4 * (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps) + TIE
    length = (vectors * vectors).sum(axis=1) if p == 2 else np.abs(vectors).sum(axis=1)
    error = p * share * length
    if known:
        last = length - error if p == 2 else -error
    else:
        last, error = np.ones(len(vectors)), error + 3 * TIE
    return np.column_stack([-2 * vectors if p == 2 and not known else vectors, last]).astype(np.float32), error


def _rough(asked: np.ndarray, known: np.ndarray, p: int) -> np.ndarray:
    """Rough distances less the error of ``known``, for p = 2 squared and without the square of the asked vector."""
    if p == 2:
        return asked @ known.T
    *columns, last = np.ascontiguousarray(known.T)
    total = np.repeat(last[None], len(asked), axis=0)
    step = np.empty_like(total)
    for values, column in zip(asked.T, columns):
        np.subtract(values[:, None], column, out=step)
        np.abs(step, out=step)
        total += step
    return total


def nearest(asked: np.ndarray, known: np.ndarray, rank: np.ndarray, k: int, p: int) -> tuple[np.ndarray, ...]:
    """(place in asked, place in known, distance) of the k nearest ``known``, by rounded distance, then rank.

    Tiles of both sides meet in a processor's cache. Each query keeps an upper bound of its k-th smallest
    distance so far, and only vectors that may lie within it are compared exactly.
    """
    k, found = min(k, len(known)), []
    size = max(TILE_ROWS, k)
    with np.errstate(over="ignore", invalid="ignore"):
        left, left_error = _single(asked, p, known=False)
        right, right_error = _single(known, p, known=True)
        for start in range(0, len(asked), TILE_QUERIES):
            part = slice(start, start + TILE_QUERIES)
            error = left_error[part]
            row, place, most = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
            for number, first in enumerate(range(0, len(known), size)):
                tile = slice(first, first + size)
                cells = _rough(left[part], right[tile], p)
                count = cells.shape[1]
                if not number:
                    # The k smallest minima belong to k vectors, so no nearer one lies above the last of them.
                    width = max(1, count // (32 * k))
                    upper = cells + 2 * right_error[tile].astype(np.float32)
                    least = upper[:, : count // width * width].reshape(len(cells), width, -1).min(axis=1)
                    limit = np.partition(least, k - 1, axis=1)[:, k - 1] + error
                # What can't be compared is kept.
                within = np.nextafter((limit + error).astype(np.float32), np.float32(np.inf))[:, None]
                near = np.flatnonzero(~(cells > within))
                new, column = np.divmod(near, count)
                row, place = np.append(row, new), np.append(place, first + column)
                most = np.append(most, cells.ravel()[near] + 2 * right_error[first + column] + error[new])
                if number and not number & (number + 1):  # after 2, 4, 8, ... tiles
                    order = np.lexsort((most, row))
                    limit = np.fmin(limit, most[order[np.searchsorted(row[order], np.arange(len(limit))) + k - 1]])
            distance = np.empty(len(row))
            for first in range(0, len(row), EXACT_PAIRS):
                pairs = slice(first, first + EXACT_PAIRS)
                apart = asked[start + row[pairs]] - known[place[pairs]]
                distance[pairs] = np.sqrt((apart * apart).sum(axis=1)) if p == 2 else np.abs(apart).sum(axis=1)
            distance = np.round(distance, DECIMALS)
            order = np.lexsort((rank[place], distance, row))
            row = row[order]
            order, row = (each[np.arange(len(row)) - np.searchsorted(row, row) < k] for each in (order, row))
            found.append((start + row, place[order], distance[order]))
    return tuple(map(np.concatenate, zip(*found)))


def _kernel(key_cols: list[str], k: int, powers: list[int], use_folds: bool):
    """The per-block function for ``cogroup().applyInPandas``."""

    def run(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        out_cols = ["p", *[f"q_{c}" for c in key_cols], *[f"nb_{c}" for c in key_cols],
                    "distance", "nb_label"] + (["q_fold"] if use_folds else [])
        if q.empty or t.empty:
            return pd.DataFrame({c: [] for c in out_cols})
        xq = np.stack(q["features"].to_numpy()).astype(np.float64)
        xt = np.stack(t["features"].to_numpy()).astype(np.float64)
        rank = np.empty(len(t), dtype=np.int64)
        rank[t.reset_index(drop=True).sort_values(key_cols, kind="mergesort").index] = np.arange(len(t))
        labels = t["label"].to_numpy().astype(np.float64)
        # Queries of a fold see the training rows of the others.
        sides = [(np.arange(len(q)), np.arange(len(t)))]
        if use_folds:
            q_fold, t_fold = q["fold"].to_numpy(), t["fold"].to_numpy()
            sides = [(np.flatnonzero(q_fold == fold), np.flatnonzero(t_fold != fold)) for fold in np.unique(q_fold)]
        frames = []
        for p in powers:
            for asked, known in sides:
                if not len(known):
                    continue
                qi, ti, distance = nearest(xq[asked], xt[known], rank[known], k, p)
                qi, ti = asked[qi], known[ti]
                frame = {"p": np.full(len(qi), p, dtype=np.int32)}
                for c in key_cols:
                    frame[f"q_{c}"] = q[c].to_numpy()[qi]
                for c in key_cols:
                    frame[f"nb_{c}"] = t[c].to_numpy()[ti]
                frame["distance"] = distance
                frame["nb_label"] = labels[ti]
                if use_folds:
                    frame["q_fold"] = q_fold[qi]
                frames.append(pd.DataFrame(frame))
        return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame({c: [] for c in out_cols})

    return run


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def neighbours(queries: DataFrame, train: DataFrame, key_cols: list[str], feature_col: str,
               label_col: str, k: int, powers: list[int], fold_col: str | None = None,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Global top-k training rows per query and power.

    Output: ``p``, ``q_<key>``, ``place`` (1 = nearest), ``nb_<key>``, ``distance``,
    ``nb_label`` and, with ``fold_col``, ``q_fold``. With ``fold_col`` a query
    never sees training rows of its own fold (cross-validation).
    """
    use_folds = fold_col is not None
    # Fresh aliases on both sides: the two sides often come from one DataFrame,
    # and the cogroup needs distinct column identities.
    q_cols = ([F.col(c).alias(c) for c in key_cols] + [F.col(feature_col).alias("features")]
              + ([F.col(fold_col).alias("fold")] if use_folds else []))
    t_cols = q_cols + [F.col(label_col).cast("double").alias("label")]
    q = queries.select(*q_cols)
    t = train.select(*t_cols)
    asked = q.count()
    qb = max(_blocks(asked, block_rows), min(_blocks(asked, SMALL_BLOCK_ROWS), SMALL_BLOCKS))
    tb = _blocks(t.count(), TRAIN_SHARE * block_rows)
    key_hash = F.hash(*[F.col(c) for c in key_cols])
    q = (q.withColumn("qb", F.pmod(key_hash, F.lit(qb)))
         .withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(tb - 1)))))
    t = (t.withColumn("tb", F.pmod(key_hash, F.lit(tb)))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    key_types = {f.name: f.dataType for f in queries.schema.fields if f.name in key_cols}
    fields = [T.StructField("p", T.IntegerType())]
    fields += [T.StructField(f"q_{c}", key_types[c]) for c in key_cols]
    fields += [T.StructField(f"nb_{c}", key_types[c]) for c in key_cols]
    fields += [T.StructField("distance", T.DoubleType()), T.StructField("nb_label", T.DoubleType())]
    if use_folds:
        fields.append(T.StructField("q_fold", T.IntegerType()))
    # A number of partitions of their own, as Spark would put small rows with much work into few tasks.
    q, t = (side.repartition(qb * tb, "qb", "tb") for side in (q, t))
    local = (q.groupBy("qb", "tb").cogroup(t.groupBy("qb", "tb"))
             .applyInPandas(_kernel(key_cols, k, powers, use_folds), T.StructType(fields)))
    order = Window.partitionBy("p", *[f"q_{c}" for c in key_cols]).orderBy(
        "distance", *[f"nb_{c}" for c in key_cols])
    return (local.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k))


def vote(nbrs: DataFrame, key_cols: list[str], extra: list[str] | None = None) -> DataFrame:
    """Most frequent neighbour label per query (ties to the smaller label)."""
    group = ["p", *[f"q_{c}" for c in key_cols], *(extra or [])]
    counts = nbrs.groupBy(*group, "nb_label").agg(F.count(F.lit(1)).alias("votes"))
    best = counts.groupBy(*group).agg(F.max(F.struct("votes", (-F.col("nb_label")).alias("neg"))).alias("b"))
    return best.select(*group, (-F.col("b.neg")).alias("pred"))


def prefix_votes(nbrs: DataFrame, key_cols: list[str], k_max: int) -> DataFrame:
    """Votes for every k in 1..k_max from one top-k_max search: (p, keys, k, pred)."""
    expanded = nbrs.withColumn("k", F.explode(F.sequence(F.col("place"), F.lit(k_max))))
    return vote(expanded, key_cols, extra=["k", "q_fold"] if "q_fold" in nbrs.columns else ["k"])
