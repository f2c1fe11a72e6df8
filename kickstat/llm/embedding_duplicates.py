"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that makes the signs of the rotated vectors good binary codes of 64 bits.
Vectors are looked up in several tables, each keyed by a part of the code, also with one bit flipped;
whoever meets and has few differing bits in the whole code is compared by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.components import components
from kickstat.sources.tables import embeddings

MIN_COSINE = 0.93
#: Vectors that the rotation of each length is fitted on; all vectors are indexed.
MOST_TRAINING_VECTORS = 10_000
ROTATION_STEPS = 30
SEED = 5
BITS = 64
TABLE_BITS = 13
#: Most differing bits of a pair that is compared; unrelated codes differ in 32.
MOST_DIFFERENT = 17
#: Vectors that a task remembers while it adds up links.
MOST_KNOWN = 200_000


def fit_rotation(vectors: np.ndarray) -> np.ndarray:
    """Rotation onto 64 axes whose signs lose the least of the vectors.

    It spreads what the vectors have in common over all bits. The vectors aren't centred, as the
    signs of near copies would be left to chance where most vectors are near copies. Vectors shorter
    than 64 get further bits from random turns of the learned rotation.
    """
    random = np.random.default_rng(SEED)
    bits = min(BITS, vectors.shape[1])
    axes = np.linalg.svd(vectors.T @ vectors)[0][:, :bits]
    projected = vectors @ axes

    def any_turn() -> np.ndarray:
        return np.linalg.qr(random.normal(size=(bits, bits)))[0]

    turn = any_turn()
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    turns = [turn] + [turn @ any_turn() for _ in range(bits, BITS, bits)]
    return (axes @ np.hstack(turns))[:, :BITS]


def _with_codes(vectors: DataFrame, rotations: dict[int, np.ndarray]) -> DataFrame:
    """Add the unit vector's binary code as a long."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            codes = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                here = lengths == length
                units = batch.column("unit").filter(pa.array(here)).flatten().to_numpy()
                signs = units.reshape(-1, length) @ rotations[int(length)] >= 0
                codes[here] = (signs * weights).sum(axis=1, dtype=np.uint64).view(np.int64)
            yield batch.append_column("code", pa.array(codes))

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(coded, f"{schema}, code long")


def _parts(code: Column) -> list[Column]:
    """The part of a code that each table is keyed by."""
    return [F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << min(TABLE_BITS, BITS - start)) - 1))
            for start in range(0, BITS, TABLE_BITS)]


def _keys(flip: bool) -> Column:
    """(table, key) of a code for each table, also with each single bit flipped if asked."""
    return F.inline(F.array(*[
        F.struct(F.lit(table).alias("table"), part.bitwiseXOR(F.lit(change)).alias("key"))
        for table, part in enumerate(_parts(F.col("code")))
        for change in [0] + [1 << i for i in range(min(TABLE_BITS, BITS - table * TABLE_BITS))] * flip]))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links added up within a task: partners by vector, and only links that join unconnected groups.

    Yields (a, b, others): a link if b is set, else the number of partners of a. What a task holds is
    passed on and forgotten whenever it knows MOST_KNOWN vectors.
    """
    above: dict[int, int] = {}
    others: dict[int, int] = {}
    kept: list[tuple[int, int]] = []

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    def passed_on() -> pa.RecordBatch:
        a = [a for a, _ in kept] + list(others)
        b = [b for _, b in kept] + [None] * len(others)
        counts = [0] * len(kept) + list(others.values())
        for known in (above, others, kept):
            known.clear()
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (a, b, counts)],
                                          ["a", "b", "others"])

    for batch in batches:
        for a, b, copies_a, copies_b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            others[a] = others.get(a, 0) + copies_b
            others[b] = others.get(b, 0) + copies_a
            if (one := top(a)) != (two := top(b)):
                above[max(one, two)] = min(one, two)
                kept.append((a, b))
        if len(above) >= MOST_KNOWN:
            yield passed_on()
    yield passed_on()


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of one label with a cosine of at least min_cosine.

    Returns for each row the id, n_links (other rows linked directly), component_id (smallest id
    reachable by links, itself included) and kept (whether that is its own id). A vector that is
    null, empty, zero or holds null or non-finite numbers links to nothing, as does one without a
    label. Vectors of different lengths don't link; each length is searched on its own. Equal
    vectors count once in the search. The search is approximate: no link below min_cosine is
    returned, a few just above it may be missed. An empty table gives an empty result.
    """
    numbers = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(label_column).alias("label"), numbers.alias("vector"))
    is_number = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(is_number, F.lit(False))).withColumn(
        "norm", F.sqrt(_dot("vector", "vector"))).where("norm > 0 AND norm < double('inf')")
    lengths = [row.length for row in usable.select(F.size("vector").alias("length")).distinct().collect()]
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"),
                        F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not lengths:
        return alone.withColumnRenamed("id", id_column)
    distinct = usable.groupBy("label", "vector", "norm").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).withColumn(
        "unit", F.transform("vector", lambda x: x / F.col("norm"))).withColumn(
        "length", F.size("vector"))

    rotations = {}
    for length in lengths:
        sample = distinct.where(F.col("length") == length).select("unit").orderBy(
            F.xxhash64("id")).limit(MOST_TRAINING_VECTORS).collect()
        rotations[length] = fit_rotation(np.array([row.unit for row in sample]))
    codes = _with_codes(distinct, rotations).checkpoint()

    own = codes.select(F.col("id").alias("a"), "label", "length", F.col("code").alias("code_a"), _keys(True))
    other = codes.select(F.col("id").alias("b"), "label", "length", F.col("code").alias("code_b"), _keys(False))
    differing = F.col("code_a").bitwiseXOR(F.col("code_b"))
    # A pair that meets in several tables counts in the first of them.
    first_table = F.array_position(F.array(*[F.bit_count(part) <= 1 for part in _parts(differing)]), True) - 1
    pairs = own.join(other, ["label", "length", "table", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differing) <= MOST_DIFFERENT)
        & (F.col("table") == first_table)).select("a", "b")
    found = (
        pairs.join(codes.select(F.col("id").alias("a"), F.col("unit").alias("unit_a"),
                                F.col("copies").alias("copies_a")), "a")
        .join(codes.select(F.col("id").alias("b"), F.col("unit").alias("unit_b"),
                           F.col("copies").alias("copies_b")), "b")
        .where(_dot("unit_a", "unit_b") >= min_cosine)
        .select("a", "b", "copies_a", "copies_b")
        .mapInArrow(_tally, "a long, b long, others long").checkpoint()
    )
    links = found.where("b IS NOT NULL")
    partners = found.where("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("others").alias("others"))
    merged = components(links).withColumnRenamed("node", "first_id")
    first = codes.select("label", "vector", F.col("id").alias("first_id"), "copies")
    return (
        rows.join(first, ["label", "vector"], "left")
        .join(partners, "first_id", "left").join(merged, "first_id", "left")
        .select(F.col("id").alias(id_column),
                (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link count and near-duplicate component of each stored embedding."""
    return near_duplicate_vectors(embeddings(spark, data_dir))
