"""Shards of nearly equal size by histogram sort: splitters are refined before one exchange.

Rows are ordered by a key made of a hash of the text and, below it, a hash of the id. The bytes
below candidate boundaries are counted exactly over all rows; around each wanted boundary the
candidates are refined until one of them is close enough. Copies of one text share the upper part
of the key, so they stay in one shard unless that would make it too large.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.sources.tables import read_table

SHARDS = 24
#: How far a boundary may lie from its ideal place, as a share of one shard.
TOLERANCE = 0.002
#: Bytes counted for each row besides its text.
ROW_BYTES = 8
TEXT_BITS, ID_BITS = 40, 22
KEY_BITS = TEXT_BITS + ID_BITS
STEP_BITS = 10
SLOT_GROUPS = 1024


def find_splitters(keys: DataFrame, shards: int = SHARDS,
                   tolerance: float = TOLERANCE) -> list[int]:
    """The first key of each shard but the first; keys has the columns key and size.

    Each pass counts the bytes of every candidate range in Spark and brings at most 1,024 sums for
    each boundary still open to the driver. A boundary that no key can bring within the tolerance
    is put at the nearest key. An empty table gives splitters that leave all shards empty.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    splitters: dict[int, int] = {}
    #: By boundary: the range of keys that holds it (its upper bits) and the bytes below the range.
    open_ranges = {i: (0, 0) for i in range(1, shards)}
    bits = 0
    while open_ranges:
        step = min(STEP_BITS, KEY_BITS - bits)
        bits += step
        prefix = F.shiftright("key", KEY_BITS - bits)
        parents = sorted({parent for parent, _ in open_ranges.values()})
        counted = keys.where(F.shiftright(prefix, step).isin(parents)).groupBy(
            prefix.alias("prefix")).agg(F.sum("size").alias("size")).orderBy("prefix").collect()
        still_open = {}
        for i, (parent, below) in open_ranges.items():
            wanted = total * i / shards
            inside = [row for row in counted if row.prefix >> step == parent]
            ends = list(accumulate((row["size"] for row in inside), initial=below))
            at = next((j for j in range(len(inside)) if ends[j + 1] >= wanted), None)
            if at is None:
                splitters[i] = 1 << KEY_BITS
                continue
            key = inside[at].prefix
            use_end = ends[at + 1] - wanted < wanted - ends[at]
            if bits == KEY_BITS or min(ends[at + 1] - wanted, wanted - ends[at]) <= slack:
                splitters[i] = (key + use_end) << (KEY_BITS - bits)
            else:
                still_open[i] = (key, ends[at])
        open_ranges = still_open
    return [splitters[i] for i in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put all rows into shards of nearly equal bytes and number them within each shard.

    Returns (document, size, text_crc32, shard, slot): document is the whole row as a struct, size
    the UTF-8 bytes of its text plus 8, slot gapless from 0 in each shard. A null text has no bytes.
    Sizes differ from their ideal by the tolerance or by one row at most, whichever is more; equal
    rows with one id can't be told apart and stay together. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    text_part = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    id_part = F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 64 - ID_BITS)
    rows = docs.select(
        F.struct("*").alias("document"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.shiftleft(text_part, ID_BITS) + id_part).alias("key"))
    keys = rows.select("key", "size").checkpoint()
    splitters = find_splitters(keys, shards, tolerance)

    shard = _count_at_most(F.col("key"), splitters)
    group = F.pmod(F.xxhash64("key"), F.lit(SLOT_GROUPS))
    placed = {"shard": shard, "slot_group": group}
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(
        Window.unboundedPreceding, -1)
    first_slots = keys.withColumns(placed).groupBy("shard", "slot_group").count().select(
        "shard", "slot_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    in_group = Window.partitionBy("shard", "slot_group").orderBy("key")
    return rows.withColumns(placed).withColumn(
        "place", F.row_number().over(in_group) - 1).join(
        first_slots, ["shard", "slot_group"]).select(
        "document", "size", "text_crc32", "shard",
        (F.col("first_slot") + F.col("place")).alias("slot"))


def _count_at_most(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most the key, by halving their sorted list."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < splitters[middle], search(low, middle)).otherwise(
            search(middle + 1, high))
    return search(0, len(splitters))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, in 24 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, data_dir, "documents"))
    return placed.select(
        "document.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
