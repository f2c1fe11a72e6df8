"""Exact Jaccard self-join of texts on word shingles with a token-group matrix.

A text can only be similar to texts that hold most of its shingles. The join therefore asks first
how many shingles of a text the whole rest of the corpus holds, and drops the text if they are too
few. What is left falls into families of texts that share rare shingles. Within a family, similar
texts form groups, a matrix stores which shingles each group holds (their union), and a text is
compared with the members of a group only if the group holds enough of its shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.components import components
from kickstat.llm.word_hashes import mix, shingle_sets, slices
from kickstat.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 80  # per cent
#: Text bytes for each range of shingle hashes that one task sorts, and the fewest ranges.
RANGE_BYTES = 8 << 20
LEAST_RANGES = 128
#: Texts of one group of the matrix, and shingles of a family that one task compares at once.
GROUP_TEXTS = 16
BLOCK_SHINGLES = 500_000
#: Numbers in one table of texts and shingles that is multiplied at once, to bound memory.
TABLE_CELLS = 1 << 22

_PACKED = ("range int, batch long, texts binary, counts binary, shingles binary, repeats binary, "
           "header binary")
_SETS = "id long, n_shingles long, fingerprint long, shingles array<long>, rare array<long>"
_FOUND = "a long, b long, text long, others long"
_HEADER = np.dtype([("id", "i8"), ("n", "i8"), ("fingerprint", "i8")])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Texts linked by 100 * |intersection| >= min_similarity * |union| of their shingle sets.

    Returns (id, n_shingles, n_links, component_id) for each row: n_links is the number of other rows
    linked directly, component_id the smallest id reachable by links, the row's own id included. Words are case-folded for A-Z only. A text with fewer
    words than a shingle is one shingle; a null, empty or blank text has none and links to nothing.
    Rows without an id are left out; rows with the same id count as one document for component_id,
    and each for itself in n_links. Other columns are ignored. An empty table gives an empty result.

    Shingles are compared by hashes of 39 bits and more, so a chance match is far rarer than one in
    a million pairs of texts of common length. Work inside a family of near copies that all differ
    grows with the square of its size; exact copies count as one text throughout.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).cast("string").alias("text")).where("id IS NOT NULL")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = math.ceil(math.log2(max(LEAST_RANGES, size / RANGE_BYTES)))
    sets = _shared_shingles(source, shingle_words, min_similarity, bits).withColumn(
        "text", F.monotonically_increasing_id()).checkpoint()

    copies = sets.where("n_shingles > 0").groupBy("n_shingles", "fingerprint").agg(
        F.min("text").alias("text"), F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = sets.where("shingles IS NOT NULL").select("text", "n_shingles", "shingles", "rare").join(
        copies.select("text", "first_id", "copies"), "text")
    found = _links(distinct, min_similarity).checkpoint()
    others = found.where("text IS NOT NULL").groupBy("text").agg(F.sum("others").alias("others"))
    merged = components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    linked = copies.join(others, "text", "left").join(merged, "first_id", "left").select(
        "n_shingles", "fingerprint", F.coalesce("component", "first_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    return (
        sets.select("id", "n_shingles", "fingerprint")
        .join(linked, ["n_shingles", "fingerprint"], "left")
        .select("id", "n_shingles", F.coalesce("links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )


def _shared_shingles(source: DataFrame, words: int, min_similarity: int, bits: int) -> DataFrame:
    """Each text's set size and fingerprint, and what it shares if that may suffice for a link.

    shingles: hashes that other texts hold too; rare: those of them that any similar text must hold
    one of, when shingles are ordered from rare to common. Both null if no text can be similar.
    """
    packed = source.mapInArrow(lambda batches: _pack(batches, words, bits), _PACKED)
    found = packed.groupBy("range").applyInArrow(_repeated, _PACKED)
    return found.groupBy("batch").applyInArrow(
        lambda table: _collect(table, min_similarity), _SETS)


def _pack(batches: Iterator[pa.RecordBatch], words: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Shingle hashes of a few megabytes of text, as one row for each range of hashes."""
    batch_id = TaskContext.get().partitionId() << 32
    schema = pa.schema([("range", pa.int32()), ("batch", pa.int64())] + [
        (name, pa.binary()) for name in ("texts", "counts", "shingles", "repeats", "header")])
    for part in (part for batch in batches for part in slices(batch, "text")):
        sets = list(shingle_sets(part.column("text"), words))
        header = np.zeros(len(sets), _HEADER)
        header["id"] = part.column("id").to_numpy()
        header["n"] = [len(s) for s in sets]
        header["fingerprint"] = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
        hashes = np.concatenate(sets)
        ranges = (hashes >> np.uint64(64 - bits)).astype(np.int32)
        order = np.argsort(ranges, kind="stable")
        ranges, hashes = ranges[order], hashes[order]
        texts = np.repeat(np.arange(len(sets), dtype=np.uint32), header["n"])[order]
        runs = np.flatnonzero(np.r_[True, (ranges[1:] != ranges[:-1]) | (texts[1:] != texts[:-1])]
                              if len(texts) else [])
        counts = np.diff(np.r_[runs, len(texts)]).astype(np.uint32)
        low = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
        starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]] if len(ranges) else [])
        rows = [(batch_id % (1 << bits), batch_id, b"", b"", b"", b"", header.tobytes())]
        for start, stop in zip(starts, np.r_[starts[1:], len(ranges)], strict=True):
            here = slice(*np.searchsorted(runs, (start, stop)))
            rows.append((int(ranges[start]), batch_id, texts[runs[here]].tobytes(),
                         counts[here].tobytes(), low[start:stop].tobytes(), b"", b""))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
            schema=schema)
        batch_id += 1


def _binary(table: pa.Table, column: str, dtype: object) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype) for x in table.column(column)]


def _repeated(table: pa.Table) -> pa.Table:
    """Keep the shingles of one range that several texts hold, with the number of those texts."""
    shingles = _binary(table, "shingles", np.uint32)
    joined = np.concatenate(shingles)
    order = np.argsort(joined)
    in_order = joined[order]
    runs = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]] if len(joined) else [])
    lengths = np.diff(np.r_[runs, len(joined)])
    holders = np.empty(len(joined), np.uint32)
    holders[order] = np.repeat(lengths, lengths)
    columns: dict[str, list[bytes]] = {"counts": [], "shingles": [], "repeats": []}
    start = 0
    for own, counts in zip(shingles, _binary(table, "counts", np.uint32), strict=True):
        here = holders[start : start + len(own)]
        start += len(own)
        shared = here > 1
        ends = np.cumsum(shared)[np.cumsum(counts) - 1] if len(own) else np.zeros(0)
        columns["counts"].append(np.diff(ends, prepend=0).astype(np.uint32).tobytes())
        columns["shingles"].append(own[shared].tobytes())
        columns["repeats"].append(here[shared].tobytes())
    for name, values in columns.items():
        table = table.set_column(table.schema.get_field_index(name), name,
                                 pa.array(values, pa.binary()))
    return table


def _collect(table: pa.Table, min_similarity: int) -> pa.Table:
    """Put the ranges of a few megabytes of text together again, by text."""
    header = np.concatenate(_binary(table, "header", _HEADER))
    ranges = table.column("range").to_numpy().astype(np.int64)
    parts = _binary(table, "shingles", np.uint32)
    hashes = np.concatenate([(r << 32) | p for r, p in zip(ranges, parts, strict=True)])
    holders = np.concatenate(_binary(table, "repeats", np.uint32))
    texts = np.repeat(np.concatenate(_binary(table, "texts", np.uint32)),
                      np.concatenate(_binary(table, "counts", np.uint32)))
    order = np.lexsort((hashes, holders, texts))
    hashes, bounds = hashes[order], np.searchsorted(texts[order], np.arange(len(header) + 1))
    shared, rare = [], []
    for n, low, high in zip(header["n"], bounds, bounds[1:], strict=False):
        own, needed = hashes[low:high], -(-min_similarity * n // 100)
        may_link = n > 0 and len(own) >= needed
        shared.append(np.sort(own) if may_link else None)
        # Of the n - needed + 1 rarest shingles, those that no other text holds come first.
        rare.append(own[: len(own) - needed + 1] if may_link else None)
    lists = pa.list_(pa.int64())
    return pa.table([pa.array(header[name]) for name in ("id", "n", "fingerprint")]
                    + [pa.array(shared, lists), pa.array(rare, lists)],
                    names=["id", "n_shingles", "fingerprint", "shingles", "rare"])


def _links(texts: DataFrame, min_similarity: int) -> DataFrame:
    """Links (a, b) that connect the ids of all similar texts, and rows (text, others).

    others is the number of rows whose texts are similar to a text but differ from it, in parts to be
    added up. The links are only as many as it takes to connect a group.
    """
    rare = texts.select("text", F.explode("rare").alias("shingle"))
    leaders = rare.groupBy("shingle").agg(F.min("text").alias("leader"), F.max("text").alias("last"))
    stars = rare.join(leaders.where("leader < last"), "shingle").where("text <> leader")
    families = components(stars.select("text", "leader").distinct(), "text", "leader")
    members = texts.drop("rare").join(families.withColumnRenamed("node", "text"), "text")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("text"), "blocks").cast("int")
    return (
        members.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"), "own", "text", "first_id", "copies",
                "n_shingles", "shingles")
        # Dealt anew, as the join left all blocks of a family in one task.
        .repartition("component", "low", "high")
        .groupBy("component", "low", "high")
        .applyInArrow(lambda table: _compare(table, min_similarity), _FOUND)
    )


def _compare(table: pa.Table, min_similarity: int) -> pa.Table:
    """Look the texts of one block up in a token-group matrix of another block, or of the same.

    Two texts of one block meet only where the block is compared with itself, so each pair counts once.
    """
    sets = [x.values.to_numpy() for x in table.column("shingles")]
    order = np.argsort([mix(s.view(np.uint64)).min() for s in sets])  # similar texts side by side
    texts, ids, copies, sizes, own = (table.column(name).to_numpy()[order] for name in
                                      ("text", "first_id", "copies", "n_shingles", "own"))
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    asked, stored = np.flatnonzero(own == low), np.flatnonzero(own == high)
    lengths = np.array([len(sets[i]) for i in order])
    _, shingles = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    shingles = np.split(shingles, np.cumsum(lengths)[:-1])
    n_groups = -(-len(stored) // GROUP_TEXTS)
    groups = [stored[g * GROUP_TEXTS : (g + 1) * GROUP_TEXTS] for g in range(n_groups)]
    held = [np.concatenate([shingles[i] for i in group]) for group in groups]
    matrix = np.zeros((n_groups, 1 + max(s.max() for s in shingles)), bool)
    for row, those in zip(matrix, held, strict=True):
        row[those] = True

    joined, others, links = np.arange(len(sets)), np.zeros(len(sets), np.int64), []
    place = np.zeros(matrix.shape[1], np.int64)  # column of a shingle; 0 if no asked text holds it
    for start in range(0, len(asked), GROUP_TEXTS):
        mine = asked[start : start + GROUP_TEXTS]
        wanted = np.concatenate([shingles[i] for i in mine])
        columns = np.unique(wanted)
        place[columns] = np.arange(1, len(columns) + 1)
        own_table = _table(place[wanted], lengths[mine], len(columns))
        first = start // GROUP_TEXTS if low == high else 0
        overlap = matrix[first:, columns] @ own_table.T
        near = first + np.flatnonzero((100 * overlap >= min_similarity * sizes[mine]).any(axis=1))
        step = max(1, TABLE_CELLS // (GROUP_TEXTS * len(columns)))
        for part in (near[k : k + step] for k in range(0, len(near), step)):
            theirs = np.concatenate([groups[g] for g in part])
            common = _table(place[np.concatenate([held[g] for g in part])], lengths[theirs],
                            len(columns)) @ own_table.T
            similar = 100 * common >= min_similarity * (sizes[theirs, None] + sizes[mine] - common)
            if low == high:
                similar &= theirs[:, None] > mine
            others[theirs] += similar @ copies[mine]
            others[mine] += copies[theirs] @ similar
            for i, linked in zip(mine, similar.T, strict=True):
                apart = theirs[linked & (joined[theirs] != joined[i])]
                if len(apart):
                    labels, firsts = np.unique(joined[apart], return_index=True)
                    joined[np.isin(joined, labels)] = joined[i]
                    links += [(ids[i], ids[j]) for j in apart[firsts]]
        place[columns] = 0
    counted = np.flatnonzero(others)
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    no_link, no_count = pa.nulls(len(counted), pa.int64()), pa.nulls(len(links), pa.int64())
    return pa.table([
        pa.chunked_array(column) for column in (
            [pa.array(a.copy()), no_link], [pa.array(b.copy()), no_link],
            [no_count, pa.array(texts[counted])], [no_count, pa.array(others[counted])])
    ], names=["a", "b", "text", "others"]).combine_chunks()


def _table(places: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """A row for each text with 1 in the columns of its shingles, which count from 1; 0 is dropped."""
    table = np.zeros((len(lengths), width + 1))
    table[np.repeat(np.arange(len(lengths)), lengths), places] = 1
    return table[:, 1:]


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of each document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")
