"""Passages that occur more than once in or across texts, found with sparse suffix arrays.

A full suffix array holds a suffix for every word. Here only suffixes that start at minimisers stay:
the word run with the smallest hash among all runs inside a passage of the least wanted length.
Equal passages choose equal minimisers, so suffixes of a shared passage meet when they are sorted by
their first words. Neighbours are then extended by words to the left and right until the match has
the wanted length; every split between left and right is tried, so no such passage is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.llm.word_hashes import hash_words, slices, window_hashes
from kickstat.sources.tables import read_table

MIN_WORDS = 50
#: First words by which suffixes are sorted; the rest of a passage is matched by extension.
SUFFIX_WORDS = 30
#: Text bytes for each range of suffixes that one task sorts, and the fewest ranges.
RANGE_BYTES = 8 << 20
LEAST_RANGES = 128

_PACKED = "range int, ids binary, starts binary, suffixes binary, extensions binary"
_SPANS = "id long, removed boolean, start long, stop long, first_id long"


def repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Maximal stretches of words made of 50-word passages that occur elsewhere too.

    Returns (id, start_word, end_word, n_words, removed, first_id): word numbers from 0, the end
    not included. Elsewhere is in another row or in the same text. first_id is the smallest id
    that holds some of the passages. removed tells whether a row with a smaller id holds them, or the
    same text further ahead without overlap, so cutting these stretches leaves one copy of everything.
    Words are case-folded for A-Z only. Texts that are null or have fewer than 50 words share
    nothing; rows with the same id count as one document; rows without an id are left out. An empty
    table gives an empty result.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).cast("string").alias("text")).where("id IS NOT NULL")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = math.ceil(math.log2(max(LEAST_RANGES, size / RANGE_BYTES)))
    spans = source.mapInArrow(lambda batches: _suffixes(batches, bits), _PACKED).groupBy(
        "range").applyInArrow(_extend, _SPANS)
    earlier = Window.partitionBy("id", "removed").orderBy("start", "stop")
    reached = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("is_new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("is_new").over(
            earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("id", "removed", "stretch")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"),
             F.min("first_id").alias("first_id"))
        .select("id", "start_word", "end_word",
                (F.col("end_word") - F.col("start_word")).alias("n_words"), "removed", "first_id")
    )


def _rolling(values: np.ndarray, width: int, choose: Callable) -> np.ndarray:
    """The smallest or largest of every `width` values in a row."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return choose(values[:-rest], values[rest:]) if rest else values


def minimisers(runs: np.ndarray, is_passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest run hash of each passage (0: none), and the places of all runs so chosen.

    Entry i of the arguments starts at word i.
    """
    width = MIN_WORDS - SUFFIX_WORDS + 1
    smallest = np.where(is_passage, _rolling(runs, width, np.minimum), 0)
    pad = np.zeros(width - 1, np.uint64)
    chosen_by = _rolling(np.r_[pad, smallest, pad], width, np.maximum)
    return smallest, np.flatnonzero((chosen_by == runs) & (runs > 0))


def _suffixes(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Sparse suffixes with a hash for every passage around their first words, by range."""
    reach = np.arange(MIN_WORDS - SUFFIX_WORDS + 1)
    for part in (part for batch in batches for part in slices(batch, "text")):
        words, bounds = hash_words(part.column("text"))
        if len(words) < MIN_WORDS:
            continue
        passages = window_hashes(words, MIN_WORDS)
        text_of = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        is_passage = text_of[: len(passages)] == text_of[MIN_WORDS - 1 :]
        runs = window_hashes(words, SUFFIX_WORDS)
        smallest, places = minimisers(runs, is_passage)
        places = places[np.argsort(runs[places])]
        keys = runs[places]
        # An extension counts for the passages that chose the suffix, so all their copies meet.
        around = (places[:, None] - reach).clip(0, len(passages) - 1)
        hashes = (passages[around] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        extensions = np.where(smallest[around] == keys[:, None], hashes, np.uint32(0))
        extensions[(places[:, None] < reach) | (places[:, None] - reach >= len(passages))] = 0
        ids = part.column("id").to_numpy()[text_of[places]]
        own_starts = (places - bounds[text_of[places]]).astype(np.uint32)
        ranges = (keys >> np.uint64(64 - bits)).astype(np.int32)
        low = (keys >> np.uint64(32 - bits)).astype(np.uint32)
        cuts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]) if len(ranges) else []
        for a, b in zip(cuts, np.r_[cuts[1:], len(ranges)].astype(int), strict=True):
            yield pa.RecordBatch.from_pydict({
                "range": pa.array([ranges[a]], pa.int32()), "ids": [ids[a:b].tobytes()],
                "starts": [own_starts[a:b].tobytes()], "suffixes": [low[a:b].tobytes()],
                "extensions": [extensions[a:b].tobytes()]})


def _extend(table: pa.Table) -> pa.Table:
    """Sort the suffixes of one range and extend neighbours to whole passages."""
    ids, starts, suffixes, extensions = (
        np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
        for name, kind in (("ids", np.int64), ("starts", np.uint32), ("suffixes", np.uint32),
                           ("extensions", np.uint32)))
    extensions = extensions.reshape(len(ids), -1)
    _, same, counts = np.unique(suffixes, return_inverse=True, return_counts=True)
    met = counts[same] > 1
    order = np.flatnonzero(met)[np.lexsort((starts[met], ids[met]))]
    ids, starts, suffixes, extensions = (x[order] for x in (ids, starts, suffixes, extensions))
    starts = starts.astype(np.int64)
    # Places are numbered by their first row; a row that is there twice has the same places.
    is_new = np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1])][: len(ids)]
    places = np.maximum.accumulate(np.where(is_new, np.arange(len(ids)), 0))
    first = np.empty(extensions.shape, np.int64)
    shared = np.zeros(extensions.shape, bool)
    for left in range(extensions.shape[1] if len(ids) else 0):
        matches = (suffixes.astype(np.uint64) << np.uint64(32)) | extensions[:, left]
        order = np.argsort(matches)
        runs = np.flatnonzero(np.r_[True, np.diff(matches[order]) != 0])
        lengths = np.diff(np.r_[runs, len(ids)])
        lowest = np.minimum.reduceat(places[order], runs)
        several = lowest != np.maximum.reduceat(places[order], runs)
        first[order, left] = np.repeat(lowest, lengths)
        shared[order, left] = np.repeat(several, lengths)
    shared &= extensions > 0
    later = (ids[first] < ids[:, None]) | (starts[first] + MIN_WORDS <= starts[:, None])
    found = []
    for removed in (False, True):
        own = shared & (later == removed)
        rows = np.flatnonzero(own.any(axis=1))
        own, at = own[rows], starts[rows]
        most_left = own.shape[1] - 1 - own[:, ::-1].argmax(axis=1)
        first_ids = np.where(own, ids[first[rows]], ids[rows, None]).min(axis=1)
        spans = _joined(ids[rows], at - most_left, at - own.argmax(axis=1) + MIN_WORDS, first_ids)
        found.append((spans[0], np.full(len(spans[0]), removed), *spans[1:]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table(columns, names=["id", "removed", "start", "stop", "first_id"])


def _joined(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray,
            first_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the spans of each text that touch; text of a short period has one at every word."""
    if not len(ids):
        return ids, starts, stops, first_ids
    order = np.lexsort((starts, ids))
    ids, starts, stops, first_ids = (x[order] for x in (ids, starts, stops, first_ids))
    text = np.cumsum(np.r_[0, ids[1:] != ids[:-1]]) << 40
    reached = np.maximum.accumulate(text + stops)
    begins = np.flatnonzero(np.r_[True, text[1:] + starts[1:] > reached[:-1]])
    return (ids[begins], starts[begins], np.maximum.reduceat(stops, begins),
            np.minimum.reduceat(first_ids, begins))


def cut_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Drop the words of removed passages from the texts; all rows and other columns stay.

    The white space behind a word goes or stays with it. Texts without such passages don't change.
    """
    cuts = passages.where("removed").groupBy("id").agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("cuts"))
    rows = docs.select(F.struct("*").alias("document"), F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text")).join(cuts, "id", "left")
    worded = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    left = F.filter(worded, lambda word, i: ~F.exists(
        "cuts", lambda cut: (cut["start_word"] <= i) & (i < cut["end_word"])))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(left, ""))
    return rows.select(*[text.alias(name) if name == text_column else F.col("document")[name].alias(name)
                         for name in docs.columns])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the documents."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})
