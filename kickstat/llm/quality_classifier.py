"""Text quality classifier on averaged embeddings of hashed words and character n-grams.

Every word and every run of three or five bytes has a learned vector. A text is the mean of its
vectors, a softmax layer turns it into the probability of good quality. Training is stochastic
gradient descent in numpy on a bounded sample of labelled texts; scoring covers every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.word_hashes import hash_words, mix, slices, text_buffers
from kickstat.sources.tables import read_table

BUCKETS = 1 << 16
BYTE_RUNS = (3, 5)
DIMENSIONS = 12
EPOCHS = 6
LEARNING_RATE = 0.4
SEED = 11
#: Most labelled texts that a model is fitted on; a larger set is sampled by a hash of the id.
MOST_TRAINING_TEXTS = 1000
#: A text counts as good from this score on, low so that good texts are kept.
LEAST_SCORE = 0.3
#: Features that every text has, and that a word has which repeats the word before it.
ANY_TEXT, REPEATED_WORD = 0, 1
#: Text that a task scores at a time; its features take about 35 times as much memory.
SLICE_BYTES = 1 << 20


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features of some texts: the bucket of each, and where each text's begin."""
    data, offsets = text_buffers(texts)
    data, offsets = data[offsets[0] : offsets[-1]].astype(np.uint32), offsets - offsets[0]
    last = np.maximum(offsets[1:], offsets[:-1])
    for length in BYTE_RUNS:
        n = max(0, len(data) - length + 1)
        runs = np.zeros(n, np.uint32)
        for i in range(length):
            runs = runs * np.uint32(0x01000193) + data[i : i + n]
        runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(16)
        within = np.ones(n, bool)  # leave out runs over the end of a text
        for i in range(1, length):
            ends = last[:-1] - i
            within[ends[(ends >= 0) & (ends < n)]] = False
        starts = np.searchsorted(np.flatnonzero(within), offsets)
        yield runs[within], starts
    words, bounds = hash_words(texts)
    buckets = (mix(words) >> np.uint64(48)).astype(np.uint32)
    same = np.flatnonzero(words[1:] == words[:-1]) + 1
    buckets[np.setdiff1d(same, bounds)] = REPEATED_WORD
    yield buckets, bounds
    yield np.full(len(texts), ANY_TEXT, np.uint32), np.arange(len(texts) + 1)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets and their shares of a text, at most one entry for each bucket."""
    for part in (part for batch in batches for part in slices(batch, "text", 1)):
        found = np.concatenate([buckets for buckets, _ in _features(part.column("text"))])
        buckets, counts = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "quality": part.column("quality"), "buckets": [buckets.astype(np.uint16).tobytes()],
            "shares": [(counts / len(found)).astype(np.float32).tobytes()]})


def fit(bags: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Learn vectors and output layer; returns what each bucket adds to the log-odds of quality.

    The log-odds are linear in the mean vector, so one number for each bucket says all that scoring
    needs. Without any training text all are 0.
    """
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2))
    steps = EPOCHS * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        quality, buckets, shares = bags[order[step % len(bags)]]
        hidden = shares @ vectors[buckets]
        odds = np.exp(hidden @ output - (hidden @ output).max())
        error = odds / odds.sum() - np.eye(2)[quality]
        rate = LEARNING_RATE * (1 - step / steps)
        back = output @ error
        output -= rate * np.outer(hidden, error)
        # A bucket's share of a long text is tiny; scaling by the largest keeps steps useful.
        vectors[buckets] -= rate * np.outer(shares / shares.max(), back)
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32)


def train(labelled: DataFrame, most: int = MOST_TRAINING_TEXTS) -> np.ndarray:
    """Fit on rows of (id, text, quality); rows without a 0 or 1 as quality are left out.

    Each text becomes one entry for each of its buckets on the executors; these bags of at most
    `most` texts come to the driver.
    """
    bags = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "quality").mapInArrow(
        _bags, "quality int, buckets binary, shares binary").collect()
    return fit([(row.quality, np.frombuffer(row.buckets, np.uint16),
                 np.frombuffer(row.shares, np.float32)) for row in bags])


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_TEXTS) -> DataFrame:
    """At most `most` labelled documents: (id, text, quality), the same ones on every run."""
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    # The limit bounds the broadcast side.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").alias("id"), "text", "quality")


def score(docs: DataFrame, log_odds: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add the column score, the probability of good quality; a null text counts as empty.

    Rows are returned as (document, score) with the whole row as a struct, so no column can clash.
    """
    rows = docs.select(F.struct("*").alias("document"))
    known = docs.sparkSession.sparkContext.broadcast(log_odds)

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        documents = batch.column("document")
        return pa.RecordBatch.from_arrays([documents, documents.field(text_column)], ["document", "text"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(with_text(batch), "text", SLICE_BYTES)):
            total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for buckets, starts in _features(part.column("text")):
                sums = np.cumsum(np.r_[0, known.value[buckets]], dtype=np.float64)
                total += np.diff(sums[starts])
                count += np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [part.column("document"), pa.array(1 / (1 + np.exp(-total / count)))],
                ["document", "score"])

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(scored, f"document {kind}, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    model = train(sample_labelled(docs, labels))
    return score(docs.select("doc_id", "text"), model).select(
        "document.doc_id", "score").select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
