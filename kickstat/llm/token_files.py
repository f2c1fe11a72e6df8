"""Tokens per document in flat token files that have no index, only end-of-document ids.

Files are cut into blocks that tasks search on their own. A document may reach over any number of
blocks; running sums over each file's blocks join its pieces and number the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 22
_ENDS = "file string, block long, n_ends long, last_end long, place long, end long"


def _find_ends(blocks: Iterator[pa.RecordBatch], separator: int, kind: np.dtype,
               block_tokens: int) -> Iterator[pa.RecordBatch]:
    for file, block in ((r["file"], r["block"]) for batch in blocks for r in batch.to_pylist()):
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as source:
            source.seek(block * block_tokens * kind.itemsize)
            data = source.read(block_tokens * kind.itemsize)
        ids = np.frombuffer(data[: len(data) // kind.itemsize * kind.itemsize], kind)
        ends = np.flatnonzero(ids == separator) + block * block_tokens
        n = max(1, len(ends))  # a block without an end still gets a row
        yield pa.RecordBatch.from_pydict({
            "file": [file] * n, "block": np.full(n, block), "n_ends": np.full(n, len(ends)),
            "last_end": pa.array([int(ends[-1]) if len(ends) else None] * n, pa.int64()),
            "place": np.arange(n), "end": pa.array(ends if len(ends) else [None], pa.int64())})


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Length of every document in the files of a folder: (file, document, start, n_tokens, ended).

    document numbers a file's documents from 0, start is the place of its first token, n_tokens
    leaves out the separator. Two separators in a row hold an empty document. Tokens behind a file's
    last separator are one more document, for which ended is false; an empty file has no documents.
    A last token that is cut off is ignored.
    """
    kind = np.dtype(dtype)
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select(
        F.col("path").alias("file"), "length")
    last_block = F.floor((F.col("length") - 1) / (block_tokens * kind.itemsize))
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    found = blocks.repartition("file", "block").mapInArrow(
        lambda batches: _find_ends(batches, separator, kind, block_tokens), _ENDS).checkpoint()
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = found.where("place = 0").select(
        "file", "block",
        F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(earlier), F.lit(-1)).alias("end_before"))
    previous = F.lag("end").over(Window.partitionBy("file", "block").orderBy("place"))
    tails = found.where("place = 0").groupBy("file").agg(
        F.sum("n_ends").alias("document"), (F.coalesce(F.max("last_end"), F.lit(-1)) + 1).alias("start")
    ).join(files, "file").select(
        "file", "document", "start",
        (F.floor(F.col("length") / kind.itemsize) - F.col("start")).alias("n_tokens"),
        F.lit(False).alias("ended")).where("n_tokens > 0")
    ended = (
        found.where("end IS NOT NULL").withColumn("previous", previous)
        .join(before, ["file", "block"])
        .select("file", (F.col("documents_before") + F.col("place")).alias("document"),
                (F.coalesce("previous", "end_before") + 1).alias("start"), "end")
        .select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"),
                F.lit(True).alias("ended"))
    )
    return ended.unionByName(tails)
