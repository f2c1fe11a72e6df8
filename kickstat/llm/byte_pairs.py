"""Byte-level BPE encoding of texts as a tree reduction, and decoding.

A long stretch of text is cut in halves that are encoded on their own. Where two encoded neighbours
meet, the tokens next to the seam are encoded again in a window that grows until the tokens outside
it can't change: an encoding is right exactly if every pair of adjacent tokens is the encoding of
its own bytes, so it is enough to test the pairs at the window's edges.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.word_hashes import slices
from kickstat.sources.tables import read_table

#: Each match is encoded separately.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LEAF_BYTES = 24
NO_IDS = np.zeros(0, np.int32)
CACHED_PIECES = 1 << 18
SLICE_BYTES = 1 << 20


class BytePairs:
    """Encoder and decoder for ranks given as lines of base64 token and number."""

    def __init__(self, rank_lines: bytes):
        lines = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._by_rank = pa.array([self.tokens.get(rank, b"") for rank in range(max(self.tokens) + 1)],
                                 pa.large_binary())
        self._none = len(self.ranks) + max(self.tokens)
        self._stable = lru_cache(1 << 17)(self._is_stable)
        self._pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as 32-bit integers."""
        pieces, known = PIECES.findall(text), self._pieces
        if len(known) > CACHED_PIECES:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, joined."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids; null counts as no tokens."""
        joined = self._by_rank.take(ids.flatten())
        if not len(joined):
            return pa.array([b""] * len(ids), pa.binary())
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        _, token_ends, data = joined.buffers()  # the tokens' bytes lie one behind the other
        text_ends = np.frombuffer(token_ends, np.int64)[ends]
        return pa.Array.from_buffers(pa.large_binary(), len(ids),
                                     [None, pa.py_buffer(text_ends), data]).cast(pa.binary())

    def encode_piece(self, data: bytes) -> list[int]:
        """Encode halves and join them; a known token needs no work."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self._join(self.encode_piece(data[:middle]), self.encode_piece(data[middle:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """Append right to left; done when the pair at the seam is stable."""
        done, width = 0, 1
        while done < len(right):
            if self._stable(left[-1], right[done]):
                return left + right[done:]
            start = max(0, len(left) - width)
            window = self._merge(self.decode(left[start:] + right[done : done + width]))
            if start and not self._stable(left[start - 1], window[0]):
                width *= 2
                continue
            left[start:] = window  # the seam moves behind the window
            done, width = done + width, 1
        return left

    def _is_stable(self, a: int, b: int) -> bool:
        return self._merge(self.tokens[a] + self.tokens[b]) == [a, b]

    def _merge(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left; for short data."""
        rank_of, none = self.ranks.get, self._none
        ends = list(range(len(data) + 1))
        pairs = [rank_of(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            del ends[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank_of(data[ends[i] : ends[i + 2]], none)
            if i:
                pairs[i - 1] = rank_of(data[ends[i - 1] : ends[i + 1]], none)
        return [self.ranks[data[a:b]] for a, b in pairwise(ends)]


@lru_cache(2)
def _coder_of(rank_lines: bytes) -> BytePairs:
    return BytePairs(rank_lines)


def read_ranks(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Read a rank file, about a megabyte, and send it to all executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode_all(coder: BytePairs, texts: pa.Array) -> pa.Array:
    coded = [coder.encode(text or "") for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([NO_IDS, *coded]))


def _map_column(rows: DataFrame, column: str, kind: str, change: Callable[[pa.Array], pa.Array]
                ) -> DataFrame:
    """Replace one column batch by batch; the others pass through unchanged."""
    place = rows.columns.index(column)
    schema = ", ".join(f"`{name}` {kind if name == column else of}" for name, of in rows.dtypes)

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield part.set_column(place, column, change(part.column(place)))

    return rows.mapInArrow(changed, schema)


def encode(docs: DataFrame, ranks: Broadcast[bytes], text_column: str = "text") -> DataFrame:
    """Replace the texts by their token ids, an array of int; a null text counts as empty.

    Special tokens are not used: their names are ordinary text. Rows keep all other columns.
    """
    return _map_column(docs, text_column, "array<int>",
                       lambda texts: _encode_all(_coder_of(ranks.value), texts))


def decode(rows: DataFrame, ranks: Broadcast[bytes], ids_column: str) -> DataFrame:
    """Replace arrays of token ids by the bytes that they stand for; null counts as no tokens."""
    def texts(ids: pa.Array) -> pa.Array:
        return _coder_of(ranks.value).decode_all(ids)
    return _map_column(rows, ids_column, "binary", texts)


def encode_and_decode(docs: DataFrame, ranks: Broadcast[bytes], text_column: str = "text") -> DataFrame:
    """Token ids of each text and the bytes decoded from them: (document, token_ids, decoded).

    document holds all columns but the text, so none can clash. A null text counts as empty; an empty
    table gives an empty result.
    """
    others = [F.col(name) for name in docs.columns if name != text_column]
    rows = docs.select(F.struct(*others).alias("document"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["document"].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder_of(ranks.value)
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            ids = _encode_all(coder, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("document"), ids, coder.decode_all(ids)],
                                             ["document", "token_ids", "decoded"])

    return rows.mapInArrow(coded, f"document {kind}, token_ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: Broadcast[bytes]) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, for each document."""
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "document.doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token digests of each document; the rank file is in TOKENIZER_DIR unless a path is given."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(read_table(spark, data_dir, "documents"), read_ranks(spark, path))
