"""Texts rearranged so that a model learns to fill in their middle, and back.

A text is never copied while it is cut and moved. It stays one buffer beside a buffer of sentinels,
and a list of pieces, each a range of a buffer, says what the text reads. Cutting splits a piece, an
arrangement permutes pieces, and the inverse permutation brings the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.word_hashes import slices
from kickstat.sources.tables import read_table

#: Sentinels of prefix, middle and suffix, each before its piece.
SENTINELS = ("<P>", "<M>", "<S>")
#: Which of prefix (0), middle (1) and suffix (2) comes first, second and third.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
#: Percent of the texts to rearrange, and percent of these to begin with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1
SLICE_BYTES = 1 << 20


class Piece(NamedTuple):
    """A range of characters of one buffer."""

    buffer: str
    start: int
    stop: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.buffer, self.start, self.start + at), Piece(self.buffer, self.start + at, self.stop)

    def read(self) -> str:
        return self.buffer[self.start : self.stop]


def whole(text: str) -> Piece:
    return Piece(text, 0, len(text))


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces read, taken piece by piece."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.read().encode())
    return found.hexdigest()


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its sentinel."""
    return [piece for part in ARRANGEMENTS[form] for piece in (whole(SENTINELS[part]), parts[part])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of an output that read as the text it was made from.

    No sentinel occurs in a rearranged text, so each one that is found ends a piece.
    """
    if form == PLAIN:
        return [whole(output)]
    order, rest, parts = ARRANGEMENTS[form], whole(output), []
    for after in (*order[1:], None):
        rest = rest.cut(len(SENTINELS[0]))[1]
        end = rest.stop if after is None else output.index(SENTINELS[after], rest.start)
        part, rest = rest.cut(end - rest.start)
        parts.append(part)
    return [parts[order.index(place)] for place in range(len(order))]


def choose(text: str, key: str) -> tuple[str, int, int]:
    """Form of a text and where its middle begins and ends, drawn from a hash of the key."""
    drawn = hashlib.sha256(key.encode()).hexdigest()
    one, other, form, first = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    begin, end = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if not text or form % 100 >= REARRANGED_PERCENT or any(mark in text for mark in SENTINELS):
        return PLAIN, 0, 0
    return "spm" if first % 100 < SUFFIX_FIRST_PERCENT else "psm", begin, end


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
        rows = []
        for text, key in zip(part.column("text").to_pylist(), part.column("key").to_pylist(), strict=True):
            form, begin, end = choose(text, key)
            prefix, rest = whole(text).cut(begin)
            pieces = [whole(text)] if form == PLAIN else arrange([prefix, *rest.cut(end - begin)], form)
            rows.append((len(text), form, None if form == PLAIN else begin,
                         None if form == PLAIN else end - begin,
                         "".join(piece.read() for piece in pieces), digest(pieces)))
        columns = [pa.array(column, kind) for column, kind in zip(
            zip(*rows, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(),
                                      pa.string()), strict=True)]
        yield pa.RecordBatch.from_arrays([part.column("document"), *columns], [
            "document", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])


def rearrange(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id",
              seed: int = SEED) -> DataFrame:
    """Rearrange the texts of a table for filling in the middle.

    Returns for each row (document, n, form, prefix_chars, middle_chars, output, output_sha256), where
    document holds all columns but the text, so none can clash. Lengths are in characters. Where to cut
    and which form to take follow from the seed and the id, so they are the same on every run; rows with
    the same id and text come out alike, and a null id is drawn for like any other. A text that is null,
    empty or holds a sentinel stays plain. An empty table gives an empty result.
    """
    others = [F.col(name) for name in docs.columns if name != text_column]
    rows = docs.select(F.struct(*others).alias("document"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.concat_ws(":", F.lit(seed), id_column).alias("key"))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(_rearranged, f"document {kind}, n long, form string, prefix_chars long, "
                                        "middle_chars long, output string, output_sha256 string")


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "output", SLICE_BYTES)):
        pieces = [restore(output, form) for output, form in zip(
            part.column("output").to_pylist(), part.column("form").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), pa.array(["".join(p.read() for p in each) for each in pieces], pa.string()),
             pa.array([digest(each) for each in pieces], pa.string())], ["row", "text", "restored_sha256"])


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The texts that outputs were made from, by output and form alone.

    Returns (row, text, restored_sha256), where row holds the columns besides the output.
    """
    others = [F.col(name) for name in rearranged.columns if name != "output"]
    rows = rearranged.select(F.struct(*others).alias("row"), "output", "form")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_restored, f"row {kind}, text string, restored_sha256 string")


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of each document, with hashes of its output and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return restore_texts(rearrange(docs)).select(
        "row.document.doc_id", "row.n", "row.form", "row.prefix_chars", "row.middle_chars",
        "row.output_sha256", "restored_sha256")
