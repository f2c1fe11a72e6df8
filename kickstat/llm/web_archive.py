"""WARC archives of web pages in seekable Zstandard bundles.

A bundle is one file of WARC records. Groups of records are compressed as independent frames, and a
seek table in the bundle's last frame gives the size of each, in the public seekable format. Any
Zstandard tool can unpack a whole bundle. An index beside the bundles maps each record to its frame
and to its place in it, so one record can be read without unpacking the rest.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.word_hashes import slices
from kickstat.session import fresh_subdir, materialize
from kickstat.sources.tables import read_table

#: A frame ends with the record that takes it over this size.
FRAME_BYTES = 1 << 20
#: Frames that one task reads.
TASK_FRAMES = 64
#: Seekable Zstandard: a skippable frame with the frames' sizes, their number, flags and a last mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
_INDEX = "bundle string, frame int, records array<struct<record_id string, start long, size long>>"
_RECORDS = ("record_id string, record_type string, refers_to string, url string, payload_digest string, "
            "payload_bytes long, payload binary")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a plain path or an address as Spark writes it."""
    kind, found, rest = folder.partition(":")
    if not found or "/" in kind:
        return fs.LocalFileSystem(), os.path.abspath(folder)
    if kind == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(("s3" if kind in ("s3a", "s3n") else kind) + ":" + rest.replace(" ", "%20"))


def sha1_name(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None,
                  written_at: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if it refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(record_id), "WARC-Date": written_at,
        # White space and control characters would end the field.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{sha1_name(payload)}",
        "WARC-Refers-To": refers_to and RECORD_ID.format(refers_to),
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """The columns of a record; the payload of a response must match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    record_id, refers_to = (name and name.removeprefix(RECORD_ID[:-3]).removesuffix(">") for name in (
        fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if refers_to is None and sha1_name(payload) != digest:
        raise ValueError(f"the payload of record {record_id} does not match its digest")
    return (record_id, fields["WARC-Type"], refers_to, fields.get("WARC-Target-URI"), digest,
            int(_fields(http)["Content-Length"]), payload if refers_to is None else None)


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The last frame of a bundle: compressed and plain size of every frame."""
    table = b"".join(ENTRY.pack(*size) for size in sizes) + FOOTER.pack(len(sizes), 0, SEEKABLE)
    return ENTRY.pack(SKIPPABLE, len(table)) + table


def frame_ends(bundle: BinaryIO, size: int) -> list[int]:
    """Where each frame of a bundle of `size` bytes ends, after a 0, by its seek table."""
    bundle.seek(size - FOOTER.size)
    frames, _, mark = FOOTER.unpack(bundle.read(FOOTER.size))
    if mark != SEEKABLE:
        raise ValueError("the file has no seek table")
    bundle.seek(size - FOOTER.size - frames * ENTRY.size)
    ends = [0]
    for packed, _ in ENTRY.iter_unpack(bundle.read(frames * ENTRY.size)):
        ends.append(ends[-1] + packed)
    return ends


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", least_bytes: int = 0,
                  written_at: str | None = None, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write each page as a WARC record to a new folder; returns the index, stored beside the bundles.

    Of pages with equal payloads of at least `least_bytes`, the one with the largest id becomes a
    response and the others revisits that refer to it; smaller ones are all responses. A null payload
    counts as empty. Repeated rows are written each time with the same type, pages without an id are
    responses called "None". An empty table gives an empty index. Each task writes one bundle, its
    rows in order of id, so a task that runs again writes the same file.

    Payloads are compared by digests, and only ids and digests are shuffled for it.
    """
    written_at = written_at or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"),
                        payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    known = materialize(rows.select("id", "digest", F.octet_length("payload").alias("size")).where(
        F.col("size") >= least_bytes))
    repeated = known.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(repeated, "digest").where("id < refers_to").select(
        "id", "digest", "refers_to").distinct()
    records = rows.join(revisits, ["id", "digest"], "left").select(
        "id", "url", "payload", "refers_to").sortWithinPartitions("id", "payload", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path)
        task = TaskContext.get()
        name = f"{task.partitionId():06d}.warc.zst"
        unfinished = f"{path}/_{task.taskAttemptId()}-{name}"
        packer, sizes, frame, places = zstandard.ZstdCompressor(), [], bytearray(), []

        def close_frame() -> pa.RecordBatch:
            packed = packer.compress(bytes(frame))
            file.write(packed)
            sizes.append((len(packed), len(frame)))
            row = {"bundle": name, "frame": len(sizes) - 1, "records": list(places)}
            frame.clear()
            places.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        with store.open_output_stream(unfinished, compression=None) as file:
            for part in (part for batch in batches for part in slices(batch, "payload", frame_bytes)):
                for row in part.to_pylist():
                    record = format_record(row["id"], row["url"], row["payload"].encode(), row["refers_to"],
                                           written_at)
                    places.append({"record_id": str(row["id"]), "start": len(frame), "size": len(record)})
                    frame += record
                    if len(frame) >= frame_bytes:
                        yield close_frame()
            if frame:
                yield close_frame()
            file.write(seek_table(sizes))
        if sizes:
            store.move(unfinished, f"{path}/{name}")
        else:
            store.delete_file(unfinished)

    schema = pa.schema([("bundle", pa.string()), ("frame", pa.int32()), ("records", pa.list_(pa.struct(
        [("record_id", pa.string()), ("start", pa.int64()), ("size", pa.int64())])))])
    records.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that an index lists, or a part of it, read from their bundles.

    Returns (record_id, record_type, refers_to, url, payload_digest, payload_bytes, payload); the
    payload of a revisit is null, its digest and size are those of the page. Only frames with wanted
    records are read, each by one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        opened, file, ends = None, None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["bundle"] != opened:
                if file:
                    file.close()
                opened, file = row["bundle"], store.open_input_file(f"{path}/{row['bundle']}")
                ends = frame_ends(file, file.size())
            begin, end = ends[row["frame"] : row["frame"] + 2]
            file.seek(begin)
            frame = zstandard.ZstdDecompressor().decompress(file.read(end - begin))
            found = [parse_record(frame[place["start"] : place["start"] + place["size"]])
                     for place in row["records"]]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*found, strict=True), kinds, strict=True)], names)
        if file:
            file.close()

    names = [field.split()[0] for field in _RECORDS.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    tasks = index.count() // TASK_FRAMES + 1
    return index.where(F.size("records") > 0).repartition(tasks, "bundle", "frame").sortWithinPartitions(
        "bundle", "frame").mapInArrow(read, _RECORDS)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as its WARC record says, after all pages were archived and read back."""
    folder = fresh_subdir(spark, "archive")
    index = write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(index, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
