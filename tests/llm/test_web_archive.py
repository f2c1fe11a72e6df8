"""Archived pages read back, by the index and by a plain Zstandard reader."""

from __future__ import annotations

import base64
import glob
import hashlib
import os

import pytest
import zstandard

from kickstat.llm import web_archive
from kickstat.llm.web_archive import open_folder, page_archive, read_archive, write_archive

#: Pages made up for the test: equal, empty, missing and long ones, and an address that can't stand in a header.
PAGES = [
    (1, "https://a.example/1", "<p>one</p>"), (2, "https://a.example/2\r\nX: y z", "<p>one</p>"), (3, None, None),
    (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n"), (6, "u", "long page " * 400_000), (7, "u", "<p>one</p>"),
    (8, "u", "seen twice"), (8, "u", "seen twice"), (None, "u", "no id"), (None, "u", "no id"),
    *[(i, "u", f"page {i} " * 50) for i in range(20, 220)],
]
COLUMNS = "page_id long, url string, html string, digest string, id int"


def expected(least_bytes: int) -> list[tuple]:
    found = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = [i for i, _, other in PAGES if (other or "") == (html or "") and i is not None]
        last = max(same, default=None)
        revisit = page_id is not None and page_id != last and len(payload) >= least_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        found.append((str(page_id), "revisit" if revisit else "response", str(last) if revisit else None,
                      digest, len(payload), None if revisit else payload))
    return sorted(found, key=str)


@pytest.mark.parametrize("least_bytes", [0, 1, 11])
def test_round_trip(spark, workdir, least_bytes):
    pages = spark.createDataFrame([(*row, "clash", 1) for row in PAGES], COLUMNS).repartition(3)
    folder = f"{workdir}/with space"
    index = write_archive(pages, folder, least_bytes=least_bytes, frame_bytes=5000)
    records = read_archive(index, folder).collect()
    assert sorted([(r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes,
                    None if r.payload is None else bytes(r.payload)) for r in records],
                  key=str) == expected(least_bytes)
    assert {r.url for r in records if r.record_id == "2"} == {"https://a.example/2%0D%0AX:%20y%20z"}
    wanted = index.selectExpr("bundle", "frame", "filter(records, r -> r.record_id = '100') AS records")
    assert [bytes(r.payload) for r in read_archive(wanted, folder).collect()] == [b"page 100 " * 50]


def test_bundles_are_plain_zstandard(spark, workdir):
    pages = spark.createDataFrame([(*row, "clash", 1) for row in PAGES], COLUMNS).repartition(2)
    write_archive(pages, workdir, frame_bytes=5000)
    n_records = n_frames = 0
    for path in glob.glob(f"{workdir}/*.warc.zst"):
        with open(path, "rb") as file:
            text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
            ends = web_archive.frame_ends(file, os.path.getsize(path))
        n_records += text.count(b"WARC-Record-ID: ")
        n_frames += len(ends) - 1
        assert text.startswith(b"WARC/1.1\r\n")
    assert n_records == len(PAGES) and n_frames > 3


def test_query_and_empty_table(spark, workdir):
    pages = spark.createDataFrame(PAGES[:9], "page_id long, url string, html string")
    pages.write.parquet(f"{workdir}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes)
             for r in page_archive(spark, workdir).collect()}
    assert found[1] == ("revisit", 7, 10) and found[7] == ("response", None, 10)
    assert found[3] == ("revisit", 4, 0) and found[4] == ("response", None, 0)
    index = write_archive(pages.where("false"), f"{workdir}/empty")
    assert read_archive(index, f"{workdir}/empty").isEmpty()


@pytest.mark.parametrize("folder", ["/data/a b", "file:/data/a b", "file:///data/a b"])
def test_addresses_of_local_folders(folder):
    assert open_folder(folder)[1] == "/data/a b"


def test_changed_payload_is_noticed():
    record = web_archive.format_record("1", None, b"payload", None, "2024-01-01T00:00:00Z")
    assert web_archive.parse_record(record)[-1] == b"payload"
    with pytest.raises(ValueError):
        web_archive.parse_record(record.replace(b"payload\r\n", b"pay1oad\r\n"))
