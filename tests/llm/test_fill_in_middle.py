"""Rearranged texts against slicing by hand, and back to the exact text."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kickstat.llm.fill_in_middle import (arrange, document_middles, rearrange, restore, restore_texts, whole)

#: Texts made up for the test, with characters of several bytes, parts of sentinels and a long one.
TEXTS = [None, "", "a", "<P> in the text", "no <M", "<", "é 日本 🙂 " * 30, "line\r\nline\x00\n" * 9, "long " * 90_000,
         *[f"text number {i} with a few words" for i in range(150)]]


def expected(doc_id: int, text: str) -> tuple:
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i * 8 : i * 8 + 8], 16) for i in range(4))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or h3 % 100 >= 90 or any(s in text for s in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_round_trip(spark, workdir):
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, key string")
    made = {r.document.doc_id: r for r in rearrange(docs).collect()}
    back = {r.row.document.doc_id: r for r in restore_texts(rearrange(docs)).collect()}
    docs.write.parquet(f"{workdir}/documents.parquet")
    digests = {r.doc_id: r for r in document_middles(spark, workdir).collect()}
    forms = set()
    for i, text, form, _ in rows:
        text, r, d = text or "", made[i], digests[i]
        want = expected(i, text)
        forms.add(want[1])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert r.document.form == form and back[i].text == text
        assert (d.n, d.form, d.prefix_chars, d.middle_chars) == want[:4]
        assert d.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert d.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert forms == {"plain", "psm", "spm"}


def test_rows_without_id_or_text(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text"), (1, None)], "doc_id long, text string")
    first, second, third = sorted(rearrange(docs).collect(), key=lambda r: -r.n)
    assert first == second and third.form == "plain" and third.output == ""
    assert restore_texts(rearrange(docs.where("false"))).isEmpty()


@pytest.mark.parametrize("form", ["psm", "spm"])
@given(parts=st.lists(st.text(alphabet="<PSM>é ", max_size=6), min_size=3, max_size=3))
def test_any_cut_is_undone(form, parts):
    text = "".join(parts)
    if any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return
    output = "".join(piece.read() for piece in arrange([whole(part) for part in parts], form))
    assert [piece.read() for piece in restore(output, form)] == parts
