"""The filter audit against a count that walks every document through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from kickstat.llm.filter_audit import document_filter_audit, fold_orders

#: Texts made up for the test: clean ones, and ones that fail each filter and several.
CLEAN = " ".join(f"word{i}" for i in range(220))
TEXTS = [
    (1, CLEAN, "en"), (2, CLEAN, "en"), (3, CLEAN, None), (4, None, "en"), (5, "", ""), (6, "few words", "de"),
    (7, "same words " * 150, "de"), (8, CLEAN.upper(), "en"), (9, CLEAN + " 100%", "en"),
    (10, "SAME # " * 90, "de"), (11, "few words", "de"), (11, "few words", "de"), (12, "few words", "en"),
    (None, "few words", "de"), (None, "no other has this", "fr"), (None, "no other has this", "fr"),
    (13, "\x0b\x0c é 日本 " * 40, "fr"), (14, "long " * 60_000, "fr"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 1, None), (6, 0, 1), (7, 0, 1), (8, 1, 0), (8, 1, 0), (9, 1, 0), (11, None, 1),
          (99, 1, 1), (None, 1, 1)]


def failures(doc_id: int | None, text: str | None) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = [i for i, other, _ in TEXTS if (other or "") == text and i is not None
               and (doc_id is None or i < doc_id)]
    failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
              "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(earlier)}
    return {name for name, fails in failed.items() if fails}


def test_equals_walking_every_document(spark, workdir):
    spark.createDataFrame([(*row, "clash") for row in TEXTS], "doc_id long, text string, lang string, part string"
                          ).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(
        f"{workdir}/labels.parquet")
    good = {i for i, quality, _ in LABELS if quality == 1 and i is not None}
    toxic = {i for i, _, mark in LABELS if mark == 1 and i is not None}
    expected, shapley = Counter(), Counter()
    for doc_id, text, lang in TEXTS:
        fails = failures(doc_id, text)
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                key = (lang or "", "".join(order), step)
                here = name in fails and not gone
                expected[key, "redundant"] += name in fails and gone
                expected[key, "removed"] += here
                expected[key, "good_lost"] += here and doc_id in good
                expected[key, "toxic_lost"] += here and doc_id in toxic
                expected[key, "unique_fails"] += fails == {name}
                shapley[lang or "", name] += here
                gone |= here
                expected[key, "kept"] += not gone
    rows = document_filter_audit(spark, workdir).collect()
    assert len(rows) == 4 * 600 and len({(r.part, r.filter_order, r.step) for r in rows}) == len(rows)
    for r in rows:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == expected[(r.part, r.filter_order, r.step), name], (r, name)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_empty_table_and_filter_names(spark):
    counted = spark.createDataFrame([], "part string, fails string, documents long, good long, toxic long")
    assert fold_orders(counted, "AB").isEmpty()
    with pytest.raises(ValueError):
        fold_orders(counted, ["AB", "C"])
