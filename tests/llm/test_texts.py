"""Text operators against brute force over small and odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from kickstat.llm import (
    byte_pairs,
    jaccard_join,
    license_scan,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL_LETTERS = {k: k + 32 for k in range(65, 91)}
COLUMNS = "doc_id long, text string, lang string, source string, id long, shard int, score string"


def passage(start: int, n: int) -> str:
    return " ".join(f"w{start + i}" for i in range(n))


#: Texts made up for the tests: blanks, repeats, near copies, shared passages, ties and long runs.
TEXTS = {
    0: passage(0, 120), 1: passage(0, 120), 2: passage(0, 115) + " other end of this text",
    3: passage(500, 60) + " x " + passage(60, 60), 4: passage(500, 60) + " y", 5: None, 6: "",
    7: " \n\t ", 8: "One two", 9: "one  TWO", 10: "a b c d e", 11: "same " * 300,
    12: "line one here\nline one here\n\nend ### 100%", 13: "x" * 5000 + " é 日本 ",
    14: "Released under the MIT License. Apache License, Version 2.0 (CC BY-NC) under the mit license",
    15: passage(500, 49), 16: "the of and to " * 3 + passage(900, 20),
    17: passage(2000, 70) + " between " + passage(2000, 60) + " after",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, "s", 7, 1, "clash") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def words(text: str | None, fold: bool = True) -> list[str]:
    return WORD.findall((text or "").translate(SMALL_LETTERS if fold else {}))


def test_near_duplicates_equal_all_pairs(docs):
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := words(t)) else set()
            for i, t in TEXTS.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = jaccard_join.near_duplicates(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), label[i]) for i in sets}
    assert label[2] == 0 and label[9] == 8


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 900])
def test_every_link_counts_within_a_family(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = [passage(i, 60) for i in range(0, 40, 2)] * 2 + [passage(i, 60) for i in range(1, 40, 2)]
    sets = [{tuple(w[j : j + 5]) for j in range(56)} for w in map(str.split, texts)]
    expected = {i: sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1
                for i, a in enumerate(sets)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = jaccard_join.near_duplicates(rows).collect()
    assert {r.id: r.n_links for r in found} == expected
    assert {r.component_id for r in found} == {0}


def test_repeated_passages_equal_all_windows(docs):
    holders = defaultdict(set)
    for i, text in TEXTS.items():
        w = words(text)
        for j in range(len(w) - 49):
            holders[tuple(w[j : j + 50])].add((i, j))
    expected = defaultdict(set)
    for i, text in TEXTS.items():
        w = words(text)
        for j in range(len(w) - 49):
            places = holders[tuple(w[j : j + 50])]
            first, start = min(places)
            if len(places) > 1:
                expected[i, first < i or start + 50 <= j].update(range(j, j + 50))
    passages = repeated_passages.repeated_passages(docs).cache()
    found = defaultdict(set)
    for r in passages.collect():
        found[r.id, r.removed].update(range(r.start_word, r.end_word))
    assert found == expected
    cut = {r.doc_id: r.text for r in repeated_passages.cut_passages(docs, passages).collect()}
    for i, text in TEXTS.items():
        left = [w for j, w in enumerate(words(text, False)) if j not in expected[i, True]]
        assert words(cut[i], False) == left
    assert cut[5] is None and cut[0] == TEXTS[0]
    assert cut[11] == "same " * 50 and cut[17] == passage(2000, 70) + " between after"


def test_rule_counts_equal_plain_python(docs):
    for r in quality_rules.apply_rules(docs).collect():
        text = TEXTS[r.doc_id] or ""
        w = words(text, False)
        grams = [tuple(w[j : j + 5]) for j in range(len(w) - 4)]
        count = Counter(grams)
        repeated = {k for j, g in enumerate(grams) if count[g] > 1 for k in range(j, j + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.kept and r.base_failed)


def test_licenses_by_place(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert len(found) == len(TEXTS)
    quoted = found[14]
    assert (quoted.n_words, quoted.n_base, quoted.first_word, quoted.last_word) == (17, 4, 1, 13)
    assert quoted.base_labels == quoted.labels == "apache-2,cc-by-nc,mit" and quoted.score == 1
    assert (found[5].n_words, found[5].n_base, found[5].labels, found[5].score) == (0, 0, "", 0)


@pytest.mark.parametrize("seed", [1, 2])
def test_license_phrases_equal_a_search_word_by_word(spark, seed):
    draw = random.Random(seed)
    words = "under the MIT license Apache version 2 CC by-NC cc BY NC été".split()
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randrange(400))) for _ in range(60)]
    texts += [" ".join(["under the MIT license"] * 3000), "license, version 2 CC"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for r in found.collect():
        known = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        places = [(i, label) for i in range(len(known)) for label, phrase in phrases.items()
                  if known[i : i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(known), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))


def test_related_licenses_are_told_apart(spark):
    # Notices made up for the test, some with words left out or added.
    notices = {
        "cc-by": "this work is licensed under a Creative Commons Attribution 4.0 International License",
        "cc-by-sa": "Work licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "cc-by-nc-nd": "All this is licensed under CC BY-NC-ND 4.0",
        "cc-by-nd": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "gpl": "This work is licensed under the GNU General Public License, version 3",
        "lgpl": "This library is licensed under the GNU Lesser General Public License",
        "agpl": "You can redistribute it and modify it under the terms of the GNU Affero General Public License "
                "as published by the Free Software Foundation",
    }
    rows = [(i, f"Some words before. {text}. Some after.") for i, text in enumerate(notices.values())]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = {r.doc_id: r.labels for r in found.collect()}
    expected = dict(enumerate(notices))
    expected[3] = "cc-by-nc,cc-by-nc-nd"  # its words hold the phrase "CC BY-NC" too
    assert labels == expected


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_by_bytes(docs, shards=3).select("document.doc_id", "size", "shard", "slot")
    rows = rows.collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == len((TEXTS[r.doc_id] or "").encode()) + 8
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)


def test_coding_equals_the_library_and_round_trips(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES.pattern, mergeable_ranks=ranks,
                                special_tokens={})
    for r in byte_pairs.token_digests(docs, byte_pairs.read_ranks(spark, path)).collect():
        text = TEXTS[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_corpus_holds_tokens_and_the_text_decoded_from_them(spark, docs):
    found = {r.doc_id: r for r in corpus_pipeline.tokenise(spark, docs, "").collect()}
    assert {i: r.text for i, r in found.items()} == {i: text or "" for i, text in TEXTS.items()}
    assert all(r.n_tokens == len(r.token_ids) and r.source == "s" for r in found.values())


def test_classifier_on_held_out_documents(spark, root):
    found = quality_classifier.document_quality(spark, os.path.join(root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(root, "sf0.01", "labels.parquet"))
    right = found.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_classifier_scores_odd_texts(docs):
    model = quality_classifier.fit([])
    assert {r.score for r in quality_classifier.score(docs, model).collect()} == {0.5}


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (jaccard_join.near_duplicates(none), repeated_passages.repeated_passages(none),
                   license_scan.scan_licenses(none), quality_rules.apply_rules(none),
                   sharding.shard_by_bytes(none)):
        assert result.isEmpty()


def test_whole_pipeline(spark, root):
    """All stages in a row keep documents whole, and a document of each group of copies."""
    folder = os.path.join(root, "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert len(docs) / 2 < len(found) == len({r.doc_id for r in found}) < len(docs)
    assert all(set(words(r.text)) <= set(words(docs[r.doc_id])) for r in found)
    assert len({r.text for r in found if r.text}) == sum(bool(r.text) for r in found)
    assert all(r.n_tokens == len(r.token_ids) for r in found)
