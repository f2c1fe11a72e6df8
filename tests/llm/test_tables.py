"""Vectors, mixtures, token files and components."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstat.llm import embedding_duplicates, mixing, token_files
from kickstat.llm.components import components
from kickstat.llm.embedding_duplicates import near_duplicate_vectors


def test_components_of_a_long_path(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(90, 80), (80, 90), (None, 3)], "a long, b long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 80: 80, 90: 80}


def test_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(150, 16))
    near = base[:60] + random.normal(size=(60, 16)) * 0.1
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), None, [], [0.0] * 16,
               [float("nan")] * 16, [None] * 16]
    rows = [(i, v, None if i == 1 else i % 2 if i < 150 else (i - 150) % 2)
            for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows
              if i < 211 and label is not None]
    links = {(i, j) for i, v, a in usable for j, w, b in usable if i != j and a == b and v @ w >= 0.93}
    counted = sum(r.n_links for r in found.values())
    assert 0.9 * len(links) <= counted <= len(links)
    assert found[210].component_id == 0 and not found[210].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in range(211, 216))


def test_links_close_to_the_least_cosine_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "MOST_KNOWN", 50)
    random = np.random.default_rng(3)
    vectors = {}
    for length in (1, 2, 3, 8, 64, 100):
        base = random.normal(size=(300, length))
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        aside = random.normal(size=base.shape)
        aside -= (aside * base).sum(axis=1, keepdims=True) * base
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        cosine = random.uniform(0.92, 0.96, size=(300, 1))
        vectors[length] = np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * aside])
    found = near_duplicate_vectors(spark.createDataFrame(
        [(length * 1000 + i, v, 1) for length in vectors for i, v in enumerate(vectors[length].tolist())],
        "vec_id long, embedding array<double>, label int")).toPandas().sort_values("vec_id")
    for length, rows in vectors.items():
        units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        counts = found.n_links[found.vec_id // 1000 == length].to_numpy()
        assert (counts <= (units @ units.T >= 0.93 - 1e-12).sum(axis=1) - 1).all()
        assert counts.sum() >= 0.9 * ((units @ units.T >= 0.93 + 1e-12).sum() - len(units)) > 0


def test_vectors_of_each_length_are_searched(spark):
    random = np.random.default_rng(2)
    vectors = []
    for length, n in ((16, 100), (70, 60), (24, 1), (90, 0)):
        base = random.normal(size=(n, length))
        vectors += [*base.tolist(), *(base + random.normal(size=base.shape) * 0.05).tolist()]
    vectors.append([1.0] * 90)
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(
        [(i, v, 1) for i, v in enumerate(vectors)],
        "vec_id long, embedding array<double>, label int")).collect()}
    linked = {length: [found[i].n_links for i, v in enumerate(vectors) if len(v) == length]
              for length in (16, 70, 24, 90)}
    assert np.mean(linked[16]) > 0.9 and np.mean(linked[70]) > 0.9
    assert linked[24] == [1, 1] and linked[90] == [0]
    assert found[321].component_id == 320 and not found[321].kept


def test_shortage_goes_to_siblings_before_ancestors():
    tokens = {("a", "x", "1"): 10, ("a", "x", "2"): 1000, ("b", "x", "1"): 1000}
    budgets = mixing.leaf_budgets(tokens, {}, 400, 1)
    assert budgets == {("a", "x", "1"): 10, ("a", "x", "2"): 190, ("b", "x", "1"): 200}


def test_mixture_takes_epochs_and_prefixes(spark):
    rows = [(i, "w " * 10, "big" if i < 900 else "small") for i in range(1000)]
    rows += [(5000, None, "big"), (5001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(docs, F.lit("all"), F.lit(None), F.col("source"), {}, 0.05, 3)
    totals = {r.source: r.n for r in taken.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert 240 <= totals["big"] <= 250 and 240 <= totals["small"] <= 250
    taken = mixing.mix(docs, F.lit("all"), F.lit(None), F.col("source"), {}, 0.6, 3).groupBy(
        "source", "document.doc_id").agg(F.countDistinct("epoch").alias("n")).groupBy("source").agg(
        F.max("n").alias("most")).collect()
    assert {r.source: r.most for r in taken}["small"] == 3
    assert mixing.mix(docs.where("false"), F.lit("all"), F.lit(None), F.col("source"), {}).isEmpty()


def test_mixture_meets_every_budget_within_a_document(spark):
    """Sources of many sizes, with weights that are no exact binary numbers."""
    sizes = {f"s{n}": n for n in range(1, 61)}
    weights = {f"all/none/{name}": 0.1 * (1 + n % 7) for name, n in sizes.items()}
    docs = spark.createDataFrame([(100 * n + i, "w", name) for name, n in sizes.items() for i in range(n)],
                                 "doc_id long, text string, source string")
    for share in (1.0, 0.7):
        taken = mixing.mix(docs, F.lit("all"), F.lit(None), F.col("source"), weights, share, 2)
        totals = {r.source: r.n for r in taken.groupBy("source").agg(F.count("*").alias("n")).collect()}
        budgets = mixing.leaf_budgets({("all", "none", name): n for name, n in sizes.items()}, weights,
                                      share * sum(sizes.values()), 2)
        for (_, _, name), budget in budgets.items():
            assert abs(totals.get(name, 0) - budget) <= 1, (name, budget)


@pytest.mark.parametrize("tokens", [1, 3, 6, 12, 49])
def test_mixture_of_one_source_is_whole(spark, tokens):
    docs = spark.createDataFrame([(i, "w") for i in range(tokens)], "doc_id long, text string")
    weights = {"all": 0.3, "all/en": 0.7, "all/en/x": 0.1}
    assert mixing.mix(docs, F.lit("all"), F.lit("en"), F.lit("x"), weights).count() == tokens


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_over_block_borders(spark, workdir, block):
    end = 9
    files = {"a.bin": [1, 2, end, end, 3, 4, 5, 6, 7, end, 8], "b.bin": [1, 1], "c.bin": []}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(os.path.join(workdir, name))
    found = token_files.count_tokens(spark, f"file://{workdir}", end, block_tokens=block).orderBy(
        "file", "document").collect()
    assert [(r.file[-5:], r.document, r.start, r.n_tokens, r.ended) for r in found] == [
        ("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 5, True),
        ("a.bin", 3, 10, 1, False), ("b.bin", 0, 0, 2, False)]
