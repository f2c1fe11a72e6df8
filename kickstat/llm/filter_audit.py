"""How text filters interact: what each one removes, in every order that they can run in.

Each document is reduced to the letters of the filters that it fails. Documents with the same letters
behave alike, so they are counted first; each count then folds across all orders of the filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.sources.tables import read_table

#: Limits of the document filters A to D; filter E removes copies of earlier documents.
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
COPY_FILTER = "E"
#: The orders of more filters would no longer be a small table.
MOST_FILTERS = 7

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def count_by_failures(texts: DataFrame, labels: DataFrame, filters: dict[str, Column],
                      copy_filter: str) -> DataFrame:
    """Documents by part and failed filters: (part, fails, documents, good, toxic).

    texts: (doc_id, text, part) and any columns that the filters read. filters: by a letter, the
    condition under which a document fails. A document fails copy_filter if its text equals that of
    a smaller doc_id; a null text counts as empty, a null doc_id as larger than all others, and rows
    that share id and text fail only through a third. labels: (doc_id, quality, toxic); a document
    is good or toxic if any of its labels is 1.

    Copies are counted before they are compared, so a text that many documents share takes one row
    for each part and label.
    """
    text = F.coalesce("text", F.lit(""))
    fails = F.concat_ws("", *[F.when(failed, F.lit(name)) for name, failed in filters.items()])
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                          F.max(F.col("toxic") == 1).alias("toxic"))
    alike = ["digest", "part", "fails", "good", "toxic"]
    copies = (
        texts.select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
        .join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
        .groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
        .groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id").alias("place"), "n")).alias("first"))
    )
    first_of_text = F.min("first.place").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.place") == first_of_text, F.col("first.n")).otherwise(0)
    split = copies.withColumn("passing", passing).select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", F.col("passing").alias("n")),
        F.struct(F.concat("fails", F.lit(copy_filter)).alias("fails"),
                 (F.col("n") - F.col("passing")).alias("n")))))
    return split.groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def _walk(order: Column) -> Column:
    """What happens to one count of documents at each step of an order of filters."""
    def tally(condition: Column, weight: str = "documents") -> Column:
        return F.when(condition, F.col(weight)).otherwise(F.lit(0).cast("long"))

    def step(state: Column, number: Column) -> Column:
        letter = F.substring(order, number, F.lit(1))
        gone, fails = state["gone"], F.contains("fails", letter)
        counts = (tally(~gone & ~fails), tally(~gone & fails), tally(gone & fails),
                  tally(F.col("fails") == letter), tally(~gone & fails, "good"),
                  tally(~gone & fails, "toxic"))
        done = F.struct(order.alias("filter_order"), number.alias("step"), letter.alias("filter"),
                        *[count.alias(name) for name, count in zip(COUNTS, counts, strict=True)])
        return F.struct((gone | fails).alias("gone"), F.array_append(state["steps"], done).alias("steps"))

    steps = "array<struct<filter_order string, step int, filter string, {}>>".format(
        ", ".join(f"{name} long" for name in COUNTS))
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(steps).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.length(order)), start, step, lambda state: state["steps"])


def fold_orders(counted: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Counts after each step of each order of the filters, by part.

    counted: (part, fails, documents, good, toxic). Returns (part, filter_order, step, filter), the
    documents that are kept after the step, removed by it, redundant (failing its filter but gone
    before), failing no other filter, removed although good, removed as toxic, and in shapley the
    documents that the filter removes, summed over all orders. Every step has a row, also if all its
    counts are 0; an empty table gives an empty result.
    """
    if len(filters) > MOST_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(f"name at most {MOST_FILTERS} filters by one letter each")
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = counted.select("part", F.inline(F.flatten(F.transform(orders, _walk))))
    summed = steps.groupBy("part", "filter_order", "step", "filter").agg(
        *[F.sum(name).alias(name) for name in COUNTS])
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))


def document_filters() -> dict[str, Column]:
    """The conditions under which a document fails: few words, repetition, capitals, symbols."""
    return {"A": F.col("n_words") < LEAST_WORDS,
            "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
            "C": 100 * F.col("n_capitals") > MOST_CAPITALS_PERCENT * F.col("n_chars"),
            "D": F.col("has_symbols")}


def measure(docs: DataFrame) -> DataFrame:
    """What the document filters read; words are runs of characters between white space."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return docs.select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"), F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct"), F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), text.rlike(SYMBOLS).alias("has_symbols"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five document filters interact in each language, in all their orders."""
    filters = document_filters()
    counted = count_by_failures(measure(read_table(spark, data_dir, "documents")),
                                read_table(spark, data_dir, "labels"), filters, COPY_FILTER)
    return fold_orders(counted, [*filters, COPY_FILTER])
