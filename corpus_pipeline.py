"""Training corpus from raw documents: filter, deduplicate, mix and tokenise, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm import (byte_pairs, jaccard_join, mixing, quality_classifier, repeated_passages)
from kickstat.session import fresh_subdir
from kickstat.sources.tables import read_table

#: Share of the tokens that the mixture keeps.
MIXTURE_SHARE = 0.9


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(~quality_classifier.is_held_out())
    model = quality_classifier.train(quality_classifier.sample_labelled(docs, labels))
    scored = quality_classifier.score(docs, model)
    return scored.where(F.col("score") >= quality_classifier.LEAST_SCORE).select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = jaccard_join.near_duplicates(docs)
    dropped = found.where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that occurred before, in the same or another document."""
    return repeated_passages.cut_passages(docs, repeated_passages.repeated_passages(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their weights, each document once at most."""
    mixed = mixing.mix(docs, mixing.document_domain(), F.col("lang"), F.col("source"),
                       mixing.DOCUMENT_WEIGHTS, MIXTURE_SHARE, max_epochs=1)
    return mixed.select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the text decoded from their tokens, and the ids and number of these."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    ranks = byte_pairs.read_ranks(spark, path)
    return byte_pairs.encode_and_decode(docs, ranks).select(
        "document.*", F.col("decoded").cast("string").alias("text"), "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and reread.

    Returns the documents that are left, with token_ids and n_tokens. A null text counts as empty and
    comes out as one. Rows that share a doc_id count as one document for the deduplication, so repeated
    rows stay together. Further columns are carried along; an empty table gives an empty result.
    """
    folder, docs = fresh_subdir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
