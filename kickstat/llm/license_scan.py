"""License notices in texts, found by joining word k-grams to notice templates and voting.

Every k-gram of a text that equals a k-gram of a template votes for the difference of the two
positions, the diagonal. A template quoted in full puts all its votes on one diagonal; an inserted
or dropped word moves the rest to a diagonal close by, so neighbouring diagonals count together.
Notices of related licenses differ in a word or two. Where several are found at one place, only the
one that is quoted most fully counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.sources.tables import read_table

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
#: Diagonals at most so many words apart count together; the share of a template's k-grams that
#: must be found for its label.
MERGE_WORDS = 2
LEAST_SHARE = 0.6

#: Phrases whose every full occurrence counts.
PHRASES = [
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
]

_GNU = [("gpl", "General"), ("lgpl", "Lesser General"), ("agpl", "Affero General")]
_CREATIVE_COMMONS = [
    ("cc-by", "BY", "Attribution"),
    ("cc-by-sa", "BY-SA", "Attribution-ShareAlike"),
    ("cc-by-nd", "BY-ND", "Attribution-NoDerivatives"),
    ("cc-by-nc", "BY-NC", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

#: Usual notices, found even if a few words differ.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *[(label, f"This work is licensed under the GNU {name} Public License") for label, name in _GNU],
    *[(label, "you can redistribute it and/or modify it under the terms of the GNU "
              f"{name} Public License as published by the Free Software Foundation") for label, name in _GNU],
    *[(label, f"Licensed under CC {short} 4.0.") for label, short, _ in _CREATIVE_COMMONS],
    *[(label, f"This work is licensed under a Creative Commons {name} 4.0 International License")
      for label, _, name in _CREATIVE_COMMONS],
]

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, _CAPITALS, _SMALL), NOT_IN_WORDS), "")


def _grams(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each k-gram of the column `words`: its position, text and hash."""
    word = F.col("words")
    gram = F.transform(word, lambda w, i: F.concat_ws(
        " ", w, *[F.get(word, i + k) for k in range(1, GRAM)]))
    grams = F.when(F.size(word) >= GRAM, F.slice(gram, F.lit(1), F.size(word) - (GRAM - 1)))
    return rows.select(*keep, F.posexplode(grams).alias("position", "gram")).withColumn(
        "hash", F.xxhash64("gram"))


def _templates(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    known = [(label, text, whole) for texts, whole in ((phrases, True), (notices, False))
             for label, text in texts]
    rows = F.inline(F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"),
                 F.lit(whole).alias("is_phrase")) for i, (label, text, whole) in enumerate(known)]))
    return spark.range(1).select(rows).withColumn("words", _words(F.col("text"))).withColumn(
        "n_grams", F.size("words") - (GRAM - 1))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """License phrases and notices of each row.

    Returns id, n_words, n_base (places with a whole phrase), first_word and last_word (smallest and
    largest start of such a place, null without one), base_labels, labels (notices included) and
    score, the largest share of one template's k-grams found together. A null text counts as empty:
    no words, no labels, score 0. Rows with the same id count as one document for what is found, and
    each keeps its own n_words. Phrases and notices need at least three words.

    Templates are a short list of constants, so their k-grams are broadcast; only k-grams that match
    one are shuffled.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), _words(text).alias("words"))
    templates = _templates(docs.sparkSession, phrases, notices)
    wanted = _grams(templates, "template", "label", "is_phrase", "n_grams").select(
        "hash", F.col("gram").alias("template_gram"), F.col("position").alias("template_position"),
        "template", "label", "is_phrase", "n_grams")
    votes = _grams(rows, "id").join(F.broadcast(wanted), "hash").where("gram = template_gram")
    diagonals = (
        votes.withColumn("diagonal", F.col("position") - F.col("template_position"))
        .groupBy("id", "template", "label", "is_phrase", "n_grams", "diagonal")
        .agg(F.collect_set("template_position").alias("found"))
    )
    by_diagonal = Window.partitionBy("id", "template").orderBy("diagonal")
    is_new = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MERGE_WORDS, F.lit(True))
    spans = (
        diagonals.withColumn("is_new", is_new | F.col("is_phrase"))
        .withColumn("span", F.sum(F.col("is_new").cast("int")).over(by_diagonal))
        .groupBy("id", "template", "label", "is_phrase", "n_grams", "span")
        .agg(F.min("diagonal").alias("start"),
             F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"))
        .withColumn("share", F.col("n_found") / F.col("n_grams"))
    )
    same_place = Window.partitionBy("id", "is_phrase").orderBy("start").rangeBetween(-MERGE_WORDS, MERGE_WORDS)
    spans = spans.withColumn("is_fullest", F.col("share") == F.max("share").over(same_place))
    is_base = F.col("is_phrase") & (F.col("share") == 1)
    is_found = is_base | (~F.col("is_phrase") & F.col("is_fullest") & (F.col("share") >= LEAST_SHARE))
    found = spans.where(is_found | ~F.col("is_phrase")).groupBy("id").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).cast("long").alias("last_word"),
        _joined(is_base).alias("base_labels"),
        _joined(is_found).alias("labels"),
        F.max("share").alias("score"))
    return rows.select("id", F.size("words").cast("long").alias("n_words")).join(
        found, "id", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def _joined(condition: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.collect_set(F.when(condition, F.col("label")))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
