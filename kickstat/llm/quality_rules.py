"""Rule-based quality filter: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A text fails outright with fewer words, or with more of them (per cent) in repeated windows.
LEAST_WORDS = 10
MOST_REPEATED = 20

#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "are", "with",
    "der", "die", "und", "das", "von", "zu", "mit", "den", "des", "dem", "nicht", "ein", "eine",
    "de", "la", "que", "el", "en", "y", "los", "del", "las", "por", "un", "para", "con", "una",
    "le", "et", "les", "du", "une", "est", "pour", "qui", "dans", "par", "sur", "au",
]


class Rule(NamedTuple):
    """A text passes if `measure` lies between `low` and `high` (None: open)."""

    measure: str
    low: float | None
    high: float | None


#: Measures are the columns of `_measures`; every ratio is 0 for a text without words or lines.
RULES = [
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.04, None),
    Rule("capitals_share", None, 0.5),
    Rule("duplicate_line_share", None, 0.3),
    Rule("ellipsis_line_share", None, 0.3),
]


def words_of(text: Column) -> Column:
    """The runs of characters between white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _is_same(x: Column, y: Column) -> Column:
    return F.coalesce(x["hash"] == y["hash"], F.lit(False))


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words from `windows`, the hash of the window at each word.

    Each array gets a column of its own: an expression repeated inside a lambda would be evaluated
    anew for every element.
    """
    by_hash = F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("by_hash", F.when(repeats, by_hash))
    near = F.col("by_hash")
    starts = F.array_compact(F.transform(near, lambda x, j: F.when(
        _is_same(x, F.get(near, j - 1)) | _is_same(x, F.get(near, j + 1)), x["start"])))
    rows = rows.withColumn("starts", F.sort_array(starts))
    covered = F.transform("starts", lambda start, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - start, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))


def _share(part: Column | str, whole: Column | str) -> Column:
    part, whole = (F.col(x) if isinstance(x, str) else x for x in (part, whole))
    return F.when(whole > 0, part / whole).otherwise(0.0)


def _matching(lines: str, pattern: str) -> Column:
    return F.size(F.filter(lines, lambda line: F.rlike(line, F.lit(pattern))))


def apply_rules(docs: DataFrame, rules: list[Rule] = RULES, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Counts, ratios and the verdict of the rules for each row.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words (words in five-word windows found twice or more), the measures
    named by the rules, failed_rules, base_failed and kept. A null text counts as empty: it has no
    words and fails. Rows are judged one by one, so repeated rows and ids get the same verdict;
    other columns are ignored. No shuffle and no user function is involved.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column), text.alias("text"))
    rows = rows.select(id_column, "text", words_of(F.col("text")).alias("words"),
                       F.split("text", "\n").alias("lines"))
    rows = rows.withColumns({
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "worded": F.filter("lines", lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))),
    })
    hashes = F.col("hashes")
    rows = rows.withColumn("windows", F.when(F.size(hashes) >= WINDOW, F.slice(F.transform(
        hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])),
        F.lit(1), F.size(hashes) - WINDOW + 1)).otherwise(F.array().cast("array<bigint>")))
    stop_words = F.array(*map(F.lit, STOP_WORDS))
    counted = _with_repeated_words(rows).select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, "")))
        .cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("worded").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.array_contains(stop_words, F.lower(w))))
        .alias("n_stop_words"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        _matching("worded", r"(\.\.\.|\u2026)\s*$").alias("n_ellipsis_lines"),
    )
    measured = counted.withColumns({
        "mean_word_chars": _share("word_chars", "n_words"),
        "symbols_per_word": _share("n_symbols", "n_words"),
        "stop_word_share": _share("n_stop_words", "n_words"),
        "capitals_share": _share("n_capitals", "word_chars"),
        "duplicate_line_share": _share("n_dup_lines", "n_lines"),
        "ellipsis_line_share": _share("n_ellipsis_lines", "n_lines"),
    })
    broken = F.array_compact(F.array(*[
        F.when(~F.col(rule.measure).between(
            F.lit(-1.0 if rule.low is None else rule.low),
            F.lit(float("inf") if rule.high is None else rule.high)), F.lit(rule.measure))
        for rule in rules]))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.withColumns({"failed_rules": broken, "base_failed": base_failed})
    return judged.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules", *dict.fromkeys(rule.measure for rule in rules))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of each document."""
    return apply_rules(read_table(spark, data_dir, "documents"))
