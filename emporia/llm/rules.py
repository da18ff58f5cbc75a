"""Quality rules: one table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "qui", "dans", "pour", "est",
    "der", "die", "das", "und", "den", "dem", "ein", "eine", "nicht", "mit", "von", "zu", "ist",
    "el", "los", "las", "y", "en", "por", "con", "para", "del", "se", "no",
)


class Rule(NamedTuple):
    """A measure and the range in which a document passes; None leaves a side open."""

    name: str
    measure: Column
    least: float | None = None
    most: float | None = None


def share(part: str, whole: str) -> Column:
    """``part / whole``, 0 where the whole is 0."""
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


RULES = (
    ("words", "n_words", None, 50, None),
    ("repeated_words", "n_repeat_words", "n_words", None, 0.5),
    ("word_length", "word_chars", "n_words", 2.5, 12),
    ("symbols", "n_symbols", "n_words", None, 0.1),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.3),
    ("stop_words", "n_stop_words", None, 2, None),
    ("listed_lines", "n_bullet_lines", "n_lines", None, 0.9),
    ("cut_lines", "n_cut_lines", "n_lines", None, 0.3),
)


def compiled(rules: Sequence[tuple]) -> list[Rule]:
    """Rows of (name, measure, divided by, least, most) as rules over the measured columns."""
    return [Rule(name, share(part, whole) if whole else F.col(part), least, most) for name, part, whole, least, most in rules]


def removed(text: Column, characters: str) -> Column:
    """The text without some characters."""
    return F.translate(text, characters, "")


def measured(documents: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols, lines and repeated three-word windows of every whole text.

    Everything is counted inside the document's row, so nothing is shuffled and a
    frequent source or line makes no hot task.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        "doc_id", text.alias("text"),
        F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: removed(line, SPACE) != "").alias("lines"))
    # The last two windows are shorter and so equal to no other.
    windows = split.withColumn("windows", F.transform(
        "words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    ordered = windows.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                          F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("ordered", lambda x, k: (x.h == F.get("ordered", k - 1).h) | F.coalesce(x.h == F.get("ordered", k + 1).h, F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.i, x.i + 1, x.i + 2))))
    return ordered.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(removed(F.col("text"), SPACE)).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(removed(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ordered").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter("lines", lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•", "·"))).cast("long").alias("n_bullet_lines"),
        F.size(F.filter("lines", lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))).cast("long").alias("n_cut_lines"))


def apply_rules(documents: DataFrame, rules: Sequence[tuple] = RULES) -> DataFrame:
    """Measures, the names of the failed rules and ``kept`` for every document.

    ``base_failed`` marks texts with fewer than 50 words, or with over half of
    their words in repeated windows; they are never kept.
    """
    failures = [F.when(~F.coalesce((F.lit(True) if r.least is None else r.measure >= r.least)
                                   & (F.lit(True) if r.most is None else r.measure <= r.most), F.lit(False)), r.name)
                for r in compiled(rules)]
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = F.array_compact(F.array(*failures))
    return (measured(documents).withColumn("base_failed", base_failed).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure every document and decide by the rule table whether it is kept."""
    return apply_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
