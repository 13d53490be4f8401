"""Line-first text cleaning with document statistics, in SQL functions only.

Every line is judged by itself: does it carry odd punctuation, is it a
navigation bar, is it boilerplate?  Failing lines are removed.  A document is
kept if its statistics pass and it did not lose too much text.

Defined results: a null text counts as empty; an empty text has no words and
is rejected; lines without a word are never judged; other columns, whatever
their names, pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.text import BLANKS, bind, read_table, remove_all, text_of, words_of

SYMBOLS = "#*$%&|<>"
#: Phrases, in lower case, of lines that belong to a site and not to its text.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "sign up for our newsletter", "skip to content", "terms of service", "terms of use",
)


@dataclass(frozen=True)
class QualityLimits:
    """When a line is removed and when a document is rejected."""

    window: int = 8                  # words that must recur together to count as repeated
    min_words: int = 20              # fewer: reject the document
    max_repeat_percent: int = 30     # a larger share of repeated words: reject the document
    max_odd_marks: float = 0.25      # symbols and stacked exclamation marks per word of a line
    max_menu_words: int = 8          # an unpunctuated line up to this long, with a separator, is navigation
    max_notice_words: int = 30       # a longer line with a boilerplate phrase is running text
    max_lost: float = 0.3            # share of its non-blank characters that a document may lose


def _solid(text: Column) -> Column:
    return F.length(remove_all(text, BLANKS)).cast("long")


def _occurrences(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def repeated_words(words: Column, window: int) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the array.

    Runs are compared by hash.  Only arrays with a repeated hash are sorted,
    so the usual text costs one pass.
    """
    none = F.lit(0).cast("long")

    def run_hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))

    def by_hash(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def starts_of_repeats(runs: Column) -> Column:
        def same(run: Column, other: Column) -> Column:
            return F.coalesce(other["h"] == run["h"], F.lit(False))

        repeats = F.filter(runs, lambda run, k: same(run, F.get(runs, k - 1)) | same(run, F.get(runs, k + 1)))
        return F.sort_array(F.transform(repeats, lambda run: run["at"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, k: F.least(F.lit(window), F.get(starts, k + 1) - at))
        return F.aggregate(reach, none, lambda total, x: total + x)

    def of_hashes(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(
            bind(bind(by_hash(hashes), starts_of_repeats), covered))

    return bind(words, lambda w: F.when(F.size(w) <= window, none).otherwise(bind(run_hashes(w), of_hashes)))


#: What stands between the entries of a menu or a trail of links.
SEPARATORS = ("|", "»", "›", "·", "•", " / ", " > ")


def _has_any(text: Column, phrases: tuple[str, ...]) -> Column:
    found = F.lit(False)
    for phrase in phrases:
        found = found | F.contains(text, F.lit(phrase))
    return found


def _has_notice(text: Column) -> Column:
    return bind(F.lower(text), lambda lowered: _has_any(lowered, BOILERPLATE))


def _line_passes(line: Column, limits: QualityLimits) -> Column:
    """The punctuation, navigation and boilerplate rules on one line with words."""
    n_words = F.size(words_of(line))
    ends = F.rtrim(line).rlike(r"[.!?:;…。！？][\"'”’»)\]]*$")
    menu = (n_words <= limits.max_menu_words) & ~ends & _has_any(line, SEPARATORS)
    odd_marks = _occurrences(line, SYMBOLS) + F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("")))
    return ~((odd_marks > limits.max_odd_marks * n_words) | menu
             | ((n_words <= limits.max_notice_words) & _has_notice(line)))


def without_failing_lines(text: Column, n_symbols: Column, limits: QualityLimits) -> Column:
    """The text without the lines that fail a rule; a text that no rule can touch is not taken apart."""
    touched = (n_symbols > 0) | _has_any(text, ("!!", *SEPARATORS)) | _has_notice(text)
    passing = F.filter(F.split(text, "\n"), lambda line: (F.btrim(line, F.lit(BLANKS)) == "") | _line_passes(line, limits))
    return F.when(touched, F.array_join(passing, "\n")).otherwise(text)


def judge(docs: DataFrame, text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document: ``doc`` (its columns), the statistics, ``clean_text`` and ``kept``."""
    lined = docs.select(F.struct("*").alias("doc"), text_of(text).alias("text")).select(
        "doc", "text", words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"))
    measured = lined.select(
        "doc", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), limits.window).alias("n_repeat_words")).withColumn(
            "clean_text", without_failing_lines(F.col("text"), F.col("n_symbols"), limits))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    lost = F.when(F.col("clean_text") == F.col("text"), 0).otherwise(F.col("word_chars") - _solid(F.col("clean_text")))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (lost <= limits.max_lost * F.col("word_chars"))).drop("text")


def clean(docs: DataFrame, text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, without their failing lines; same columns as ``docs``."""
    passed = judge(docs, text, limits).filter("kept")
    return passed.select(*(F.col("clean_text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge(read_table(spark, base, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.length("clean_text").cast("long").alias("clean_chars"))
