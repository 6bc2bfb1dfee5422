"""Judge documents line by line: clean first, then reject what loses too much text.

A line fails when it is made of signs more than of words (punctuation), when it looks like a
menu (navigation), or when it is a licence, copyright or cookie notice (boilerplate); a long
line that only mentions such a thing is text.  Failed lines are removed; a document that keeps under half of the characters in its words is
rejected, as is one with fewer than 20 words or with too many repeated runs of words.

Everything is a Spark expression over one row.  Arrays that several steps need are bound
once, as the variable of a one-element ``transform``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 8
# A line is a notice if it has a notice's phrase for every so many characters.
NOTICE_CHARS = 200
_BLANK = r"[\x20\x09-\x0D]+"
_NOTICE = (r"(?i)\b(all rights reserved|licensed under|released under the|under the terms of the|copyright (\(c\)|©|\d)"
           r"|cookie policy|uses cookies|privacy policy|terms of (use|service)|enable javascript)")
_MENU = r"(?i)^\W*(home|menu|login|sign in|share|next|previous|back to top|skip to content)(\W+\w+){0,2}\W*$"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, _BLANK), "")


def repeated_words(words: Column, run: int = RUN) -> Column:
    """How many words lie in runs of ``run`` words that occur more than once.

    Runs are compared by 64-bit hashes.  Sorted by hash, equal runs are neighbours; their
    positions in order then tell how many words they cover together.
    """
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(run), F.coalesce(F.get(at, i + 1) - p, F.lit(run))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def equal_neighbours(ranked: Column) -> Column:
        same = lambda r, i: F.coalesce(F.get(ranked, i + 1)["h"] == r["h"], F.lit(False)) | (
            (i > 0) & (F.get(ranked, F.greatest(i - 1, F.lit(0)))["h"] == r["h"]))
        return F.sort_array(F.transform(F.filter(ranked, same), lambda r: r["at"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      bound(bound(ranked, equal_neighbours), covered)).otherwise(F.lit(0).cast("long"))

    hashes = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - run + 1), lambda i: F.xxhash64(F.slice(w, i, run)))
    return bound(words, lambda w: F.when(F.size(w) > run, bound(hashes(w), count)).otherwise(F.lit(0).cast("long")))


def line_passes(line: Column) -> Column:
    """Whether a line is text: not mostly signs, no menu and no notice.  Blank lines pass."""
    signs = F.regexp_count(line, F.lit(r"[#*$%&|<>!»~^=_{}]"))
    notice = line.rlike(_NOTICE) & (F.length(line) <= NOTICE_CHARS * F.regexp_count(line, F.lit(_NOTICE)))
    return (3 * signs <= F.regexp_count(line, F.lit(_BLANK)) + 2) & ~line.rlike(_MENU) & ~notice


def judged(docs: DataFrame, text: str = "text", least_kept: float = 0.5) -> DataFrame:
    """``docs`` with clean_text, the measures n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, and the verdicts base_failed and kept.

    Columns of those names are replaced; others pass through.  Every row is judged on its own, so
    repeated rows get equal verdicts.  A null text counts as empty: it has no words and fails.
    """
    own = F.coalesce(F.col(text).cast("string"), F.lit(""))
    worded = F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = bound(words_of(own), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    clean = F.array_join(F.filter(F.split(own, "\n"), line_passes), "\n")
    out = docs.withColumns({
        "_m": measures, "clean_text": clean, "n_symbols": F.regexp_count(own, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bound(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    out = out.withColumns({n: F.col(f"_m.{n}") for n in ("n_words", "word_chars", "n_repeat_words")}).drop("_m")
    left = F.length(F.regexp_replace("clean_text", _BLANK, ""))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= least_kept * F.col("word_chars")))


def quality_report(spark, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
