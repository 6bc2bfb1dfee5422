"""Statutes and articles that decisions apply, from their lists of statute references.

An entry names a statute after five stars, such as ``***** CDC-90 CÓDIGO DE DEFESA DO CONSUMIDOR``, or in its
first line, and articles as ``ART:00014``.  Everything is an expression over one decision, so the only
shuffle is that of partly counted statutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.lists import listed, without_leading_zeros


def statute_name(entry: Column) -> Column:
    """The text after the first five stars, or the first line of an entry without them."""
    starred = F.when(entry.contains("*****"), F.regexp_extract(entry, r"\*{5}([^\n]*)", 1))
    return F.regexp_replace(F.coalesce(starred, F.substring_index(entry, "\n", 1)), r"(?U)^\s+|\s+$", "")


def articles(entry: Column) -> Column:
    """Numbers of the articles in an entry; one null if there are none."""
    found = F.regexp_extract_all(entry, F.lit("ART:([0-9]+)"), F.lit(1))
    return F.when(F.size(found) > 0, F.transform(found, without_leading_zeros)).otherwise(F.array(F.lit(None).cast("string")))


def statute_counts(decisions: DataFrame, references: str = "referencias_legislativas") -> DataFrame:
    """(statute, article, decisions): in how many decisions an entry names the article of the statute.

    ``article`` is null for entries that name none.  Blank entries count for nothing.
    """
    entries = F.filter(listed(F.col(references)), lambda e: e.rlike(r"(?U)\S"))
    named = F.flatten(F.transform(entries, lambda e: F.transform(
        articles(e), lambda a: F.struct(statute_name(e).alias("statute"), a.alias("article")))))
    return decisions.select(F.inline(F.array_distinct(named))).groupBy("statute", "article").agg(F.count(F.lit(1)).alias("decisions"))
