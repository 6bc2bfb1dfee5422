"""How the use of terms moves over the years, and how judges' decisions are voted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions.text import tokens
from acervo.schema import INDEXED_FIELDS


def term_trends(decisions: DataFrame) -> DataFrame:
    """(term, year, decisions, share, change): how many of a year's decisions hold a term.

    ``change`` compares the share with that of the calendar year before, where the term may be missing; it is
    null if that year has no decisions.  Decisions whose date doesn't begin with four digits are left out.
    """
    dated = decisions.where(F.col("data_decisao").rlike("^[0-9]{4}")).withColumn("year", F.substring("data_decisao", 1, 4).cast("int"))
    # One row for each year of four digits, so these tables are small.
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    before = totals.select((F.col("year") + 1).alias("year"), F.lit(True).alias("follows"))
    terms = F.array_distinct(F.flatten(F.array(*[tokens(F.col(f)) for f in INDEXED_FIELDS])))
    counts = dated.select("year", F.explode(terms).alias("term")).groupBy("term", "year").agg(F.count(F.lit(1)).alias("decisions"))
    shares = counts.join(F.broadcast(totals), "year").join(F.broadcast(before), "year", "left").withColumn(
        "share", F.col("decisions") / F.col("total"))
    by_year = Window.partitionBy("term").orderBy("year")
    last = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("share").over(by_year))
    change = F.when(F.col("follows"), F.col("share") - F.coalesce(last, F.lit(0.0)))
    return shares.select("term", "year", "decisions", "share", change.alias("change"))


def dissent_rates(decisions: DataFrame) -> DataFrame:
    """(orgao_julgador, ministro_relator, decisions, unanimous, majority, majority_share).

    The first sign in the outcome text decides: a word that begins with ``unanim``, or ``por maioria`` or a word
    that begins with ``vencid``.  Without any, a decision counts as neither.
    """
    words = F.concat(F.lit(" "), F.array_join(tokens(F.col("decisao")), " "), F.lit(" "))
    sign = F.regexp_extract(words, " (unanim|por maioria |vencid)", 1)
    votes = decisions.select("orgao_julgador", "ministro_relator", sign.alias("sign"))
    counts = votes.groupBy("orgao_julgador", "ministro_relator").agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if(F.col("sign") == "unanim").alias("unanimous"),
        F.count_if(F.col("sign").isin("por maioria ", "vencid")).alias("majority"))
    voted = F.col("unanimous") + F.col("majority")
    return counts.withColumn("majority_share", F.when(voted > 0, F.col("majority") / voted))
