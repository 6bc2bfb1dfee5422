"""Cases that decisions name in free text, counted and ranked.

A case is a class and a number.  Citations end in `` - REsp 1000123-SP`` and similar cases are listed as
``REsp 1000123 SP 20220916``; text of any other form names no case.  A decision's names are found in
its own row, and counts are combined before the shuffle, so a very popular case is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions.lists import listed, without_leading_zeros
from acervo.session import sent_if_small, stored

CITATION = r"^.* - (.+) ([0-9]+)-[A-Z]{2}\z"
SIMILAR = r"^(.+) ([0-9]+) [A-Z]{2} [0-9]{8}\z"


def case(sigla_classe: Column, number: Column) -> Column:
    """A case as a struct; null where the class is null or the number isn't all digits."""
    named = F.struct(sigla_classe.alias("sigla_classe"), without_leading_zeros(number).alias("numero"))
    return F.when(sigla_classe.isNotNull() & number.rlike(r"^[0-9]+\z"), named)


def cases_named(lines: Column, pattern: str) -> Column:
    """The different cases that lines name, as an array of (sigla_classe, numero)."""
    named = F.filter(lines, lambda line: line.rlike(pattern))
    return F.array_distinct(F.transform(named, lambda line: case(F.regexp_extract(line, pattern, 1), F.regexp_extract(line, pattern, 2))))


def mentions(decisions: DataFrame) -> DataFrame:
    """(id, own, cited, similar): a decision's own case, and the different other cases it cites and lists."""
    own = case(F.col("sigla_classe"), F.col("numero_processo"))
    found = decisions.select("id", own.alias("own"),
                             cases_named(F.split(F.coalesce("jurisprudencia_citada", F.lit("")), "\n"), CITATION).alias("cited"),
                             cases_named(listed(F.col("acordaos_similares")), SIMILAR).alias("similar"))
    others = {c: F.filter(c, lambda x: ~x.eqNullSafe(F.col("own"))).alias(c) for c in ("cited", "similar")}
    return found.select("id", "own", *others.values())


def cited_cases(decisions: DataFrame) -> DataFrame:
    """(position, sigla_classe, numero, cited_by, similar_in, stored) of every case that another decision names.

    ``stored`` counts the decisions of the case, 0 if it is unknown.  Cases cited equally often share a position.
    """
    def counted(cases: Column, kind: str) -> Column:
        return F.transform(cases, lambda c: F.struct(c["sigla_classe"].alias("sigla_classe"), c["numero"].alias("numero"), F.lit(kind).alias("kind")))

    own = F.filter(F.array("own"), lambda c: c.isNotNull())
    names = mentions(decisions).select(F.inline(F.concat(counted(F.col("cited"), "cited_by"), counted(F.col("similar"), "similar_in"),
                                                         counted(own, "stored"))))
    counts = names.groupBy("sigla_classe", "numero").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("cited_by", "similar_in", "stored")]).where("cited_by + similar_in > 0")
    # Ranks come from the different counts.  These are few: n of them take n * n / 2 citations at least.
    above = Window.orderBy(F.col("cited_by").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.groupBy("cited_by").agg(F.count(F.lit(1)).alias("cases")).select(
        "cited_by", (1 + F.coalesce(F.sum("cases").over(above), F.lit(0))).alias("position"))
    return counts.join(F.broadcast(places), "cited_by").select("position", "sigla_classe", "numero", "cited_by", "similar_in", "stored")


def cited_together(decisions: DataFrame, most: int = 5) -> DataFrame:
    """For every cited case the ``most`` others with the greatest overlap of the decisions that cite them.

    ``together`` counts the decisions that cite both, ``overlap`` is its share of those that cite either.
    Ties go to the smaller class and number.  A decision gives each pair it cites once, and pairs
    are counted before the shuffle.
    """
    cited = stored(mentions(decisions).select(F.array_sort("cited").alias("cited")).where("size(cited) > 0"), "cited")
    counts = stored(cited.select(F.explode("cited").alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("n")), "citations")
    firsts = cited.select("cited", F.posexplode("cited").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.expr("slice(cited, at + 2, size(cited))")).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))

    known = sent_if_small(counts)
    scored = together.join(known, "a").join(known.select(F.col("a").alias("b"), F.col("n").alias("m")), "b").withColumn(
        "overlap", F.col("together") / (F.col("n") + F.col("m") - F.col("together")))
    both_ways = scored.select("together", "overlap", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    # Each task keeps its best rows of a case before the shuffle, so a case cited with very many others is no hot key.
    best = Window.partitionBy("a").orderBy(F.col("overlap").desc(), "b")
    return both_ways.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most).select(
        "a.sigla_classe", "a.numero", "position", F.col("b.sigla_classe").alias("related_classe"),
        F.col("b.numero").alias("related_numero"), "together", "overlap")
