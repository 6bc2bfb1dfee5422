"""The similar-case graph: clusters and transitive citation rank.

A decision lists similar cases as ``<class> <number> <state> <date>`` strings.
A case is identified by (class, number) with the number in canonical integer
form, and a stored decision is the case of its own class and case number.

* ``similarity_edges`` - (id, case) for every listed case and for the
  decision's own case, one shuffle-free projection of the store.
* ``connected_clusters`` - connected components of the graph of decisions and
  cases: two decisions are in one cluster when a chain of shared listed cases
  or direct listings joins them.
* ``citation_rank`` - PageRank over listings that resolve to stored decisions:
  a decision ranks high when it is listed often, directly or through decisions
  that are themselves listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions.citation import int_literal_text
from acervo.operators.components import connected_components
from acervo.session import stored, work_dir

_REFERENCE = r"^(.*\S)\s+(\S+)\s+\S+\s+\S+$"


def case_key(klass, number) -> F.Column:
    return F.concat_ws("|", F.trim(klass), F.coalesce(int_literal_text(number), F.trim(number)))


def listed_cases(decisions: DataFrame) -> DataFrame:
    """(id, ref): the similar cases a decision lists, as case keys."""
    items = F.from_json(F.col("acordaos_similares"), "array<string>")
    refs = decisions.select("id", F.explode_outer(items).alias("ref_text")).where(
        F.col("ref_text").rlike(_REFERENCE))
    return refs.select("id", case_key(F.regexp_extract("ref_text", _REFERENCE, 1),
                                      F.regexp_extract("ref_text", _REFERENCE, 2)).alias("ref"))


def own_cases(decisions: DataFrame) -> DataFrame:
    """(id, case) of every decision with a class and a case number."""
    ok = (F.coalesce(F.col("sigla_classe"), F.lit("")) != "") & (F.coalesce(F.col("numero_processo"), F.lit("")) != "")
    return decisions.where(ok).select("id", case_key(F.col("sigla_classe"), F.col("numero_processo")).alias("case"))


def similarity_edges(decisions: DataFrame) -> DataFrame:
    """Edges between decision nodes ('d:'+id) and case nodes ('k:'+key)."""
    listed = listed_cases(decisions).select(F.concat(F.lit("d:"), "id").alias("a"), F.concat(F.lit("k:"), "ref").alias("b"))
    own = own_cases(decisions).select(F.concat(F.lit("d:"), "id").alias("a"), F.concat(F.lit("k:"), "case").alias("b"))
    return listed.unionByName(own).distinct()


def connected_clusters(decisions: DataFrame) -> DataFrame:
    """(id, cluster_id, cluster_size): the smallest decision id of each component and its size."""
    nodes = connected_components(similarity_edges(decisions))
    grouped = nodes.where(F.col("node").startswith("d:")).select(F.substring("node", 3, 1 << 30).alias("id"), "component")
    least = grouped.groupBy("component").agg(F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size"))
    known = grouped.join(least, "component").select("id", "cluster_id", "cluster_size")
    return decisions.select("id").distinct().join(known, "id", "left").select(
        "id", F.coalesce("cluster_id", "id").alias("cluster_id"), F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"))


def citation_edges(decisions: DataFrame) -> DataFrame:
    """(src, dst): decision ``src`` lists the case of stored decision ``dst`` (self-listings left out)."""
    listed = listed_cases(decisions).distinct().select(F.col("id").alias("src"), F.col("ref").alias("case"))
    own = own_cases(decisions).select(F.col("id").alias("dst"), "case")
    return listed.join(own, "case").select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def citation_rank(decisions: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(id, listed_by, score, position): direct listings, PageRank score and place, 1 for the best.

    Runs until a round moves less than ``tolerance`` of the total score; equal scores go by id.
    """
    spark = decisions.sparkSession
    work_dir(spark)
    ids = decisions.select("id").distinct().checkpoint()
    n = ids.count()
    edges = citation_edges(decisions).checkpoint()
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    ranks = ids.select("id", F.lit(1.0 / max(n, 1)).alias("score"))
    moved = 1.0
    while moved >= tolerance and n:
        shares = edges.join(out_degree, "src").join(ranks.withColumnRenamed("id", "src"), "src").select(
            "dst", (F.col("score") / F.col("deg")).alias("share"))
        received = shares.groupBy("dst").agg(F.sum("share").alias("received"))
        dangling = ranks.join(out_degree.withColumnRenamed("src", "id"), "id", "left_anti").agg(
            F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        base = (1.0 - damping) / max(n, 1) + damping * dangling / max(n, 1)
        new = ids.join(received.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("received"), F.lit(0.0))).alias("score")).checkpoint()
        moved = new.join(ranks.withColumnRenamed("score", "old"), "id").agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        ranks = new
    listed_by = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("listed_by"))
    out = ranks.join(listed_by.withColumnRenamed("dst", "id"), "id", "left").select(
        "id", F.coalesce(F.col("listed_by"), F.lit(0)).cast("long").alias("listed_by"), "score")
    return numbered(out.select("id", "listed_by", "score"))


def numbered(ranks: DataFrame) -> DataFrame:
    """``ranks`` with their position by falling score, counted within ranges of scores and then added up."""
    order = [F.col("score").desc(), F.col("id")]
    parts = stored(ranks.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("within", within).join(F.broadcast(sizes), "part").select(
        "id", "listed_by", "score", (F.col("before") + F.col("within")).alias("position"))
