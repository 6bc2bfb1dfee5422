"""Whole-store summaries: counts per body and class, ledger status.

``grouped_counts`` counts several columns in one aggregation: every row emits
one (facet, value) pair per column and a single ``groupBy`` with map-side
partial aggregation counts them, so the store is read once however many
summaries a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_counts(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(facet, value, cnt) for every named column expression; NULL and '' are separate values."""
    pairs = F.array(*[F.struct(F.lit(name).alias("facet"), expr.cast("string").alias("value"))
                      for name, expr in columns.items()])
    return df.select(F.inline(pairs)).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("cnt"))


def top_values(counts: DataFrame, facet: str, k: int | None) -> DataFrame:
    rows = counts.where(F.col("facet") == facet).orderBy(F.col("cnt").desc(), F.col("value").asc_nulls_first())
    return rows.limit(k) if k is not None else rows


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Per dataset: number of ledger rows and the latest load time."""
    return ledger.groupBy("dataset").agg(F.count(F.lit(1)).alias("resources"),
                                         F.max("downloaded_at").alias("last_sync"))


def corpus_info(decisions: DataFrame, ledger: DataFrame, class_limit: int = 20) -> DataFrame:
    """Sections 'total', 'orgao_julgador' (all), 'sigla_classe' (top 20) and 'sync' (per dataset)."""
    counts = grouped_counts(decisions, {
        "total": F.lit(None),
        "orgao_julgador": F.col("orgao_julgador"),
        "sigla_classe": F.col("sigla_classe"),
    })
    no_time = F.lit(None).cast("timestamp")
    total = counts.where(F.col("facet") == "total").agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("cnt"))
    total_row = total.select(F.lit("total").alias("section"), F.lit(None).cast("string").alias("value"),
                             "cnt", no_time.alias("last_sync"))
    bodies = top_values(counts, "orgao_julgador", None)
    classes = top_values(counts, "sigla_classe", class_limit)
    facet_rows = bodies.unionByName(classes).select(F.col("facet").alias("section"), "value", "cnt",
                                                     no_time.alias("last_sync"))
    sync = ledger_status(ledger).select(F.lit("sync").alias("section"), F.col("dataset").alias("value"),
                                        F.col("resources").alias("cnt"), "last_sync")
    return total_row.unionByName(facet_rows).unionByName(sync)
