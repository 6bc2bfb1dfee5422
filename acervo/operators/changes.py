"""What a batch of loaded records changes in the store, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.operators.ingest import ORDER, latest_versions
from acervo.schema import DECISION_COLUMNS

NEW, CHANGED, SAME = "new", "changed", "same"


def store_changes(store: DataFrame, records: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """(id, versions, change, changed_columns) for every id among ``records``.

    ``versions`` counts the id's records, and only the last one in ``order`` is compared with the store.
    ``change`` is new, changed or same.  NULL equals NULL but not an empty text, and text compares exactly.
    The batch is grouped once; the store is read for its ids only and never rewritten.
    """
    latest = latest_versions(records, order, F.count(F.lit(1)).alias("versions"))
    old = store.select(F.col("id"), F.struct(*DECISION_COLUMNS).alias("old"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("old")[c]), F.lit(c)) for c in DECISION_COLUMNS]))
    none = F.array().cast("array<string>")
    compared = latest.join(old, "id", "left").select(
        "id", "versions", F.col("old").isNull().alias("is_new"), F.when(F.col("old").isNull(), none).otherwise(differing).alias("changed_columns"))
    change = F.when(F.col("is_new"), NEW).when(F.size("changed_columns") > 0, CHANGED).otherwise(SAME)
    return compared.select("id", "versions", change.alias("change"), "changed_columns")
