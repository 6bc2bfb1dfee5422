"""Every version of every decision, so that the store can be read as of any date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.schema import DECISION_COLUMNS

VERSION_ORDER = ["path", "_member", "element_pos"]


def decision_versions(store: DataFrame, records: DataFrame) -> DataFrame:
    """The stored columns with ``version`` from 1 for each id, ``valid_from`` and ``valid_to``.

    ``records`` hold normalised records with the ``modified_at`` of their file and their place in it.  A
    stored row comes first, with no ``valid_from``; the current version has no ``valid_to``.  A record equal
    to the version before it begins none; null and an empty text differ.

    Of one id's records from the same time only the last is kept, by a partial aggregate.  So a window
    holds at most one row for each time at which files were landed, however often an id is repeated.
    """
    row = F.struct(*DECISION_COLUMNS)
    landed = records.groupBy("id", "modified_at").agg(F.max_by(row, F.struct(*VERSION_ORDER)).alias("row"))
    both = store.select("id", F.lit(None).cast("timestamp").alias("valid_from"), row.alias("row")).unionByName(
        landed.select("id", F.col("modified_at").alias("valid_from"), "row"))
    by_time = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = both.withColumn("before", F.lag("row").over(by_time)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changed.select("row.*", F.row_number().over(by_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(by_time).alias("valid_to"))


def as_of(versions: DataFrame, time) -> DataFrame:
    """The store as it was at ``time``: one row for each id known by then."""
    at = F.lit(time).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*DECISION_COLUMNS)
