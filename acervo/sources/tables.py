"""Read the stored tables of a collection folder.

A folder holds one Parquet table per name (``acordaos``, ``catalog_entries``,
``sync_state``, ``landed_files``, ``search_log``, ``view_log``).  Readers pass
the fixed schema where one exists, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.schema import DECISION_COLUMNS, LATER_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_decisions(spark: SparkSession, folder: str, name: str = "acordaos") -> DataFrame:
    """The stored decisions in the 22-column layout.

    Files written in the older 20-column layout are read with the two later
    columns as NULL (see ``acervo.operators.ingest.evolve_schema``).
    """
    df = read_table(spark, folder, name)
    missing = [c for c in LATER_COLUMNS if c not in df.columns]
    for c in missing:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*DECISION_COLUMNS)
