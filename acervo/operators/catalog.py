"""Catalogue listings, dataset choice, data-resource filter and the ingest ledger.

The current catalogue of a dataset is its latest listing (greatest
``listed_at``).  A data resource is a current entry whose format, upper-cased
(NULL as ''), is JSON or ZIP and whose name (NULL as '') does not start with
lower-case ``dicionario``.  A resource is pending while the ledger has no row
for its (dataset, resource_id); forcing makes every data resource pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.schema import CATALOG_COLUMNS, KNOWN_DATASETS


class UnknownDataset(ValueError):
    """Raised for a dataset name outside the known list."""


def current_catalog(entries: DataFrame) -> DataFrame:
    """Rows of each dataset's latest listing, duplicates kept, columns unchanged.

    The latest listing time is one row per dataset, so the semi join against
    it is broadcast; the entries themselves are never shuffled.
    """
    latest = entries.groupBy("dataset").agg(F.max("listed_at").alias("listed_at"))
    current = entries.join(F.broadcast(latest), ["dataset", "listed_at"], "left_semi")
    return current.select(*CATALOG_COLUMNS)


def check_dataset(dataset: str | None) -> None:
    if dataset is not None and dataset not in KNOWN_DATASETS:
        raise UnknownDataset(f"unknown dataset {dataset!r}; known: {', '.join(KNOWN_DATASETS)}")


def select_dataset(catalog: DataFrame, dataset: str | None = None) -> DataFrame:
    """One named dataset, or all known ones when ``dataset`` is None; unknown names fail."""
    check_dataset(dataset)
    if dataset is None:
        return catalog.where(F.col("dataset").isin(*KNOWN_DATASETS))
    return catalog.where(F.col("dataset") == dataset)


def is_data_resource() -> F.Column:
    fmt = F.upper(F.coalesce(F.col("format"), F.lit("")))
    name = F.coalesce(F.col("name"), F.lit(""))
    return fmt.isin("JSON", "ZIP") & ~name.startswith("dicionario")


def data_resources(catalog: DataFrame) -> DataFrame:
    return catalog.where(is_data_resource())


def pending_resources(resources: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """Data resources the ledger does not record (all of them when forced)."""
    if force:
        return resources
    done = ledger.select("dataset", "resource_id")
    return resources.join(done, ["dataset", "resource_id"], "left_anti").select(*resources.columns)


def audit(resources: DataFrame, ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """What a sync never notices, for each resource that is listed, recorded or landed.

    ``renamed``: none of its listed names is the recorded one.  ``changed``: a file is newer than its last load.
    """
    key = ["dataset", "resource_id"]
    recorded = ledger.dropDuplicates(key).select(*key, "resource_name", "downloaded_at")
    same_name = F.coalesce(F.col("name"), F.lit("")).eqNullSafe(F.col("resource_name"))
    names = resources.join(recorded, key, "left").groupBy(*key).agg(F.max(same_name).alias("same_name"))
    files = landed.groupBy(*key).agg(F.max("modified_at").alias("modified_at"))
    both = names.join(recorded, key, "full").join(files, key, "full")
    listed, known = F.col("same_name").isNotNull(), F.col("downloaded_at").isNotNull()
    return both.select(*key, listed.alias("listed"), known.alias("recorded"), F.col("modified_at").isNotNull().alias("landed"),
                       (listed & known & ~F.coalesce("same_name", F.lit(False))).alias("renamed"),
                       F.coalesce(F.col("modified_at") > F.col("downloaded_at"), F.lit(False)).alias("changed"))


def reset_ledger(ledger: DataFrame, dataset: str | None = None) -> DataFrame:
    """The ledger without one dataset's rows; with no dataset, without any row."""
    if dataset is None or dataset == "":
        return ledger.where(F.lit(False))
    return ledger.where(F.col("dataset") != F.lit(dataset))


def upsert_ledger(ledger: DataFrame, finished: DataFrame, run_time) -> DataFrame:
    """Ledger after recording ``finished`` (dataset, resource_id, resource_name) at ``run_time``.

    A finished resource replaces any earlier row for the same key; other rows
    stay as they are.
    """
    new_rows = finished.select("dataset", "resource_id", F.coalesce(F.col("resource_name"), F.lit("")).alias(
        "resource_name"), F.lit(run_time).cast("timestamp").alias("downloaded_at"))
    kept = ledger.join(new_rows.select("dataset", "resource_id"), ["dataset", "resource_id"], "left_anti")
    return kept.select("dataset", "resource_id", "resource_name", "downloaded_at").unionByName(new_rows)
