"""Incremental, idempotent ingest of landed JSON and ZIP files into the store.

The job, as composed by ``plan_ingest``:

1. take the pending data resources of the current catalogue;
2. attach their landed files and read every JSON document (plain file or
   ZIP member) with a fixed schema;
3. apply the cut rules: a JSON file is cut whole when it is not a UTF-8 JSON
   array or holds an element that is not an object with a non-null id; in an
   archive, the first such member and every later member are cut, earlier
   members stay;
4. normalise the records of the loaded documents into the 22 stored columns;
5. keep, per id, the last version in load order and replace whole rows of the
   store (``upsert_latest``);
6. report counts per dataset and the failing resources, and record the
   finished resources in the ledger.

Load order is (dataset name, catalogue position, file path, member position,
element position).  "Last version wins" is a ``max_by`` over that order: a
partial aggregate, so an id repeated in many files is combined map-side
instead of becoming a hot key.  Rerunning with the same inputs, or after a
stop that left the store half updated, gives the same store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.operators.catalog import pending_resources, upsert_ledger
from acervo.schema import DECISION_COLUMNS, LATER_COLUMNS, LIST_KEYS, RAW_FIELDS
from acervo.session import sent_if_small, stored
from acervo.sources import landed as L

MISSING_FILE = "missing_file"

# Load time recorded in the ledger by the jobs registered here.
RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


# --- record normalisation ------------------------------------------------------

def normalized_columns(record: Column, lists: Column) -> list[Column]:
    """The 22 stored columns from a raw record, with the source defaults.

    A missing key gives the column's default ('' or NULL); a key present with
    null gives NULL; unknown keys are dropped.  A non-empty list field is the JSON
    text of its items, an empty one, null or a missing key is '', and any other
    value passes through as text.
    """
    out = []
    for key, column, default in RAW_FIELDS:
        if key in LIST_KEYS:
            value = F.coalesce(lists[key], record[key], F.lit(""))
        else:
            fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
            value = F.when(F.map_contains_key(record, key), record[key]).otherwise(fallback)
        out.append(value.alias(column))
    return out


def normalize(elements: DataFrame, *keep: str) -> DataFrame:
    """Object elements with a non-null id, as ``keep`` columns plus the 22 stored columns."""
    records = elements.where(F.col("record")["id"].isNotNull())
    return records.select(*keep, *normalized_columns(F.col("record"), F.col("lists")))


# --- schema evolution --------------------------------------------------------

def evolve_schema(stored: DataFrame) -> DataFrame:
    """Rows of any layout in the current 22-column layout; missing later columns are NULL.

    Applying it to its own output changes nothing.
    """
    for c in LATER_COLUMNS:
        if c not in stored.columns:
            stored = stored.withColumn(c, F.lit(None).cast("string"))
    return stored.select(*DECISION_COLUMNS)


# --- upsert ------------------------------------------------------------------

def latest_versions(records: DataFrame, order: list[str], *figures: Column) -> DataFrame:
    """One row per id: all 22 columns of the version greatest in ``order``, and any ``figures`` aggregated over all of them."""
    row = F.struct(*[F.col(c) for c in DECISION_COLUMNS if c != "id"])
    key = F.struct(*[F.col(c) for c in order])
    best = records.groupBy("id").agg(F.max_by(row, key).alias("_row"), *figures)
    return best.select("*", "_row.*").select(*DECISION_COLUMNS, *[c for c in best.columns if c not in ("id", "_row")])


def upsert_latest(stored: DataFrame, latest: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The store with every id of ``latest`` replaced by (or added as) its new row.

    The store is only anti-joined against the batch ids; when the batch is
    small at run time, adaptive execution broadcasts it and the store is not
    shuffled.  A caller that has stored the batch can pass its ``ids`` marked for broadcast.
    """
    kept = stored.select(*DECISION_COLUMNS).join(latest.select("id") if ids is None else ids, "id", "left_anti")
    return kept.unionByName(latest.select(*DECISION_COLUMNS))


# --- the ingest plan ---------------------------------------------------------

@dataclass
class IngestPlan:
    """The derived DataFrames of one ingest run (all lazy; ``store`` writes the new rows)."""

    resources: DataFrame     # pending resources: dataset, resource_id, position, name
    files: DataFrame         # their landed files, with content and load position
    latest: DataFrame        # one row per id: the last version in load order
    counts: DataFrame        # dataset, records (plus a total row with dataset NULL)
    errors: DataFrame        # dataset, resource_id, path, member_name, error
    finished: DataFrame      # dataset, resource_id, resource_name

    def store(self, current: DataFrame) -> DataFrame:
        """The store after this run.  The new rows are written first, so that their ids can go to ``current``."""
        latest = stored(self.latest, "batch")
        return upsert_latest(current, latest, sent_if_small(latest.select("id")))

    def ledger(self, ledger: DataFrame, run_time) -> DataFrame:
        return upsert_ledger(ledger, self.finished, run_time)


ORDER = ["dataset", "position", "path", "_member", "element_pos"]
LABELS = ["dataset", "resource_id", "position"]


def resource_table(resources: DataFrame, force: bool) -> DataFrame:
    """One row per (dataset, resource_id): its load position and its catalogue name.

    A resource listed twice loads at its first position in a normal run (the
    second listing finds it recorded) and at its last position when forced; its
    ledger name is that of its last position.
    """
    position = F.max("position") if force else F.min("position")
    return resources.groupBy("dataset", "resource_id").agg(
        position.alias("position"), F.max_by("name", "position").alias("name"))


def files_to_load(landed: DataFrame, pending: DataFrame) -> DataFrame:
    """The landed files of pending resources with their load position, attached before any is opened.

    The catalogue goes to the files, so their contents are not shuffled, unless it lists
    more resources than can be broadcast.
    """
    return landed.join(sent_if_small(pending.select(*LABELS)), ["dataset", "resource_id"])


def loaded_records(scanned: DataFrame, *keep: str) -> DataFrame:
    """The normalised records of loaded documents with their load order."""
    loaded = L.elements(scanned).where("loaded").withColumn("_member", F.coalesce("member_pos", F.lit(0)))
    return normalize(loaded, *keep, *ORDER)


def plan_ingest(catalog_data: DataFrame, ledger: DataFrame, landed: DataFrame, force: bool = False) -> IngestPlan:
    """Compose the ingest of the data resources in ``catalog_data`` that are pending in ``ledger``."""
    pending = resource_table(pending_resources(catalog_data, ledger, force), force)
    files = files_to_load(landed, pending)
    return plan_from_scan(pending, files, L.scan_files(files, *LABELS, records=False), L.scan_files(files, *LABELS))


def plan_from_scan(pending: DataFrame, files: DataFrame, docs: DataFrame, scanned: DataFrame) -> IngestPlan:
    """Everything downstream of the opened files: ``docs`` need hold no elements, ``scanned`` does."""
    latest = latest_versions(loaded_records(scanned), ORDER)

    docs = L.documents(docs)
    per_resource = docs.where("loaded").groupBy("dataset", "resource_id").agg(F.sum("n_elements").alias("records"))
    # rollup gives one row per dataset and the grand total (dataset NULL) from one aggregation;
    # datasets are never NULL, so the total row cannot be confused with a group.
    counts = pending.join(per_resource, ["dataset", "resource_id"], "left").rollup("dataset").agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"))

    first = docs.where(F.col("status") != L.OK).groupBy("dataset", "resource_id").agg(
        F.min_by(F.struct("path", "member_name", F.col("status").alias("error")),
                 F.struct("path", F.coalesce("member_pos", F.lit(-1)))).alias("_f"))
    first = first.select("dataset", "resource_id", "_f.path", "_f.member_name", "_f.error")
    has_file = files.select("dataset", "resource_id").distinct()
    missing = pending.join(has_file, ["dataset", "resource_id"], "left_anti").select(
        "dataset", "resource_id", F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("member_name"), F.lit(MISSING_FILE).alias("error"))
    errors = missing.unionByName(first)

    finished = pending.join(errors.select("dataset", "resource_id"), ["dataset", "resource_id"],
                            "left_anti").select("dataset", "resource_id", F.col("name").alias("resource_name"))
    return IngestPlan(pending, files, latest, counts, errors, finished)
