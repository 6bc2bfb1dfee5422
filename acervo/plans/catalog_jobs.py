"""Catalogue listings and the ingest ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acervo.operators import catalog as CT
from acervo.sources.tables import read_table

CATALOG_SCAN_SQL = """
SELECT dataset, position, resource_id, name, format, url FROM catalog_entries c
WHERE listed_at = (SELECT max(listed_at) FROM catalog_entries d WHERE d.dataset = c.dataset)
"""

RESOURCE_FILTER_SQL = """
SELECT dataset, position, resource_id, name, format, url FROM catalog_entries c
WHERE listed_at = (SELECT max(listed_at) FROM catalog_entries d WHERE d.dataset = c.dataset)
  AND upper(coalesce(format, '')) IN ('JSON', 'ZIP') AND NOT starts_with(coalesce(name, ''), 'dicionario')
"""

PENDING_RESOURCES_SQL = """
SELECT dataset, position, resource_id, name, format, url FROM catalog_entries c
WHERE listed_at = (SELECT max(listed_at) FROM catalog_entries d WHERE d.dataset = c.dataset)
  AND upper(coalesce(format, '')) IN ('JSON', 'ZIP') AND NOT starts_with(coalesce(name, ''), 'dicionario')
  AND NOT EXISTS (SELECT 1 FROM sync_state s WHERE s.dataset = c.dataset AND s.resource_id = c.resource_id)
"""

DATASET_SELECT_SQL = """
SELECT dataset, position, resource_id, name, format, url FROM catalog_entries c
WHERE listed_at = (SELECT max(listed_at) FROM catalog_entries d WHERE d.dataset = c.dataset)
  AND dataset = 'decisoes-quarta-turma'
"""

LEDGER_RESET_SQL = "SELECT * FROM sync_state WHERE dataset <> 'decisoes-terceira-turma'"


RESOURCE_AUDIT_SQL = f"""
WITH current AS ({RESOURCE_FILTER_SQL}),
keys AS (SELECT dataset, resource_id FROM current UNION SELECT dataset, resource_id FROM sync_state
         UNION SELECT dataset, resource_id FROM landed_files),
flags AS (
  SELECT dataset, resource_id,
    EXISTS (SELECT 1 FROM current c WHERE c.dataset = k.dataset AND c.resource_id = k.resource_id) AS listed,
    EXISTS (SELECT 1 FROM sync_state s WHERE s.dataset = k.dataset AND s.resource_id = k.resource_id) AS recorded,
    EXISTS (SELECT 1 FROM landed_files f WHERE f.dataset = k.dataset AND f.resource_id = k.resource_id) AS landed,
    EXISTS (SELECT 1 FROM current c JOIN sync_state s USING (dataset, resource_id)
            WHERE c.dataset = k.dataset AND c.resource_id = k.resource_id AND coalesce(c.name, '') = s.resource_name) AS same_name,
    EXISTS (SELECT 1 FROM landed_files f JOIN sync_state s USING (dataset, resource_id)
            WHERE f.dataset = k.dataset AND f.resource_id = k.resource_id AND f.modified_at > s.downloaded_at) AS changed
  FROM keys k)
SELECT dataset, resource_id, listed, recorded, landed, listed AND recorded AND NOT same_name AS renamed, changed FROM flags
"""


def current_catalog(spark, folder) -> DataFrame:
    return CT.current_catalog(read_table(spark, folder, "catalog_entries"))


def catalog_scan(spark, folder) -> DataFrame:
    """Every dataset's current catalogue entries, duplicates kept, columns unchanged."""
    return current_catalog(spark, folder)


def dataset_select(spark, folder, dataset: str | None = "decisoes-quarta-turma") -> DataFrame:
    """The current catalogue of one known dataset (all known ones for None); unknown names fail."""
    return CT.select_dataset(current_catalog(spark, folder), dataset)


def resource_filter(spark, folder) -> DataFrame:
    """Current entries that are data files: JSON or ZIP, not field dictionaries."""
    return CT.data_resources(current_catalog(spark, folder))


def pending_resources(spark, folder, force: bool = False) -> DataFrame:
    """Current data resources the ledger does not record (all of them when forced)."""
    data = CT.data_resources(current_catalog(spark, folder))
    return CT.pending_resources(data, read_table(spark, folder, "sync_state"), force)


def resource_audit(spark, folder) -> DataFrame:
    """Catalogue, ledger and landed files compared: resources missing, withdrawn, renamed or changed since loading."""
    return CT.audit(resource_filter(spark, folder), read_table(spark, folder, "sync_state"), read_table(spark, folder, "landed_files"))


def ledger_reset(spark, folder, dataset: str | None = "decisoes-terceira-turma") -> DataFrame:
    """The ledger without one dataset (or without anything); stored decisions are untouched."""
    return CT.reset_ledger(read_table(spark, folder, "sync_state"), dataset)
