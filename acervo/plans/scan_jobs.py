"""Reading landed files: JSON arrays, ZIP members, normalised records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acervo.operators import ingest as IG
from acervo.sources import landed as L
from acervo.sources.tables import read_decisions, read_table


def _elements(spark, folder) -> DataFrame:
    return L.elements(L.scan_files(read_table(spark, folder, "landed_files")))


def json_scan(spark, folder) -> DataFrame:
    """One row per element of every landed JSON file that is a UTF-8 JSON array."""
    return _elements(spark, folder).where("member_pos IS NULL").select("path", "element_pos", "record")


def zip_json_scan(spark, folder) -> DataFrame:
    """One row per element of every taken ``.json`` member of every landed archive."""
    return _elements(spark, folder).where("member_pos IS NOT NULL").select(
        "path", "member_pos", "member_name", "element_pos", "record")


def _records(spark, folder) -> DataFrame:
    return IG.normalize(_elements(spark, folder), "path", "member_pos", "element_pos")


def record_normalize(spark, folder) -> DataFrame:
    """Every raw decision object with an id, in the fixed 22-column stored form."""
    return _records(spark, folder)


def list_to_json(spark, folder) -> DataFrame:
    """The two list fields of every raw record as stored JSON text."""
    return _records(spark, folder).select("path", "member_pos", "element_pos", "referencias_legislativas",
                                          "acordaos_similares")


def read_store_any_layout(spark, path: str) -> DataFrame:
    """A stored decision folder whose files may mix the older 20-column and the current layout,
    in the current 22-column layout (older rows get NULL in the later columns)."""
    return IG.evolve_schema(spark.read.option("mergeSchema", "true").parquet(path))


def read_store(spark, folder) -> DataFrame:
    return read_decisions(spark, folder)
