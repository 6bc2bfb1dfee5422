"""Syncs that continue earlier ones write only what changes.  All landed records are made up."""

import datetime as dt
import glob
import json
import os

from acervo.operators import catalog as CT
from acervo.operators.ingest import plan_ingest
from acervo.schema import LANDED_SCHEMA
from acervo.session import stored
from tests.corpus import small_corpus

DATASET = "decisoes-quarta-turma"
AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _files(spark, *files):
    """Landed files from (resource, name, content)."""
    rows = [(f"landing/{DATASET}/{r}/{name}", DATASET, r, AT, len(content), content) for r, name, content in files]
    names = {"path": 0, "dataset": 1, "resource_id": 2, "modified_at": 3, "length": 4, "content": 5}
    return spark.createDataFrame([tuple(row[names[f.name]] for f in LANDED_SCHEMA) for row in rows], LANDED_SCHEMA)


def _listed(spark, *resources):
    return spark.createDataFrame([(DATASET, i, r, r, "JSON", "", AT) for i, r in enumerate(resources)],
                                 "dataset string, position long, resource_id string, name string, format string, url string, listed_at timestamp")


def _ledger(spark):
    return spark.createDataFrame([], "dataset string, resource_id string, resource_name string, downloaded_at timestamp")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _record(i, text):
    return json.dumps([{"id": i, "ementa": text}]).encode()


def _data_files(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True)}


def test_a_merge_replaces_stored_rows_without_shuffling_the_store(spark):
    landed = _files(spark, ("r1", "a.json", _record("1", "novo")))
    catalog = CT.data_resources(CT.current_catalog(_listed(spark, "r1")))
    store = stored(small_corpus(spark), "merge-test")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were many
    try:
        merged = plan_ingest(catalog, _ledger(spark), landed).store(store)
        assert "Exchange hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [r["ementa"] for r in merged.where("id = '1'").collect()] == ["novo"]
    assert merged.count() == store.count()
