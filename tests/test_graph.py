"""Similar-case clusters and ranks on a graph built here; all rows are made up."""

import json

import pytest

from acervo.operators.graph import citation_rank, connected_clusters
from acervo.schema import DECISION_COLUMNS


def _store(spark, rows):
    recs = []
    for id_, klass, number, similar in rows:
        r = {c: None for c in DECISION_COLUMNS}
        r.update(id=id_, sigla_classe=klass, numero_processo=number,
                 acordaos_similares=json.dumps(similar) if similar else "")
        recs.append(tuple(r[c] for c in DECISION_COLUMNS))
    return spark.createDataFrame(recs, ", ".join(f"{c} string" for c in DECISION_COLUMNS))


ROWS = [
    ("1", "REsp", "100", ["REsp 200 SP 20200101"]),
    ("2", "REsp", "000200", ["HC 999 RJ 20200101"]),
    ("3", "HC", "300", ["HC 999 RJ 20200101", "REsp 100 SP 20200101"]),
    ("4", "AREsp", "400", []),
    ("5", "AREsp", "500", ["AREsp 600 MG 20200101"]),
    ("6", "AREsp", "600", None),
]


def test_clusters(spark):
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in connected_clusters(_store(spark, ROWS)).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 2), "6": ("5", 2)}


def test_rank(spark):
    got = {r["id"]: r for r in citation_rank(_store(spark, ROWS)).collect()}
    assert got["1"]["listed_by"] == 1 and got["2"]["listed_by"] == 1 and got["6"]["listed_by"] == 1
    assert got["4"]["listed_by"] == 0
    assert sum(r["score"] for r in got.values()) == pytest.approx(1.0)
    assert got["2"]["score"] > got["4"]["score"]
    places = sorted(got.values(), key=lambda r: (-r["score"], r["id"]))
    assert [r["position"] for r in places] == [1, 2, 3, 4, 5, 6]


def test_long_chain_is_one_cluster(spark):
    rows = [(f"{i:03}", "REsp", str(i), [f"REsp {i + 1} SP 20200101"]) for i in range(1, 200)]
    assert connected_clusters(_store(spark, rows)).select("cluster_id").distinct().count() == 1
