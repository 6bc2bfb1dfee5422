"""Ingest rules on small landed files built here; all records are made up."""

import datetime as dt
import io
import json
import zipfile

import pytest

from acervo.operators import catalog as CT
from acervo.operators.ingest import normalize, plan_ingest, upsert_latest
from acervo.schema import CATALOG_SCHEMA, DECISION_COLUMNS, LANDED_SCHEMA, LEDGER_SCHEMA
from acervo.sources import landed as L

T0 = dt.datetime(2026, 1, 5)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _landed(spark, files):
    rows = [(path, ds, rid, T0, len(content), bytearray(content)) for path, ds, rid, content in files]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _catalog(spark, entries):
    rows = [(ds, pos, rid, name, fmt, None, T0) for ds, pos, rid, name, fmt in entries]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _empty_ledger(spark):
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _store(spark, rows=()):
    return spark.createDataFrame([tuple(r.get(c) for c in DECISION_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in DECISION_COLUMNS))


DS = "decisoes-quarta-turma"


def test_defaults_nulls_and_lists(spark):
    content = json.dumps([
        {"id": 7},
        {"id": "007", "ementa": None, "referenciasLegislativas": ["ação", "b"], "acordaosSimilares": []},
        {"id": "8", "referenciasLegislativas": None, "acordaosSimilares": "x", "extra": 1},
    ], ensure_ascii=False).encode()
    landed = _landed(spark, [("landing/a/r1/f.json", DS, "r1", content)])
    rows = {r["id"]: r for r in normalize(L.elements(L.scan_files(landed))).collect()}
    assert rows["7"]["ementa"] == "" and rows["7"]["notas"] is None
    assert rows["007"]["ementa"] is None
    assert rows["007"]["referencias_legislativas"] == '["ação", "b"]'
    assert rows["007"]["acordaos_similares"] == ""
    assert rows["8"]["referencias_legislativas"] == "" and rows["8"]["acordaos_similares"] == "x"


def test_zip_members_and_cut_rules(spark):
    good = json.dumps([{"id": "1", "ementa": "a"}]).encode()
    good2 = json.dumps([{"id": "2", "ementa": "b"}]).encode()
    archive = _zip([("a.json", good), ("d/b.json", good2), ("c.JSON", good), ("x.txt", b"hi")])
    cut = _zip([("a.json", good), ("bad.json", b"[{\"id\": "), ("c.json", good2)])
    no_id = json.dumps([{"id": "3"}, {"ementa": "no id"}]).encode()
    landed = _landed(spark, [
        ("landing/z/r1/a.zip", DS, "r1", archive),
        ("landing/z/r2/b.zip", DS, "r2", cut),
        ("landing/z/r3/c.json", DS, "r3", no_id),
        ("landing/z/r4/d.json", DS, "r4", b"[]"),
    ])
    catalog = _catalog(spark, [(DS, 0, "r1", "a", "ZIP"), (DS, 1, "r2", "b", "zip"), (DS, 2, "r3", "c", "json"),
                               (DS, 3, "r4", "d", "JSON"), (DS, 4, "r5", "e", "JSON")])
    plan = plan_ingest(CT.data_resources(CT.current_catalog(catalog)), _empty_ledger(spark), landed)
    ids = sorted(r["id"] for r in plan.latest.collect())
    assert ids == ["1", "2"]
    errors = {r["resource_id"]: (r["error"], r["member_name"]) for r in plan.errors.collect()}
    assert errors == {"r2": ("unparseable", "bad.json"), "r3": ("bad_record", None), "r5": ("missing_file", None)}
    finished = sorted(r["resource_id"] for r in plan.finished.collect())
    assert finished == ["r1", "r4"]
    counts = {r["dataset"]: r["records"] for r in plan.counts.collect()}
    assert counts == {DS: 3, None: 3}


def test_last_version_wins_and_rerun_changes_nothing(spark):
    f1 = json.dumps([{"id": "1", "ementa": "old", "notas": "n"}]).encode()
    f2 = json.dumps([{"id": "1", "ementa": "new"}, {"id": "1", "ementa": "newest"}]).encode()
    landed = _landed(spark, [("landing/x/r1/a.json", DS, "r1", f1), ("landing/x/r2/b.json", DS, "r2", f2)])
    catalog = _catalog(spark, [(DS, 0, "r1", "a", "JSON"), (DS, 1, "r2", "b", "JSON")])
    data = CT.data_resources(CT.current_catalog(catalog))
    store = _store(spark, [{"id": "1", "ementa": "stored"}, {"id": "9", "ementa": "other"}])
    plan = plan_ingest(data, _empty_ledger(spark), landed)
    once = upsert_latest(store, plan.latest)
    rows = {r["id"]: r for r in once.collect()}
    assert rows["1"]["ementa"] == "newest" and rows["1"]["notas"] is None
    assert rows["9"]["ementa"] == "other"
    twice = upsert_latest(once, plan.latest)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    counts = {r["dataset"]: r["records"] for r in plan.counts.collect()}
    assert counts[DS] == 3
    ledger = plan.ledger(_empty_ledger(spark), dt.datetime(2027, 1, 1))
    again = plan_ingest(data, ledger, landed)
    assert again.latest.count() == 0


def test_resource_filter_rules(spark):
    catalog = _catalog(spark, [(DS, 0, "a", "a", "json"), (DS, 1, "b", "b", "ZIP"), (DS, 2, "c", "c", "CSV"),
                               (DS, 3, "d", "dicionario", "JSON"), (DS, 4, "e", "Dicionario", "JSON"),
                               (DS, 5, "f", None, None)])
    kept = sorted(r["resource_id"] for r in CT.data_resources(CT.current_catalog(catalog)).collect())
    assert kept == ["a", "b", "e"]


def test_unknown_dataset(spark):
    with pytest.raises(ValueError):
        CT.check_dataset("decisoes-oitava-turma")


def test_truncated_and_non_utf8_are_unparseable(spark):
    landed = _landed(spark, [("p/1.json", DS, "r", b"[{\"id\": 1}"), ("p/2.json", DS, "r", b"\xff\xfe[]"),
                             ("p/3.json", DS, "r", b"{\"id\": 1}"), ("p/4.json", DS, "r", b"[1, {\"id\": 2}]")])
    st = {r["path"]: r["status"] for r in L.documents(L.scan_files(landed)).collect()}
    assert st == {"p/1.json": "unparseable", "p/2.json": "unparseable", "p/3.json": "unparseable",
                  "p/4.json": "bad_record"}


def _elements(spark, *files):
    landed = _landed(spark, [(path, DS, "r", content) for path, content in files])
    return L.elements(L.scan_files(landed)).orderBy("path", "member_pos", "element_pos").collect()


def test_text_after_the_array_is_an_error_but_space_is_not(spark):
    rows = _elements(spark, ("p/1.json", b'[{"id":"1"}] xyz'), ("p/2.json", b' [{"id":"2"} ] \n'), ("p/3.json", b'[{"id":"3"},]'))
    assert [r["record"] for r in rows] == [{"id": "2"}]


def test_last_value_of_a_repeated_key_and_numbers_as_spelled(spark):
    (row,) = _elements(spark, ("p/1.json", b'[{"id":10.0,"a":1,"a":1e3,"b":[1.50,{"c":true}],"d":null}]'))
    assert row["record"] == {"id": "10.0", "a": "1e3", "b": '[1.50,{"c":true}]', "d": None}


def test_control_characters_in_lists_are_escaped_in_lower_case(spark):
    content = b'[{"id":"1","referenciasLegislativas":["a\\u001Fb\\n", "\\"c\\\\"],"acordaosSimilares":"[]"}]'
    landed = _landed(spark, [("p/1.json", DS, "r", content)])
    row = normalize(L.elements(L.scan_files(landed))).first()
    assert row["referencias_legislativas"] == '["a\\u001fb\\n", "\\"c\\\\"]'
    assert row["acordaos_similares"] == "[]"


def test_members_of_one_name_keep_their_own_content(spark):
    with pytest.warns(UserWarning):
        archive = _zip([("a.json", b'[{"id":"1"}]'), ("a.json", b'[{"id":"2"}]')])
    rows = _elements(spark, ("p/a.zip", archive), ("p/b.zip", b"no archive"))
    assert [(r["member_pos"], r["record"]["id"]) for r in rows] == [(0, "1"), (1, "2")]


def test_a_document_over_128_mib_is_read_whole():
    # Called without Spark: the same code runs in the tasks.
    record = b'{"id":"1","ementa":"' + b"a" * (1 << 20) + b'"}'
    content = b"[" + b",".join([record] * 135) + b"]"
    assert len(content) > 128 << 20
    rows = list(L._rows("p/1.json", content, True))
    assert rows[0][2:5] == (L.OK, True, 135) and len(rows) == 136
