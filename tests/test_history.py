"""Versions of decisions; all records are made up."""

import datetime as dt

from acervo.operators.history import as_of, decision_versions
from acervo.schema import DECISION_COLUMNS, DECISION_SCHEMA


def _day(n):
    return dt.datetime(2026, 1, n)


def _row(**values):
    return tuple(values.get(c) for c in DECISION_COLUMNS)


def _records(spark, *records):
    """Records from (day, path, position, row)."""
    schema = ", ".join(f"{c} string" for c in DECISION_COLUMNS) + ", modified_at timestamp, path string, _member int, element_pos int"
    return spark.createDataFrame([(*row, _day(day), path, 0, at) for day, path, at, row in records], schema)


def test_versions_begin_where_the_content_changes(spark):
    store = spark.createDataFrame([_row(id="1", ementa="a"), _row(id="2", ementa="b")], DECISION_SCHEMA)
    records = _records(spark,
                       (3, "a", 0, _row(id="1", ementa="a")), (1, "z", 0, _row(id="1", ementa="a")),  # as stored
                       (4, "b", 0, _row(id="1", ementa="A")), (4, "b", 1, _row(id="1", ementa="c")),  # only the last of a time counts
                       (5, "a", 0, _row(id="1", ementa="a")),  # a content that returns
                       (2, "a", 0, _row(id="2", ementa="b", notas="")), (2, "a", 0, _row(id="02", ementa="b")))
    versions = decision_versions(store, records)
    got = sorted((r.id, r.version, r.ementa, r.notas, r.valid_from, r.valid_to) for r in versions.collect())
    assert got == [("02", 1, "b", None, _day(2), None),
                   ("1", 1, "a", None, None, _day(4)), ("1", 2, "c", None, _day(4), _day(5)), ("1", 3, "a", None, _day(5), None),
                   ("2", 1, "b", None, None, _day(2)), ("2", 2, "b", "", _day(2), None)]
    assert {r.id: r.ementa for r in as_of(versions, _day(4)).collect()} == {"1": "c", "2": "b", "02": "b"}
    assert as_of(versions, _day(1)).count() == 2
    assert decision_versions(store, records.where("false")).count() == 2
