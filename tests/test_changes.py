"""What a sync changes, against its result; the rows are made up."""

from acervo.operators.changes import store_changes
from acervo.schema import DECISION_COLUMNS, DECISION_SCHEMA


def _row(**values):
    return tuple(values.get(c) for c in DECISION_COLUMNS)


def test_null_empty_and_case_differ_and_a_change_taken_back_is_none(spark):
    store = spark.createDataFrame([_row(id="1", ementa="a", notas=""), _row(id="2", ementa="b"), _row(id="3", tema="7")], DECISION_SCHEMA)
    batch = [(_row(id="1", ementa="A"), 1), (_row(id="2", ementa="x"), 1), (_row(id="2", ementa="b"), 2), (_row(id="4"), 1), (_row(id="4"), 2), (_row(id="01", ementa="a"), 1)]
    records = spark.createDataFrame([(*r, at) for r, at in batch], ", ".join(f"{c} string" for c in DECISION_COLUMNS) + ", at int")
    got = {r.id: tuple(r)[1:] for r in store_changes(store, records, ["at"]).collect()}
    assert got == {"1": (1, "changed", ["ementa", "notas"]), "2": (2, "same", []), "4": (2, "new", []), "01": (1, "new", [])}
