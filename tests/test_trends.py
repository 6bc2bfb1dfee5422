"""Yearly use of terms, votes and the resource audit against reference SQL, and on rows made up here."""

import pytest

from acervo.operators.trends import dissent_rates, term_trends
from acervo.plans import analysis_jobs as A
from acervo.plans import catalog_jobs as C
from acervo.schema import INDEXED_FIELDS
from tests.oracle import assert_same

CASES = [(A.term_trends, A.TERM_TRENDS_SQL), (A.dissent_rates, A.DISSENT_RATES_SQL), (C.resource_audit, C.RESOURCE_AUDIT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf_small, odd_dir, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_trends_of_years_with_gaps(spark):
    rows = [("2020", "dano"), ("20200101", ""), ("2021x", "Outro"), ("2022", "DANO dano"), ("2024", "dano"), (None, "dano"), ("", "dano"), ("202", "dano")]
    table = spark.createDataFrame(rows, "data_decisao string, ementa string").selectExpr(
        "*", *[f"CAST(NULL AS string) AS {f}" for f in INDEXED_FIELDS if f != "ementa"])
    got = {(r.term, r.year): (r.decisions, r.share, r.change) for r in term_trends(table).collect()}
    assert got == {("dano", 2020): (1, 0.5, None), ("outro", 2021): (1, 1.0, 1.0), ("dano", 2022): (1, 1.0, 1.0), ("dano", 2024): (1, 1.0, None)}
    assert term_trends(table.where("false")).collect() == []


def test_the_first_sign_decides_the_vote(spark):
    texts = ["Por MAIORIA, vencido o relator; unânime no resto", "À unanimidade. Por maioria", "por - maioria", "por grande maioria", "Vencidos", "invencido", None, ""]
    table = spark.createDataFrame([("T", None, t) for t in texts] + [("", None, "x")], "orgao_julgador string, ministro_relator string, decisao string")
    assert sorted(map(tuple, dissent_rates(table).collect())) == [("", None, 1, 0, 0, None), ("T", None, 8, 1, 3, 0.75)]
