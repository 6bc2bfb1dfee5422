"""Citation columns against citations written out by hand."""

import pytest
from pyspark.sql import functions as F

from acervo.functions import citation as C
from acervo.sources.tables import read_decisions


COLS = ("sigla_classe", "numero_processo", "ministro_relator", "orgao_julgador", "data_decisao", "data_publicacao")

# Made-up rows with the awkward cases, each with its citation written out by hand.
CITED = [
    (("REsp", "001234567", "JOÃO D'ÁVILA", "TERCEIRA TURMA", "20240305", "DJE DATA:08/03/2024"),
     "(STJ., REsp n. 1.234.567, relator Ministro João D'Ávila, Terceira Turma, julgado em 5/3/2024, DJE de 8/3/2024)."),
    (("HC", "12-A", None, "", "2024", "sem data"), "(STJ., HC n. 12-A)."),
    (("", "99", None, None, "20231345", None), "(STJ., julgado em 45/13/2023)."),
    ((None, None, None, None, None, None), "(STJ.)."),
    (("REsp", "100", "raul x (desembargador convocado do tj/rs)", "Quarta Turma", None, "DJ DATA:01/02/2003 PG:1\nREPDJE DATA: x"),
     "(STJ., REsp n. 100, relator Ministro Raul X (Desembargador Convocado Do Tj/Rs), Quarta Turma, DJ de 1/2/2003)."),
    (("A", "+007", "ÁÉ", "y", "2024aa01", "DJ DATA:1/02/2003"), "(STJ., A n. 7, relator Ministro Áé, Y)."),
]


def test_citations(spark):
    df = spark.createDataFrame([row for row, _ in CITED], ", ".join(f"{c} string" for c in COLS))
    assert [r[0] for r in df.select(C.citation_of_row()).collect()] == [text for _, text in CITED]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_every_decision_has_a_citation(spark, request, folder):
    rows = read_decisions(spark, request.getfixturevalue(folder)).select(C.citation_of_row().alias("c"))
    assert rows.where(~F.col("c").rlike(r"(?s)^\(STJ\..*\)\.$") | F.col("c").isNull()).count() == 0


def test_title_case_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("TJ/RS",)], "s string")
    got = [r[0] for r in df.select(C.title_case(F.col("s"))).collect()]
    assert got == [None, "", "Tj/Rs"]
