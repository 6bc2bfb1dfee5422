"""Citation pieces, record lookups and detail views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions import citation as C
from acervo.operators import records as R
from acervo.schema import DECISION_COLUMNS
from acervo.sources.tables import read_decisions, read_table

LOOKUP_BY_ID_SQL = "SELECT v.request_id, a.* FROM view_log v JOIN acordaos a ON a.id = v.record_id"


def case_number(spark, folder) -> DataFrame:
    """Class and case number as cited, with dotted thousands."""
    return read_decisions(spark, folder).select(
        "id", C.case_number(F.col("sigla_classe"), F.col("numero_processo")).alias("case_number"))


def title_case(spark, folder) -> DataFrame:
    """Reporting judge and judging body in title case; NULL or '' gives NULL."""
    def titled(c: str):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), C.title_case(F.col(c)))

    return read_decisions(spark, folder).select(
        "id", titled("ministro_relator").alias("relator_title"), titled("orgao_julgador").alias("body_title"))


def decision_date_text(spark, folder) -> DataFrame:
    """Judgment date as the phrase 'julgado em D/M/YYYY'."""
    return read_decisions(spark, folder).select(
        "id", C.decision_date_text(F.col("data_decisao")).alias("julgado"))


def publication_extract(spark, folder) -> DataFrame:
    """Publication source and date as 'SOURCE de D/M/YYYY'."""
    return read_decisions(spark, folder).select(
        "id", C.publication_text(F.col("data_publicacao")).alias("publicacao"))


def citation(spark, folder) -> DataFrame:
    """The legal citation string of every stored decision."""
    return read_decisions(spark, folder).select("id", C.citation_of_row().alias("citation"))


def lookup_by_id(spark, folder) -> DataFrame:
    """The stored decision for each record-view request, by exact id."""
    return R.lookup_by_id(read_table(spark, folder, "view_log"), read_decisions(spark, folder))


def record_detail(spark, folder) -> DataFrame:
    """Detail view of every stored decision."""
    return R.record_detail(read_decisions(spark, folder))


def record_view(spark, folder) -> DataFrame:
    """For each view request: found, title and citation."""
    return R.record_view(read_table(spark, folder, "view_log"), read_decisions(spark, folder))


__all__ = ["case_number", "title_case", "decision_date_text", "publication_extract", "citation",
           "lookup_by_id", "record_detail", "record_view", "DECISION_COLUMNS"]
