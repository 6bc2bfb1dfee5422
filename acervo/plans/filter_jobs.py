"""Metadata filters over the stored decisions (judge, class, start date)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acervo.functions.filters import decision_filter
from acervo.sources.tables import read_decisions

# LIKE with ASCII-only case folding: both sides go through translate(A-Z -> a-z).
FILTER_JUDGE_SQL = "SELECT id FROM acordaos WHERE translate(ministro_relator, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%maria%'"
FILTER_CLASS_SQL = "SELECT id FROM acordaos WHERE translate(sigla_classe, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%resp%'"
FILTER_SINCE_SQL = "SELECT id FROM acordaos WHERE data_decisao >= '2023'"
FILTER_COMBINED_SQL = """
SELECT id FROM acordaos
WHERE translate(ministro_relator, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%maria%'
  AND translate(sigla_classe, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%resp%'
  AND data_decisao >= '20230101'
"""


def _ids(spark, folder, **filters) -> DataFrame:
    cond = decision_filter(**filters)
    df = read_decisions(spark, folder)
    return (df.where(cond) if cond is not None else df).select("id")


def filter_judge(spark, folder, judge: str = "maria") -> DataFrame:
    """Decisions whose reporting judge contains the text, ignoring ASCII case only."""
    return _ids(spark, folder, judge=judge)


def filter_class(spark, folder, klass: str = "resp") -> DataFrame:
    """Decisions whose class code contains the text, ignoring ASCII case only."""
    return _ids(spark, folder, klass=klass)


def filter_since(spark, folder, since: str = "2023") -> DataFrame:
    """Decisions judged on or after the bound, compared as text."""
    return _ids(spark, folder, since=since)


def filter_combined(spark, folder, judge: str | None = "maria", klass: str | None = "REsp",
                    since: str | None = "20230101") -> DataFrame:
    """All set filters together; an unset one keeps everything."""
    return _ids(spark, folder, judge=judge, klass=klass, since=since)
