"""Summaries of the whole store and of the ingest ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.operators import corpus as CO
from acervo.operators.facets import count_by, top_groups
from acervo.sources.tables import read_decisions, read_table

CORPUS_COUNT_SQL = "SELECT count(*) AS total FROM acordaos"

CORPUS_BY_BODY_SQL = "SELECT orgao_julgador, count(*) AS cnt FROM acordaos GROUP BY orgao_julgador"

CORPUS_BY_CLASS_SQL = """
SELECT sigla_classe, count(*) AS cnt FROM acordaos GROUP BY sigla_classe
ORDER BY cnt DESC, sigla_classe ASC NULLS FIRST LIMIT 20
"""

SYNC_STATUS_SQL = """
SELECT dataset, count(*) AS resources, max(downloaded_at) AS last_sync FROM sync_state GROUP BY dataset
"""

CORPUS_INFO_SQL = """
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS value, count(*) AS cnt, CAST(NULL AS TIMESTAMP) AS last_sync
FROM acordaos
UNION ALL
SELECT 'orgao_julgador', orgao_julgador, count(*), NULL FROM acordaos GROUP BY orgao_julgador
UNION ALL
SELECT * FROM (SELECT 'sigla_classe', sigla_classe, count(*) AS cnt, NULL FROM acordaos GROUP BY sigla_classe
               ORDER BY cnt DESC, sigla_classe ASC NULLS FIRST LIMIT 20)
UNION ALL
SELECT 'sync', dataset, count(*), max(downloaded_at) FROM sync_state GROUP BY dataset
"""


def corpus_count(spark, folder) -> DataFrame:
    """Number of stored decisions."""
    return read_decisions(spark, folder).select("id").agg(F.count(F.lit(1)).alias("total"))


def corpus_by_body(spark, folder) -> DataFrame:
    """Stored decisions per judging body, largest first."""
    return count_by(read_decisions(spark, folder), "orgao_julgador")


def corpus_by_class(spark, folder) -> DataFrame:
    """The 20 class codes with the most stored decisions."""
    return top_groups(read_decisions(spark, folder), "sigla_classe", 20)


def sync_status(spark, folder) -> DataFrame:
    """Per dataset in the ledger: resource count and latest load time."""
    return CO.ledger_status(read_table(spark, folder, "sync_state"))


def corpus_info(spark, folder) -> DataFrame:
    """The corpus summary: total, every body, the 20 largest classes and ledger status."""
    return CO.corpus_info(read_decisions(spark, folder), read_table(spark, folder, "sync_state"))
