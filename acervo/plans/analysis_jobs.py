"""Analyses over the store: similar decisions, standardised classes, precedents and cited statutes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acervo.operators import trends
from acervo.operators.classify import fill_standard_class
from acervo.operators.graph import citation_rank, connected_clusters
from acervo.operators.neighbours import similar_within
from acervo.operators.precedents import cited_cases, cited_together
from acervo.operators.similarity import near_duplicates
from acervo.operators.statutes import statute_counts
from acervo.plans.search_sql import _TOKENS
from acervo.sources.tables import read_decisions, read_table

TERM_TRENDS_SQL = _TOKENS + """,
dated AS (SELECT id, CAST(left(data_decisao, 4) AS INTEGER) AS year FROM acordaos WHERE regexp_matches(data_decisao, '^[0-9]{4}')),
totals AS (SELECT year, count(*) AS total FROM dated GROUP BY year),
shares AS (SELECT term, year, count(DISTINCT id) AS decisions, count(DISTINCT id) / any_value(total) AS share
           FROM toks JOIN dated USING (id) JOIN totals USING (year) GROUP BY term, year)
SELECT s.term, s.year, s.decisions, s.share, CASE WHEN t.year IS NOT NULL THEN s.share - coalesce(b.share, 0) END AS change
FROM shares s LEFT JOIN totals t ON t.year = s.year - 1 LEFT JOIN shares b ON b.term = s.term AND b.year = s.year - 1
"""

DISSENT_RATES_SQL = _TOKENS + """,
signs AS (
  SELECT a.id, a.pos, a.term LIKE 'unanim%' AS unanimous FROM toks a LEFT JOIN toks b ON b.id = a.id AND b.field = a.field AND b.pos = a.pos + 1
  WHERE a.field = 'decisao' AND (a.term LIKE 'unanim%' OR a.term LIKE 'vencid%' OR (a.term = 'por' AND b.term = 'maioria'))),
votes AS (SELECT id, arg_min(unanimous, pos) AS unanimous FROM signs GROUP BY id)
SELECT orgao_julgador, ministro_relator, count(*) AS decisions, count(*) FILTER (unanimous) AS unanimous,
       count(*) FILTER (NOT unanimous) AS majority, count(*) FILTER (NOT unanimous) / nullif(count(unanimous), 0) AS majority_share
FROM acordaos LEFT JOIN votes USING (id) GROUP BY orgao_julgador, ministro_relator
"""


def near_duplicate_ementas(spark, folder, threshold: float = 0.8) -> DataFrame:
    """Pairs of decisions whose headnotes share at least ``threshold`` of their 5-token shingles."""
    return near_duplicates(read_decisions(spark, folder), threshold)


def standard_class_fill(spark, folder) -> DataFrame:
    """Predicted standardised class for decisions stored without one."""
    return fill_standard_class(read_decisions(spark, folder))


def similar_case_clusters(spark, folder) -> DataFrame:
    """Clusters of stored decisions connected through their similar-case lists."""
    return connected_clusters(read_decisions(spark, folder))


def similar_case_rank(spark, folder) -> DataFrame:
    """Stored decisions with how often they are listed as similar and their transitive (PageRank) score."""
    return citation_rank(read_decisions(spark, folder))


def similar_cases(spark, folder) -> DataFrame:
    """The five decisions of the same judge and judging body whose headnotes are most similar, for every decision."""
    return similar_within(read_decisions(spark, folder))


def leading_precedents(spark, folder) -> DataFrame:
    """Cases ranked by how many decisions cite them."""
    return cited_cases(read_table(spark, folder, "linked_decisions"))


def cited_statutes(spark, folder) -> DataFrame:
    """How many decisions apply each article of each statute."""
    return statute_counts(read_decisions(spark, folder))


def related_precedents(spark, folder) -> DataFrame:
    """The five cases most closely cited together with each cited case."""
    return cited_together(read_table(spark, folder, "linked_decisions"))


def term_trends(spark, folder) -> DataFrame:
    """The share of each year's decisions that hold a term, and its change from the year before."""
    return trends.term_trends(read_decisions(spark, folder))


def dissent_rates(spark, folder) -> DataFrame:
    """Unanimous and majority decisions of each reporting judge in each judging body."""
    return trends.dissent_rates(read_decisions(spark, folder))
