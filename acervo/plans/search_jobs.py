"""Search jobs over the stored decisions: matching, ranking, listings, facets.

All of them read only ``acordaos``; searching tokenizes the six searchable
fields on the fly, keeps only the query's units per decision (a map-side
projection) and never shuffles the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.notation import parse
from acervo.operators import facets as FC
from acervo.operators import search as S
from acervo.schema import DECISION_COLUMNS
from acervo.sources.tables import read_decisions


def _ids(spark: SparkSession, folder: str, query: S.Query) -> DataFrame:
    return S.matches(read_decisions(spark, folder), query, keep=("id",))


def _ranks(spark: SparkSession, folder: str, query: S.Query, **filters) -> DataFrame:
    return S.ranked_matches(read_decisions(spark, folder), query, keep=("id",), **filters).select("id", "rank")


# --- matching ----------------------------------------------------------------

def match_term(spark, folder, word: str = "Ação") -> DataFrame:
    """Decisions containing one word in any searchable field, ignoring accents and case."""
    return _ids(spark, folder, S.term(word))


def match_and(spark, folder, words=("dano", "moral")) -> DataFrame:
    """Decisions containing every word, each in any searchable field."""
    return _ids(spark, folder, S.all_of(*words))


def match_or(spark, folder, words=("dano", "lucro")) -> DataFrame:
    """Decisions containing at least one of the words."""
    return _ids(spark, folder, S.any_of(*words))


def match_not(spark, folder, include: str = "dano", exclude: str = "material") -> DataFrame:
    """Decisions containing one word and not the other anywhere."""
    return _ids(spark, folder, S.term(include) - S.term(exclude))


def match_phrase(spark, folder, text: str = "dano moral") -> DataFrame:
    """Decisions in which the words occur consecutively inside one field."""
    return _ids(spark, folder, S.phrase(text))


def match_prefix(spark, folder, stem: str = "consumi") -> DataFrame:
    """Decisions containing a token that starts with the prefix."""
    return _ids(spark, folder, S.prefix(stem))


def match_nested(spark, folder) -> DataFrame:
    """Decisions matching ``(dano OR lucro) NOT moral``."""
    return _ids(spark, folder, S.any_of("dano", "lucro") - S.term("moral"))


def match_fields(spark, folder, word: str = "moral", fields=("ementa",)) -> DataFrame:
    """Decisions containing the word within the chosen fields only."""
    return _ids(spark, folder, S.term(word, fields=fields))


def match_near(spark, folder, words=("civil", "dano"), distance: int = 3) -> DataFrame:
    """Decisions with the two words at most ``distance`` tokens apart in one field, either order."""
    return _ids(spark, folder, S.near(*words, distance=distance))


def match_initial(spark, folder, word: str = "dano") -> DataFrame:
    """Decisions in which some searchable field begins with the word."""
    return _ids(spark, folder, S.initial(word))


# --- ranking -------------------------------------------------------------------

def bm25_score(spark, folder, words=("dano", "moral")) -> DataFrame:
    """BM25 rank of every decision containing all the words."""
    return _ranks(spark, folder, S.all_of(*words))


def bm25_phrase_score(spark, folder) -> DataFrame:
    """BM25 rank for ``"dano moral" OR consumi*``; the phrase and the prefix are one unit each."""
    return _ranks(spark, folder, S.phrase("dano moral") | S.prefix("consumi"))


def bm25_field_score(spark, folder, word: str = "moral", fields=("ementa",)) -> DataFrame:
    """BM25 rank for a word limited to some fields: field-limited counts, full document length."""
    return _ranks(spark, folder, S.term(word, fields=fields))


def bm25_near_score(spark, folder, words=("dano", "moral"), distance: int = 3) -> DataFrame:
    """BM25 rank for a proximity group; only occurrences within the distance count."""
    return _ranks(spark, folder, S.near(*words, distance=distance))


def search_by_relevance(spark, folder, words=("dano", "moral"), limit: int = 20, **filters) -> DataFrame:
    """The ``limit`` best-ranked decisions for the words, all stored columns and ``rank``."""
    ranked = S.ranked_matches(read_decisions(spark, folder), S.all_of(*words), **filters)
    return S.top_by_relevance(ranked, limit)


def filtered_relevance_search(spark, folder) -> DataFrame:
    """The 20 most relevant decisions for ``dano moral`` of class REsp decided since 2023-01-01."""
    return search_by_relevance(spark, folder, ("dano", "moral"), 20, klass="REsp", since="20230101")


def search_by_date(spark, folder, words=("dano", "moral"), limit: int = 20, **filters) -> DataFrame:
    """The default search: newest ``limit`` matches first, still carrying ``rank``."""
    ranked = S.ranked_matches(read_decisions(spark, folder), S.all_of(*words), **filters)
    return S.top_by_date(ranked, limit)


def typed_search(spark, folder, text: str = 'ementa : ("dano moral" OR consumi*) NOT material', judge: str | None = None,
                 klass: str | None = "resp", since: str | None = "2015", order: str = "data", limit: int = 20) -> DataFrame:
    """One search as a user types it, with filters, order and limit: full records with their rank.

    ``order`` "data" puts the newest first, anything else the most relevant.  A text that is
    not valid notation raises ``NotationError``.
    """
    found = S.ranked_matches(read_decisions(spark, folder), parse(text), judge=judge, klass=klass, since=since)
    return (S.top_by_date if order == "data" else S.top_by_relevance)(found, limit)


def result_listing(spark, folder, words=("dano", "moral"), limit: int = 20) -> DataFrame:
    """The result list of the default search: position from 1 and the shown columns."""
    keep = ("id", "sigla_classe", "ministro_relator", "data_decisao", "ementa")
    hits = S.matches(read_decisions(spark, folder), S.all_of(*words), keep=keep)
    top = S.top_by_date(hits, limit)
    # The window runs over at most ``limit`` rows that are already in one partition.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("data_decisao").desc_nulls_last(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "sigla_classe",
                      "ministro_relator", "data_decisao", F.coalesce(F.col("ementa"), F.lit("")).alias("ementa"))


def join_hits(spark, folder, words=("dano", "moral")) -> DataFrame:
    """Every matching decision with all 22 stored columns."""
    return S.matches(read_decisions(spark, folder), S.all_of(*words))


# --- counting ------------------------------------------------------------------

def _facet_input(spark, folder, words, **filters) -> DataFrame:
    keep = ("id", FC.BODY, FC.CLASS, FC.JUDGE, "data_decisao")
    return S.matches(read_decisions(spark, folder), S.all_of(*words), keep=keep, **filters)


def match_count(spark, folder, words=("dano", "moral"), klass="resp", since="20230101") -> DataFrame:
    """Number of decisions matching the words under class and start-date filters."""
    return FC.total_count(_facet_input(spark, folder, words, klass=klass, since=since))


def facet_body(spark, folder, words=("dano", "moral")) -> DataFrame:
    """Matches per judging body, all bodies, largest first."""
    return FC.count_by(_facet_input(spark, folder, words), FC.BODY)


def facet_class(spark, folder, words=("dano", "moral")) -> DataFrame:
    """The ten classes with most matches."""
    return FC.top_groups(_facet_input(spark, folder, words), FC.CLASS, 10)


def facet_judge(spark, folder, words=("dano", "moral")) -> DataFrame:
    """The ten reporting judges with most matches."""
    return FC.top_groups(_facet_input(spark, folder, words), FC.JUDGE, 10)


def facet_year(spark, folder, words=("dano", "moral")) -> DataFrame:
    """Matches per judgment year for the 15 latest years present."""
    return FC.latest_years(_facet_input(spark, folder, words), 15)


def facet_share(spark, folder, words=("dano", "moral")) -> DataFrame:
    """Each body's share of the matches, as the statistics view prints it."""
    table = search_stats(spark, folder, words, klass=None)
    return table.where(F.col("facet") == FC.BODY).select(
        F.col("value").alias(FC.BODY), "cnt", "pct")


def search_stats(spark, folder, words=("dano", "moral"), klass="REsp", judge=None, since=None) -> DataFrame:
    """The statistics view of one filtered search: total and four facets with shares."""
    return FC.facet_table(_facet_input(spark, folder, words, klass=klass, judge=judge, since=since))


def approx_facet_counts(spark, folder, word: str = "recurso") -> DataFrame:
    """Per-judge match counts for a broad search.

    The counts are exact: a grouped count with map-side partial aggregation
    costs no more than a sketch here, and exact values are within any error
    bound.
    """
    hits = _facet_input(spark, folder, (word,))
    return hits.groupBy(FC.JUDGE).agg(F.count(F.lit(1)).cast("double").alias("cnt_estimate"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F", "FC", "S",
                                                                     "DECISION_COLUMNS", "read_decisions",
                                                                     "annotations")]
