"""Search jobs against reference SQL run by DuckDB over the same tables."""

import pytest

from acervo.plans import search_jobs as J
from acervo.plans import search_sql as Q
from tests.oracle import assert_same

CASES = [
    (J.match_term, Q.MATCH_TERM_SQL), (J.match_and, Q.MATCH_AND_SQL), (J.match_or, Q.MATCH_OR_SQL),
    (J.match_not, Q.MATCH_NOT_SQL), (J.match_nested, Q.MATCH_NESTED_SQL), (J.match_prefix, Q.MATCH_PREFIX_SQL),
    (J.match_fields, Q.MATCH_FIELDS_SQL), (J.match_initial, Q.MATCH_INITIAL_SQL),
    (J.match_phrase, Q.MATCH_PHRASE_SQL), (J.match_near, Q.MATCH_NEAR_SQL), (J.join_hits, Q.JOIN_HITS_SQL),
    (J.bm25_score, Q.BM25_SCORE_SQL), (J.bm25_field_score, Q.BM25_FIELD_SCORE_SQL),
    (J.bm25_phrase_score, Q.BM25_PHRASE_SCORE_SQL), (J.search_by_relevance, Q.SEARCH_BY_RELEVANCE_SQL),
    (J.filtered_relevance_search, Q.FILTERED_RELEVANCE_SEARCH_SQL), (J.search_by_date, Q.SEARCH_BY_DATE_SQL),
    (J.result_listing, Q.RESULT_LISTING_SQL), (J.match_count, Q.MATCH_COUNT_SQL),
    (J.facet_body, Q.FACET_BODY_SQL), (J.facet_class, Q.FACET_CLASS_SQL), (J.facet_judge, Q.FACET_JUDGE_SQL),
    (J.facet_year, Q.FACET_YEAR_SQL), (J.facet_share, Q.FACET_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_against_reference_sql(spark, sf_small, odd_dir, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)
