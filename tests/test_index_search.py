"""Searching stored index tables gives the same results as searching the text."""

import tempfile

import pytest

from acervo.operators import index as IX
from acervo.operators import search as S
from acervo.sources.tables import read_decisions


@pytest.fixture(scope="module")
def searcher(spark, sf_small):
    store = read_decisions(spark, sf_small)
    out = tempfile.mkdtemp(prefix="acervo-index-test-")
    paths = IX.write_index(IX.postings(store), IX.doc_lengths(store), f"{out}/index", IX.doc_info(store))
    return S.IndexSearcher(spark.read.parquet(paths["postings"]), spark.read.parquet(paths["doc_info"])), store


QUERIES = [
    lambda: S.all_of("dano", "moral"),
    lambda: S.phrase("dano moral") | S.prefix("consumi"),
    lambda: S.any_of("dano", "lucro") - S.term("moral"),
    lambda: S.term("moral", fields=["ementa"]),
    lambda: S.near("dano", "moral", distance=3),
    lambda: S.initial("dano"),
]


@pytest.mark.parametrize("make", QUERIES)
def test_same_ranks_as_text_search(searcher, make):
    idx, store = searcher
    from_index = {r["id"]: r["rank"] for r in idx.ranked(make()).collect()}
    from_text = {r["id"]: r["rank"] for r in S.ranked_matches(store, make(), keep=("id",)).collect()}
    assert set(from_index) == set(from_text)
    for k, v in from_text.items():
        assert from_index[k] == pytest.approx(v, abs=1e-9)


def test_filters(searcher):
    idx, store = searcher
    a = sorted(r["id"] for r in idx.matches(S.all_of("dano", "moral"), klass="resp", since="20230101").collect())
    b = sorted(r["id"] for r in S.matches(store, S.all_of("dano", "moral"), klass="resp", since="20230101",
                                          keep=("id",)).collect())
    assert a == b
