import itertools

import pytest
from acervo.operators import search as S
from acervo.schema import DECISION_COLUMNS
from acervo.sources.tables import read_decisions
from tests.corpus import small_corpus


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.fixture(scope="module")
def corpus(spark):
    return small_corpus(spark).cache()


@pytest.mark.parametrize(
    "query,expected",
    [
        (lambda: S.all_of("dano", "moral"), ["1", "2", "3"]),
        (lambda: S.phrase("dano moral"), ["1", "2"]),
        (lambda: S.any_of("dano", "lucro"), ["1", "2", "3", "5"]),
        (lambda: S.term("dano") - S.term("material"), ["1", "3"]),
        (lambda: S.any_of("dano", "lucro") - S.term("moral"), ["5"]),
        (lambda: S.prefix("consumi"), ["4"]),
        (lambda: S.term("acao"), ["1", "4"]),
        (lambda: S.term("ação"), ["1", "4"]),
        (lambda: S.term("AÇÃO"), ["1", "4"]),
        (lambda: S.term("moral", fields=["ementa"]), ["1", "2"]),
        (lambda: S.initial("dano"), ["1", "2"]),
        (lambda: S.near("civil", "dano", distance=3), ["1"]),
        (lambda: S.near("civil", "dano", distance=2), []),
    ],
)
def test_match_table(corpus, query, expected):
    assert ids(S.matches(corpus, query())) == expected


def test_filters(corpus):
    assert ids(S.matches(corpus, S.term("dano"), klass="resp")) == ["1", "2"]
    assert ids(S.matches(corpus, S.term("dano"), judge="joÃo")) == ["2", "3"]
    assert ids(S.matches(corpus, S.term("dano"), judge="joão")) == []
    assert ids(S.matches(corpus, S.term("dano"), since="20230101")) == ["1", "2"]


def test_bm25_values(corpus):
    got = {r["id"]: r["rank"] for r in S.ranked_matches(corpus, S.term("acao")).collect()}
    assert got["4"] == pytest.approx(-0.551404, abs=1e-6)
    assert got["1"] == pytest.approx(-0.480084, abs=1e-6)


def test_filters_do_not_change_scores(corpus):
    q = S.term("dano")
    full = {r["id"]: r["rank"] for r in S.ranked_matches(corpus, q).collect()}
    part = {r["id"]: r["rank"] for r in S.ranked_matches(corpus, S.term("dano"), since="20230101").collect()}
    assert part == {k: full[k] for k in part}


def test_phrase_subset_of_and_subset_of_or(corpus):
    ph = set(ids(S.matches(corpus, S.phrase("dano moral"))))
    an = set(ids(S.matches(corpus, S.all_of("dano", "moral"))))
    orr = set(ids(S.matches(corpus, S.any_of("dano", "moral"))))
    assert ph <= an <= orr


def test_rejects_search_without_positive_operand(corpus):
    with pytest.raises(ValueError):
        S.matches(corpus, S.And([]) - S.term("dano"))


def test_search_sees_added_files(spark, sf_tiny, tmp_path):
    """A file added to the table's folder counts from the next search on, and no search leaves a cached table."""
    store = read_decisions(spark, sf_tiny).select(*DECISION_COLUMNS)
    path, kept = str(tmp_path / "acordaos.parquet"), spark.sparkContext._jsc.getPersistentRDDs().size()
    for copies in (1, 2):
        store.coalesce(1).write.mode("append").parquet(path)
        found = S.ranked_matches(read_decisions(spark, str(tmp_path)), S.term("dano")).count()
        assert found == copies * S.matches(store, S.term("dano")).count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def _texts(spark, *headnotes):
    rows = [tuple(str(i) if c == "id" else h if c == "ementa" else None for c in DECISION_COLUMNS)
            for i, h in enumerate(headnotes, 1)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DECISION_COLUMNS))


def test_three_phrases_lie_in_one_window_in_any_order(spark):
    store = _texts(spark,
                   "aaa x bbb x ccc",          # two words between aaa and the start of ccc besides bbb
                   "bbb x x x aaa x x x ccc",  # each pair of neighbours is near, but not all three
                   "ccc aaa bbb",
                   "aaa bbb x x x x x x ccc aaa x x bbb")
    for words in itertools.permutations(["aaa", "bbb", "ccc"]):
        assert ids(S.matches(store, S.near(*words, distance=3))) == ["1", "3", "4"]
        assert ids(S.matches(store, S.near(*words, distance=2))) == ["3"]
