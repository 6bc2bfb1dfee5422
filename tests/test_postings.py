"""Postings are finished in the task that reads a decision, and stored in the order of their terms."""

from collections import defaultdict

from acervo.functions.text import query_tokens
from acervo.operators import index as IX
from acervo.schema import INDEXED_FIELDS
from acervo.session import new_run_dir
from tests.corpus import small_corpus


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def _expected(decisions):
    found = defaultdict(list)
    for row in decisions.collect():
        for field in INDEXED_FIELDS:
            for at, term in enumerate(query_tokens(row[field] or "")):
                found[term, row["id"], field].append(at)
    return sorted((*key, at) for key, at in found.items())


def test_postings_need_no_shuffle_and_their_order_needs_one(spark):
    corpus = small_corpus(spark)
    assert _exchanges(IX.postings(corpus)) == 0
    assert _exchanges(IX.postings_by_term(corpus)) == 1


def test_stored_postings_hold_every_position_in_the_order_of_terms(spark):
    corpus = small_corpus(spark).replace({"Lucro cessante.": "Dano, dano e lucro: dano."}, subset="ementa").repartition(3)
    rows = [tuple(r) for r in IX.postings_by_term(corpus).collect()]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert sorted(rows) == _expected(corpus) and ("dano", "5", "ementa", [0, 1, 4]) in rows
    assert sorted(tuple(r) for r in IX.postings(corpus).collect()) == _expected(corpus)
    assert IX.postings_by_term(corpus.limit(0)).isEmpty()


def test_postings_are_ordered_within_tasks_without_a_shuffle(spark):
    corpus = small_corpus(spark).coalesce(1)
    assert _exchanges(IX.postings_by_task(small_corpus(spark))) == 0
    rows = [tuple(r) for r in IX.postings_by_task(corpus).collect()]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows) and sorted(rows) == _expected(corpus)


def test_an_index_made_from_text_equals_one_made_from_postings(spark):
    corpus, out = small_corpus(spark), new_run_dir(spark, "index-test")
    made = IX.index_decisions(corpus, f"{out}/text", with_info=True)
    from_postings = IX.write_index(IX.postings(corpus), IX.doc_lengths(corpus), f"{out}/postings", IX.doc_info(corpus))
    for name, path in made.items():
        assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, spark.read.parquet(from_postings[name]).collect()))
