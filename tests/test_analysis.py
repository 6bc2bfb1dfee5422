"""Near duplicates against brute force; class filling against held-out labels."""

import itertools

from pyspark.sql import functions as F

from acervo.functions.text import query_tokens
from acervo.operators.classify import labelled, overall_majority, predict, train
from acervo.operators import similarity
from acervo.operators.similarity import near_duplicates
from acervo.sources.tables import read_decisions


def _shingles(text, width=5):
    toks = query_tokens(text or "")
    return {" ".join(toks[i:i + width]) for i in range(len(toks) - width + 1)} if len(toks) >= width else None


def test_near_duplicates_match_brute_force(spark, sf_small):
    store = read_decisions(spark, sf_small)
    rows = store.select("id", "ementa").collect()
    # Made-up near copies of real headnotes: one word changed, and an exact copy.
    extra = []
    for i, r in enumerate(rows[:5]):
        words = (r["ementa"] or "").split(" ")
        if len(words) > 30:
            words[len(words) // 2] = "palavratrocada"
            extra.append((f"9{i:08d}", " ".join(words)))
            extra.append((f"8{i:08d}", r["ementa"]))
    pairs_in = [(r["id"], r["ementa"]) for r in rows] + extra
    df = spark.createDataFrame(pairs_in, "id string, ementa string")
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in near_duplicates(df).collect()}
    sets = {i: _shingles(t) for i, t in pairs_in}
    sets = {i: s for i, s in sets.items() if s}
    want = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = j
    assert want, "the test needs some true pairs"
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_only_candidates_have_their_shingle_sets_compared(spark, monkeypatch):
    made, hashed_sets = [], similarity._hashed_sets
    monkeypatch.setattr(similarity, "_hashed_sets", lambda decisions, width: made.append(decisions) or hashed_sets(decisions, width))
    words = [f"palavra{i}" for i in range(200)]
    texts = {"1": words, "2": [*words, "fim"], "3": words[::-1], "4": words[::2], "5": words[:4], "6": words}
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "id string, ementa string")
    pairs = {(r.id_a, r.id_b) for r in near_duplicates(df).collect()}
    assert pairs == {("1", "2"), ("1", "6"), ("2", "6")}
    assert [sorted(r.id for r in d.collect()) for d in made] == [sorted(texts), ["1", "2"]]


def test_class_fill_held_out_accuracy(spark, sf_small):
    rows = labelled(read_decisions(spark, sf_small)).withColumn("_r", F.rand(11))
    train_rows, held = rows.where("_r >= 0.2"), rows.where("_r < 0.2")
    preds = predict(train(train_rows), held, overall_majority(train_rows))
    joined = preds.join(held.select("id", "classe_padronizada"), "id")
    total = joined.count()
    right = joined.where(F.col("predicted_class") == F.col("classe_padronizada")).count()
    assert total > 0 and right / total >= 0.95
