import collections
import math

import numpy as np
import pyarrow as pa
import pytest

from acervo.functions.text import query_tokens
from acervo.operators.neighbours import _Block, _scores, similar_within, term_weights


@pytest.mark.parametrize("block", [4096, 4])
def test_similar_decisions_equal_brute_force(spark, sf_small, block):
    table = spark.read.parquet(f"{sf_small}/acordaos.parquet").select("id", "ministro_relator", "orgao_julgador", "ementa")
    # One judge has half of all decisions; one headnote is copied and one has no word.
    table = table.selectExpr("id", "if(hash(id) % 2 = 0, 'ANA', ministro_relator) AS ministro_relator", "'T' AS orgao_julgador", "ementa").where("id < '001000200'")
    extra = [("x1", "ANA", "T", "dano moral"), ("x2", "ANA", "T", "Dano MORAL"), ("x3", "ANA", "T", "..."), ("x4", None, "T", "dano"), ("x5", "", "T", "dano")]
    table = table.unionByName(spark.createDataFrame(extra, table.schema))
    counts = {r.id: (r.ministro_relator, collections.Counter(query_tokens(r.ementa or ""))) for r in table.collect()}
    total, texts = sum(bool(c) for _, c in counts.values()), collections.Counter(t for _, c in counts.values() for t in c)
    vectors = {}
    for i, (judge, c) in counts.items():
        v = {t: n * math.log(total / texts[t]) for t, n in c.items()}
        length = math.sqrt(sum(w * w for w in v.values()))
        if judge and length:
            vectors[i] = judge, {t: w / length for t, w in v.items()}
    want = {}
    for i, (judge, v) in vectors.items():
        scored = [(-round(sum(w * u.get(t, 0) for t, w in v.items()), 9), j) for j, (other, u) in vectors.items() if other == judge and i != j]
        want[i] = sorted(s for s in scored if s[0] < 0)[:5]
    rows = similar_within(table, block=block).collect()
    got = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.id, r.position)):
        got[r.id].append((-round(r.similarity, 9), r.similar_id))
        assert r.position == len(got[r.id])
    assert dict(got) == {i: w for i, w in want.items() if w}


def test_common_and_rare_terms_add_up_to_the_whole_similarity():
    random = np.random.default_rng(3)
    dense = random.random((1100, 900)) * (random.random((1100, 900)) < 0.6 / np.arange(1, 901))  # few terms are common
    rows = [np.flatnonzero(r) for r in dense]
    table = pa.table({"id": [f"{i:04d}" for i in range(1100)], "terms": pa.array([r.tolist() for r in rows], pa.list_(pa.int64())),
                      "weights": pa.array([dense[i][r].tolist() for i, r in enumerate(rows)], pa.list_(pa.float64()))})
    left, right = _Block(table.slice(0, 600)), _Block(table.slice(600))
    for at in (0, 512):
        assert np.allclose(_scores(left, at, right), dense[at:min(at + 512, 600)] @ dense[600:].T, atol=1e-11)


def test_a_vector_is_measured_once_and_not_for_each_of_its_terms(spark):
    texts = spark.createDataFrame([("1", "dano moral"), ("2", "dano material")], "id string, ementa string")
    assert "aggregate(" not in term_weights(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert {r.id: r.weights for r in term_weights(texts).collect()} == {"1": [1.0], "2": [1.0]}
