import numpy as np
from pyspark.sql import functions as F

from acervo.llm.nearest_vectors import axes, nearest, turned


def _brute(vectors, queries, k):
    out = {}
    for q in queries:
        scored = [(-float(np.dot(v, vectors[q]) / np.linalg.norm(v) / np.linalg.norm(vectors[q])), i)
                  for i, v in vectors.items() if i != q]
        out[q] = [i for _, i in sorted((round(s, 12), i) for s, i in scored)[:k]]
    return out


def test_turning_keeps_lengths_and_angles():
    x = np.random.default_rng(0).normal(size=(20, 32))
    assert np.allclose(turned(x, 3) @ turned(x, 3).T, x @ x.T, atol=1e-3)
    assert (axes(x, 3, 4)[:, 0] == axes(x, 3)[:, 0]).all()


def test_finds_nearly_all_of_the_true_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(3000, 24))))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>").repartition(3)
    rows = nearest(table, F.col("vec_id") % 50 == 0).collect()
    want = _brute(vectors, range(0, 3000, 50), 5)
    found = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in want}
    assert all(len(v) == 5 for v in found.values())
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    one = next(r for r in rows if r.query_id == 50)
    a, b = vectors[50], vectors[one.vec_id]
    assert abs(one.score - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-14


def test_copies_tie_by_key_and_unusable_vectors_take_no_part(spark):
    same = [0.3, -0.1, 0.7]
    rows = [(0, same), *((i, same) for i in range(40, 0, -1)), (50, None), (51, []), (52, [0.0, 0.0, 0.0]), (53, [1.0, None, 0.0]),
            (54, [float("nan"), 1.0, 0.0]), (55, [float("inf"), 1.0, 0.0]), (None, same)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, query string")
    found = nearest(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, i, i) for i in range(1, 6)]


def test_few_rows_are_all_returned_even_opposite_ones(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [-1e200, 1e200]), (3, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [3, 2, 1]
    assert nearest(table.where("false"), F.col("vec_id") == 0).collect() == []
    alone = nearest(table.where("vec_id = 0"), F.col("vec_id") == 0)
    assert alone.collect() == []
