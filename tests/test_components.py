"""Connected components of small graphs."""

from acervo.operators.components import connected_components


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + k) for k in range(1, 300)]
    edges = spark.createDataFrame(chain + star + star + [(5, 5), (2000, 2000), (None, 3)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {1000 + k: 1000 for k in range(300)}
    assert connected_components(edges.limit(0)).count() == 0
