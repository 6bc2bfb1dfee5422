"""Connected components of an undirected graph given as an edge table.

Alternates two steps that only ever re-hang an edge on a smaller neighbour: each
node links its larger neighbours to the smallest node it knows, then its smaller
ones.  Every component ends as a star around its smallest node, after a number of
passes that grows with the logarithm of the longest chain, not with its length.
A pass keeps at most as many edges as it got, and a node with very many neighbours
is reduced by partial ``min`` aggregates before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.session import stored


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` have a > b: every a keeps its smallest b, and that b takes over the others."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has columns a and b of one ordered type; direction, repeats and loops do not
    matter, and an edge with a null end is left out.  ``component`` is the smallest node.
    An empty table gives an empty one.
    """
    current = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "edges")
    before = None
    while True:
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or state[0] == 0:
            break
        before = state
        current = stored(_hang_smaller(_hang_larger(current)), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
