"""Place documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from a hash of the document's key and the child's
name, scaled by the child's weight, and the smallest draw wins.  So a node gets its weight's
share of the rows, and when a weight changes, rows move only between the subtree where it
changed and the others.  New shards join as regions of their own: the draws of all older
nodes stay the same, and rows move only into the new shard.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.session import stored

ROWS_PER_TASK = 1_000_000


class Leaf(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def balanced(regions: int, racks: int, shards: int) -> tuple[Leaf, ...]:
    """A tree of equal regions, racks and shards, numbered in order from 0."""
    return tuple(Leaf(f"region{r}", f"rack{k}", (r * racks + k) * shards + s)
                 for r in range(regions) for k in range(racks) for s in range(shards))


def with_new_shard(tree: tuple[Leaf, ...], weight: float = 1.0) -> tuple[Leaf, ...]:
    """The tree with one more shard, in a region of its own."""
    number = max((leaf.shard for leaf in tree), default=-1) + 1
    return *tree, Leaf(f"added{number}", "rack0", number, weight)


def _drawn(key: Column, children: Column) -> Column:
    """The child (name, weight) with the smallest weighted draw for ``key``."""
    def draw(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(1)) / F.lit(float(1 << 53) + 1)
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def shard_of(key: Column, tree: tuple[Leaf, ...]) -> Column:
    """The shard of each key; a null key is a key like any other."""
    below: dict[str, dict[str, float]] = {}
    for leaf in tree:
        rack = f"{leaf.region}/{leaf.rack}"
        for parent, child in (("", leaf.region), (leaf.region, rack), (rack, f"{rack}/{leaf.shard}")):
            own = below.setdefault(parent, {})
            own[child] = own.get(child, 0.0) + leaf.weight
    children = F.create_map(*[x for parent, own in below.items() for x in (F.lit(parent), F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")) for name, weight in own.items()]))])
    node = F.array(F.lit(""))
    for _ in range(3):
        node = F.transform(node, lambda n: _drawn(key, F.element_at(children, n)))
    return F.substring_index(F.element_at(node, 1), "/", -1).cast("int")


def placed(docs: DataFrame, tree: tuple[Leaf, ...], key: str = "doc_id", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``docs`` with shard and slot, its place in the shard from 0 on without gaps.

    Both replace columns of those names.  Shards are numbered in parts of about ``rows_per_task``
    rows, so no task sees a whole shard.  Repeated rows go to one shard and get a slot each.  Give
    narrow rows: they are shuffled and stored.
    """
    known = stored(docs.drop("slot").withColumn("shard", shard_of(F.col(key), tree)), "placed")
    parts = known.count() // (rows_per_task * len(tree)) + 1
    known = known.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), key), F.lit(max(parts, 8))))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = known.groupBy("shard", "_part").agg(F.count("*").alias("n")).select(
        "shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key)) - 1
    return known.withColumn("_within", within).join(F.broadcast(sizes), ["shard", "_part"]).withColumn(
        "slot", F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")


def shard_report(spark, folder: str) -> DataFrame:
    """The shard and slot of every document among 40 shards, and its shard after one more joins."""
    tree = balanced(2, 4, 5)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"))
    return placed(docs, tree).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
