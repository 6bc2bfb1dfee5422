"""A Merkle tree over the rows of a dataset, with a proof of membership for every row.

Each row has a digest, the leaf.  In every group leaves are ranked by key, and runs of neighbours are
hashed together level by level until one node remains; the nodes of all groups, in group order, make
one more tree, whose root names the dataset.

A node carries the interval of leaf ranks that it covers.  What lies in its parent's interval and
not in its own are its siblings, whose digests prove it.  The tree is built in bands of several
levels, so that a task holds one small subtree at a time and a billion rows take three passes.
Leaves find their ancestors among the tops of lower bands by containment: both sides are joined
on the band's interval length, which only one interval of a band can satisfy.

Texts are hashed where they are read; only digests are shuffled.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.session import sent_if_small, stored

RUN = 2
_BAND_LEVELS = 12
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of the columns in order: '-' for a null, else length in bytes, ':' and the value."""
    parts = []
    for c in columns:
        value = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` (group_key, ...) with ``lo``, the row's place in its group from 0, without a task that sees a whole group."""
    spread = leaves.repartitionByRange("group_key", *order).sortWithinPartitions("group_key", *order)
    # The upper bits of this number are the partition, the lower ones the place in it.
    placed = stored(spread.withColumn("at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("at", 33)
    pieces = placed.groupBy("group_key", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("group_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(pieces.select("group_key", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")), "offsets")
    return placed.withColumn("part", part).join(sent_if_small(offsets), ["group_key", "part"]).withColumn(
        "lo", F.col("at") + F.col("shift")).drop("at", "part", "shift")


Interval = tuple[int, int, str]


def subtree(leaves: list[Interval], run: int, levels: int | None = None) -> tuple[Interval, list[list[tuple[str, str]]]]:
    """The top node over neighbouring nodes (lo, hi, digest), and each one's siblings by level, left and right of it.

    Has exactly ``levels`` levels above the leaves, or as many as it takes to come to one node.
    """
    rows, parents = [leaves], []
    while len(rows[-1]) > 1 if levels is None else len(parents) < levels:
        below = rows[-1]
        runs = [below[i:i + run] for i in range(0, len(below), run)]
        rows.append([(r[0][0], r[-1][1], hashlib.sha256("".join(d for _, _, d in r).encode()).hexdigest()) for r in runs])
        parents.append(runs)
    paths: list[list[tuple[str, str]]] = [[]]
    for runs in reversed(parents):
        paths = [[("".join(d for _, hi, d in inside if hi <= own[0]), "".join(d for lo, _, d in inside if lo >= own[1])), *above]
                 for inside, above in zip(runs, paths) for own in inside]
    return rows[-1][0], paths


def _band(nodes: DataFrame, sizes: DataFrame, length: int, run: int) -> DataFrame:
    """(group_key, lo, hi, digest, path, top_lo, top_hi, top): each node with its siblings up to the top of its band.

    A top covers ``length`` leaves.  In a group of no more it is the last node, and the band ends with it.
    """
    schema = f"group_key string, lo long, hi long, digest string, path {_PATH}, top_lo long, top_hi long, top string"
    path_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("lo")
        levels = _BAND_LEVELS if table["size"][0].as_py() > length else None
        top, paths = subtree(list(zip(*(table[c].to_pylist() for c in ("lo", "hi", "digest")))), run, levels)
        out = table.select(["group_key", "lo", "hi", "digest"])
        out = out.append_column("path", pa.array([[{"left": a, "right": b} for a, b in p] for p in paths], path_type))
        for name, value, kind in zip(("top_lo", "top_hi", "top"), top, (pa.int64(), pa.int64(), pa.string())):
            out = out.append_column(name, pa.array([value] * len(out), kind))
        return out

    return nodes.join(sizes, "group_key").withColumn("bucket", F.expr(f"lo div {length}")).groupBy("group_key", "bucket").applyInArrow(build, schema)


def proved(leaves: DataFrame, run: int = RUN) -> DataFrame:
    """``leaves`` (group_key, lo, digest, ...) with the group's root as ``top`` and the siblings up to it as ``path``."""
    if run < 2:
        raise ValueError("a node needs a run of at least two")
    sizes = stored(leaves.groupBy("group_key").agg(F.count("*").alias("size")), "sizes")
    largest, sizes = sizes.agg(F.max("size")).first()[0] or 0, sent_if_small(sizes)
    step = length = run ** _BAND_LEVELS
    nodes = leaves.select("group_key", "lo", (F.col("lo") + 1).alias("hi"), "digest")
    band = stored(_band(nodes, sizes, length, run), "band")
    out = leaves.drop("digest").join(band.drop("hi", "top_lo", "top_hi"), ["group_key", "lo"])
    while length < largest:
        tops = band.where("lo = top_lo").select("group_key", "lo", F.col("top_hi").alias("hi"), F.col("top").alias("digest"))
        band = stored(_band(tops.join(sizes, "group_key").where(F.col("size") > length).drop("size"), sizes, length * step, run), "band")
        bucket = F.expr(f"lo div {length}").alias("bucket")
        above = band.select("group_key", bucket, F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("path").alias("more"), F.col("top").alias("higher"))
        out = out.withColumn("bucket", bucket).join(sent_if_small(above, 20_000), ["group_key", "bucket"], "left")
        inside = F.col("lo").between(F.col("from"), F.col("to") - 1)
        out = out.withColumn("path", F.when(inside, F.concat("path", "more")).otherwise(F.col("path"))).withColumn(
            "top", F.when(inside, F.col("higher")).otherwise(F.col("top"))).drop("bucket", "from", "to", "more", "higher")
        length *= step
    return out


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", keep: tuple[str, ...] = (), run: int = RUN) -> DataFrame:
    """(``key``, ``keep`` columns, leaf, subroot, root, path) for every row; ``columns`` are what a leaf covers.

    ``path`` holds the siblings of the row's node on each level up to the root, and ``folded(leaf, path)`` gives the
    root.  Groups are ordered by their UTF-8 bytes, a null one first.  Rows of one key, equal or not, are leaves of
    their own, ordered by digest; null keys come first.  An empty table gives an empty one.  Further columns do not matter.
    """
    named = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    kept = F.struct(F.col(key).alias("own_key"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    leaves = rows.select(named.alias("group_key"), F.col(key).alias("order_key"), row_digest(*columns).alias("digest"), kept.alias("kept"))
    trees = stored(proved(ranked(leaves, "order_key", "digest"), run), "trees")
    subroots = trees.where("lo = 0").select(F.lit("").alias("group_key"), F.col("group_key").alias("name"), F.col("top").alias("digest"))
    whole = proved(ranked(subroots, "name"), run).select(F.col("name").alias("group_key"), F.col("top").alias("root"), F.col("path").alias("last"))
    out = trees.join(sent_if_small(stored(whole, "root"), 20_000), "group_key")
    return out.select(F.col("kept.own_key").alias(key), *[F.col(f"kept.kept_{c}").alias(c) for c in keep], F.col("digest").alias("leaf"),
                      F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path"))


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of the siblings' digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
