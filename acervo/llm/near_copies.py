"""Group near copies of documents with Order MinHash and a banded alignment.

A document is the sequence of its 5-word shingles, each labelled with how often it came
before, so repeats count.  A sketch takes the four shingles with the smallest hash values
and keeps them in text order; two documents share it when those shingles are common to
both and stand in the same order, which makes it sensitive to edits and not just to shared
vocabulary.  Ten sketches with different hashes, and more for texts of under 50 shingles, find
at least 99 % of the pairs at similarity 0.8, however short the texts, and nearly all above.

Most texts that share a sketch are not similar.  Every text has a bitmap in which each shingle turns one
bit over, so two bitmaps differ in no more bits than the texts differ in shingles.  Candidates
that differ in too many are surely not similar and go before any text is read.

The others are then aligned: the common labelled shingles that keep their order within a
band, over all shingles of both texts.  The band is the largest shift that the asked
similarity allows, so it cuts no valid alignment.

Texts with the same words are one case from the start.  Each document is first compared with one
other, the leader of the largest bucket of documents that share a sketch with it.  So a large group of near copies
costs one comparison for each member.  Then, wherever a bucket still holds members of different groups, some
of them are compared with all others, more in each round, until all members of a bucket are in one group or no
pair from two groups is left to compare.  A bucket of many dissimilar texts costs one comparison of bitmaps
for each pair.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.llm.words import folded
from acervo.operators.components import connected_components
from acervo.session import sent_if_small, stored, with_small_batches

WIDTH = 5
SIMILARITY = 0.8
SKETCHES = 10
SAMPLED = 4
# 64-bit integers in a text's bitmap; a power of two.
LONGS = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MANY = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MANY
    return x ^ (x >> np.uint64(29))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingles(text: bytes, width: int = WIDTH) -> np.ndarray:
    """A 64-bit value for each run of ``width`` words and its number of earlier equals, in text order.

    ``text`` holds words divided by single spaces.  A word's value is a polynomial of its
    bytes, taken from running sums, so there is no loop over words.
    """
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    if len(ends) < width:
        return np.zeros(0, np.uint64)
    base = 0x100000001B3
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + _ODD) * _powers(len(data), base), dtype=np.uint64))
    back = _powers(len(data), pow(base, -1, 1 << 64))
    word = _mixed((sums[ends] - sums[starts]) * back[starts])
    runs = np.zeros(len(word) - width + 1, np.uint64)
    for k in range(width):
        runs = _mixed(runs * _ODD + word[k:len(word) - width + 1 + k])
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    if not new.all():
        at = np.arange(len(runs))
        earlier = np.empty(len(runs), np.uint64)
        earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        runs = _mixed(runs + earlier * _ODD)
    return runs


def sketch_count(size: int) -> int:
    """How many sketches a text of ``size`` shingles needs: one changed shingle spoils more sketches of a short text."""
    return 24 if size < 10 else 12 if size < 50 else SKETCHES


def sketches(runs: np.ndarray, sampled: int = SAMPLED) -> np.ndarray:
    """One value per sketch, from its smallest shingles in text order; none for a text without shingles."""
    if not len(runs):
        return np.zeros(0, np.int64)
    seeds = _mixed(np.arange(1, sketch_count(len(runs)) + 1, dtype=np.uint64) * _ODD)
    hashed = _mixed(runs[None, :] ^ seeds[:, None])
    if len(runs) > sampled:
        chosen = np.sort(np.argpartition(hashed, sampled, axis=1)[:, :sampled], axis=1)
        hashed = np.take_along_axis(hashed, chosen, axis=1)
    key = seeds.copy()
    for k in range(hashed.shape[1]):
        key = _mixed(key * _ODD + hashed[:, k])
    return key.view(np.int64)


def bitmap(runs: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of shingles falls on them, as 64-bit integers."""
    odd = np.bincount((runs >> np.uint64(20) & np.uint64(64 * LONGS - 1)).astype(np.int64), minlength=64 * LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(size: str, bits: str, other_size: str, other_bits: str, at_least: float) -> Column:
    """False only for texts that are surely less similar than ``at_least``, by their sizes and bitmaps."""
    differing = reduce(add, (F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(LONGS)))
    most = (1 - at_least) / (1 + at_least) * (F.col(size) + F.col(other_size)) + 1e-6
    return (F.least(size, other_size) >= at_least * F.greatest(size, other_size)) & (differing <= most)


def alignment(a: np.ndarray, b: np.ndarray, at_least: float = SIMILARITY) -> float:
    """Shingles of both texts that align in order, over all their shingles; 0 when surely below ``at_least``."""
    if min(len(a), len(b)) < at_least * max(len(a), len(b), 1):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= (1 - at_least) * (len(a) + len(b))]
    if len(j) > 1 and (np.diff(j) < 0).any():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        common = len(tails)
    else:
        common = len(j)
    return common / max(1, len(a) + len(b) - common)


def _words(text: str | None) -> bytes:
    return b" ".join(folded(text).split())


def _sketched(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(doc, same, size, bits, keys): a digest that copies share, the number of shingles, their bitmap and the sketches."""

    @F.arrow_udf("struct<same:binary,size:int,bits:array<bigint>,keys:array<bigint>>")
    def sketch(column: pa.Array) -> pa.Array:
        same, size, bits, keys = [], [], [], []
        for value in column:
            own = _words(value.as_py())
            same.append(hashlib.blake2b(own or b"\0" + value.as_py().encode("utf-8", "replace"), digest_size=16).digest())
            runs = shingles(own)
            size.append(len(runs))
            bits.append(bitmap(runs))
            keys.append(sketches(runs))
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(same, pa.binary()), pa.array(size, pa.int32()),
             pa.ListArray.from_arrays(pa.array(np.arange(0, LONGS * len(bits) + 1, LONGS, np.int32)), pa.array(np.concatenate([np.zeros(0, np.int64), *bits]))),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
            ["same", "size", "bits", "keys"])

    return docs.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), sketch(F.col(text).cast("string")).alias("s")).select("doc", "s.*")


def _similar(pairs: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """The pairs (a, b) whose texts align well enough."""

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([alignment(shingles(_words(a.as_py())), shingles(_words(b.as_py())), at_least)
                         for a, b in zip(left, right)], pa.float64())

    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "named")
    needed = texts.join(sent_if_small(named), "doc", "left_semi")
    both = pairs.join(needed.select(F.col("doc").alias("a"), F.col("text").alias("left")), "a").join(
        needed.select(F.col("doc").alias("b"), F.col("text").alias("right")), "b")
    return both.select("a", "b", similarity("left", "right").alias("similarity")).where(F.col("similarity") >= at_least)


def _first_links(members: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """(a, b): each document and the leader of its largest bucket, where they are similar."""
    own = members.groupBy("doc").agg(F.max_by(F.struct("key", "shared", "size", "bits"), F.struct("n", "key")).alias("m")).select("doc", "m.*")
    best = own.groupBy("key").agg(F.max_by(F.struct("doc", "size", "bits"), F.struct("shared", "doc")).alias("l"))
    leaders = stored(best.select("key", F.col("l.doc").alias("leader"), F.col("l.size").alias("length"), F.col("l.bits").alias("marks")), "leaders")
    alike = may_be_similar("size", "bits", "length", "marks", at_least)
    pairs = own.join(sent_if_small(leaders, 100_000), "key").where((F.col("doc") != F.col("leader")) & alike)
    pairs = stored(pairs.select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct(), "pairs")
    return stored(_similar(pairs, texts, at_least).select("a", "b"), "links")


def _groups(members: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """(node, component) of the linked documents, when no pair of a bucket is left that could join two groups.

    ``members`` has (key, doc, n, shared, size, bits): a bucket, a document in it, the bucket's size, the
    sum of the sizes of all the document's buckets, and the document's number of shingles and bitmap.  In
    every round some members of a bucket are compared with those of other groups and then leave it, sixteen
    times as many in each round, so the rounds grow with the logarithm of the largest bucket.
    """
    groups, count = connected_components(_first_links(members, texts, at_least)), 16
    rest = members.select("key", "doc", "size", "bits")
    while True:
        known = groups.withColumnRenamed("node", "doc")
        grouped = rest.join(known, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        mixed = grouped.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
        rest = stored(grouped.join(mixed.where("least != most").select("key", "n"), "key"), "mixed")
        if rest.isEmpty():
            return groups
        leads = F.pmod(F.xxhash64("doc"), F.lit(1 << 20)) * F.col("n") < (count << 20)
        # A large bucket is met in parts, so that no task gets all of its pairs.
        parts = F.ceil(F.col("n") / 256).cast("int")
        leaders = rest.where(leads).select("key", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("doc").alias("leader"),
                                           F.col("size").alias("length"), F.col("bits").alias("marks"), F.col("component").alias("own"))
        alike = may_be_similar("size", "bits", "length", "marks", at_least)
        pairs = stored(rest.withColumn("part", F.pmod(F.hash("doc"), parts)).join(leaders, ["key", "part"]).where(
            (F.col("component") != F.col("own")) & alike).select(
            F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct(), "pairs")
        if not pairs.isEmpty():
            found = stored(_similar(pairs, texts, at_least).select("a", "b"), "links")
            if not found.isEmpty():
                groups = connected_components(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        rest, count = rest.where(~leads).select("key", "doc", "size", "bits"), 16 * count


def near_copy_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", at_least: float = SIMILARITY) -> DataFrame:
    """(key, class_id): every document's group of near copies, named by a member's key.

    A row with a null key is left out, and a key with several texts gets a row for each.  A null
    text is alone in its class.  Texts without words are grouped with equal texts, and those of
    fewer than five words with texts of the same words.  Other columns do not matter, whatever
    their names.  An empty table gives an empty one.
    """
    known = stored(_sketched(docs, text, key), "sketches")
    firsts = stored(known.groupBy("same").agg(F.min(F.struct("doc", "size", "bits", "keys")).alias("f")).select("same", "f.*"), "firsts")
    entries = firsts.select("doc", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(entries.join(shared, "key"), "buckets")
    crowd = stored(buckets.groupBy("doc").agg(F.sum("n").alias("shared")), "crowd")
    texts = stored(docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")).join(
        sent_if_small(crowd.select("doc")), "doc", "left_semi"), "texts")
    described = crowd.join(firsts.select("doc", "size", "bits"), "doc")
    merged = _groups(stored(buckets.join(described, "doc"), "members"), texts, at_least).withColumnRenamed("node", "doc")
    classes = firsts.join(merged, "doc", "left").select("same", F.coalesce("component", "doc").alias("class_id"))
    alone = docs.where(F.col(text).isNull() & F.col(key).isNotNull()).select(F.col(key), F.col(key).alias("class_id"))
    return known.join(classes, "same").select(F.col("doc").alias(key), "class_id").unionByName(alone)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one that names the group.

    Keys are taken to be unique: rows that share one stay or go together.  Rows without a key all stay.
    """
    classes = stored(near_copy_classes(with_small_batches(docs)).where("doc_id = class_id").select("doc_id").distinct(), "kept")
    return docs.join(sent_if_small(classes), "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def near_copy_report(spark, folder: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
