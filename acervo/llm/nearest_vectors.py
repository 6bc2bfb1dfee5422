"""Nearest neighbours by cosine with cross-polytope hashing.

A table turns every vector by three rounds of sign flips and fast Hadamard transforms and
files it under the signed axis that it then lies nearest to.  A query looks into the few
buckets of each table whose axes are nearest to its own turned vector, and only what it meets
there is compared, by exact cosine on the original vectors.

The vectors are read once and never shuffled.  Each task hashes its vectors in chunks and runs
through the stored queries block by block, so its memory does not grow with either table; what
leaves it is the best few of a chunk for each query.  A query that met too few vectors looks
into all buckets in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.llm.shared_files import located
from acervo.session import new_run_dir, stored

# With these, about 98 % of the true five nearest of random vectors of 64 numbers are found.
TABLES = 16
PROBES = 6
_CHUNK = 8192
_BLOCK = 512


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the pseudo-rotation of a table; their length must be a power of two."""
    signs = np.random.default_rng(table).choice(np.float32([-1, 1]), (3, vectors.shape[1]))
    out = vectors.astype(np.float32)
    for flips in signs:
        out *= flips
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(out.shape)
            half *= 2
        out /= np.sqrt(np.float32(out.shape[1]))
    return out


def axes(vectors: np.ndarray, table: int, count: int = 1) -> np.ndarray:
    """For each vector the ``count`` signed axes nearest to it, as numbers from 0 to twice the dimension."""
    both = turned(vectors, table)
    both = np.concatenate([both, -both], axis=1)
    return both.argmax(axis=1)[:, None] if count == 1 else np.argsort(-both, axis=1, kind="stable")[:, :count]


def _dense(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column in double precision, padded with zeros, each scaled by a power of two."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    _, exponent = np.frexp(np.abs(out).max(axis=1, initial=0))
    return np.ldexp(out, -exponent[:, None])


def cosines(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Cosine of each row with ``vector``; equal rows get equal values, whatever their place."""
    return (vectors * vector).sum(axis=1) / np.sqrt((vectors * vectors).sum(axis=1) * (vector * vector).sum())


def _best(keys: np.ndarray, vectors: np.ndarray, own: np.ndarray, queries: np.ndarray, found: np.ndarray, k: int) -> Iterator[tuple]:
    """(query key, vector key, score) of the ``k`` best of a chunk for each query.

    ``found`` holds quick scores, -inf for what was not met.  They differ in the last digits between equal
    vectors, so all that come near the k-th best are compared again.
    """
    kth = np.partition(found, -k, axis=1)[:, -k] if k < found.shape[1] else np.full(len(found), -np.inf)
    for q, least in enumerate(kth):
        met = np.flatnonzero((found[q] >= least - 1e-12) & (found[q] > -np.inf))
        score = cosines(vectors[met], queries[q])
        for i in np.lexsort((keys[met], -score))[:k]:
            yield own[q], keys[met[i]], score[i]


def _scores(keys: np.ndarray, vectors: np.ndarray, buckets: list[dict[int, np.ndarray]], own: np.ndarray,
            queries: np.ndarray, probes: int) -> np.ndarray:
    """Quick cosines of queries and the vectors of a chunk that share a bucket; -inf for the others."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    found = np.full((len(queries), len(vectors)), -np.inf)
    for table, members in enumerate(buckets):
        near = axes(asked, table, probes)
        for axis, inside in members.items():
            who = np.flatnonzero((near == axis).any(axis=1))
            if len(who):
                found[np.ix_(who, inside)] = asked[who] @ unit[inside].T
    found[own[:, None] == keys] = -np.inf
    return found


def _blocks(folder: str, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stored queries, a bounded number at a time."""
    system, path = located(folder)
    for info in sorted(system.get_file_info(fs.FileSelector(path)), key=lambda i: i.path):
        if info.path.endswith(".parquet"):
            with system.open_input_file(info.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(_BLOCK):
                    yield batch["key"].to_numpy(zero_copy_only=False), _dense(batch["vector"], width)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _CHUNK:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _candidates(vectors: DataFrame, queries: DataFrame, k: int, width: int, tables: int, probes: int) -> DataFrame:
    """(query, key, score): the ``k`` nearest vectors met by each query."""
    folder = new_run_dir(vectors.sparkSession, "queries")
    queries.write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            keys, dense = chunk["key"].to_numpy(), _dense(chunk["vector"], width)
            buckets = []
            for table in range(tables):
                axis = axes(dense / np.linalg.norm(dense, axis=1, keepdims=True), table)[:, 0]
                order = np.argsort(axis, kind="stable")
                names, starts = np.unique(axis[order], return_index=True)
                buckets.append(dict(zip(names.tolist(), np.split(order, starts[1:]))))
            for own, asked in _blocks(folder, width):
                best = list(_best(keys, dense, own, asked, _scores(keys, dense, buckets, own, asked, probes), k))
                query, key, score = zip(*best) if best else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(key, pa.int64()), pa.array(score, pa.float64())],
                                                 ["query", "key", "score"])

    met = vectors.mapInArrow(search, "query long, key long, score double")
    return _top(met, k)


def _top(met: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "key")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(table: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` nearest rows of ``table`` found for each row that ``is_query`` marks.

    ``score`` is the cosine in double precision, ties go to the smaller key.  A query never finds rows of its
    own key; of a repeated query key one vector is asked for, and each row of a repeated key can be found.
    Rows with a null key or with a vector that is null, empty, all zeros or holds a null or non-finite number
    take no part.  Shorter vectors count as if filled up with zeros.  Where fewer than ``k`` other rows
    exist, all are returned; an empty table gives an empty one.  Other columns do not matter.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    known = table.where(F.col(key).isNotNull() & usable)
    rows = known.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    asked = stored(known.where(is_query).groupBy(F.col(key).cast("long").alias("key")).agg(F.min(vector).alias("vector")), "asked")
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = 1 << (length - 1).bit_length()
    found = stored(_candidates(rows, asked, k, width, tables, min(probes, 2 * width)), "nearest")
    short = stored(asked.join(found.where(F.col("rank") == k).select(F.col("query").alias("key")), "key", "left_anti"), "short")
    if short.isEmpty():
        full = found
    else:
        full = found.join(short.select(F.col("key").alias("query")), "query", "left_anti").unionByName(
            _candidates(rows, short, k, width, 1, 2 * width))
    return full.select(F.col("query").alias("query_id"), "rank", F.col("key").alias(key), "score")


def nearest_report(spark, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
