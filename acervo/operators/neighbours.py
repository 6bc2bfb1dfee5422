"""The most similar decisions of the same judge and judging body, by the terms of their headnotes.

Decisions are compared only inside their group, exactly.  A group is cut into blocks, and every pair of
blocks is one task's work, so a judge with very many decisions is shared out among many tasks.  A
task multiplies matrices of the terms that many of its decisions have, adds the rarer terms only where two
decisions share one, and hands on the best few of each decision; pairs never become rows.  The work
grows with the square of the largest group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions.text import tokens
from acervo.session import sent_if_small, stored

BLOCK = 4096
_ROWS = 512
# Adding one shared term to one pair takes as long as this many pairs of a matrix product.
_SHARED_COST = 200
_DIGITS = 12


def term_weights(decisions: DataFrame, text: str = "ementa") -> DataFrame:
    """(id, terms, weights): the terms of a text as hashes, each with its count times ln(N / n), scaled to length 1.

    N counts the texts with a term and n those with this one.  Texts whose terms all weigh nothing are left out.
    """
    words = decisions.select("id", tokens(F.col(text)).alias("words")).where(F.size("words") > 0)
    # Every text also counts under a null term, which gives N in the same pass.
    terms = stored(words.select("id", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("term"))
                   .groupBy("id", "term").agg(F.count(F.lit(1)).alias("n")), "terms")
    texts = stored(terms.groupBy("term").agg(F.count(F.lit(1)).alias("texts")), "texts")
    total = texts.where("term IS NULL").first()
    idf = texts.where("term IS NOT NULL").select("term", F.log(F.lit(total["texts"] if total else 1) / F.col("texts")).alias("idf"))
    weighed = terms.join(sent_if_small(idf), "term").where("idf > 0").select("id", F.struct(
        F.xxhash64("term").alias("term"), (F.col("n") * F.col("idf")).alias("weight")).alias("t"))
    vectors = weighed.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("t"),
                                        F.sqrt(F.sum(F.col("t.weight") * F.col("t.weight"))).alias("length"))
    return vectors.select(
        "id", F.col("t.term").alias("terms"), F.transform("t", lambda t: t["weight"] / F.col("length")).alias("weights"))


class _Block:
    """Sparse rows of one block, in the order of their ids."""

    def __init__(self, rows: pa.Table):
        terms, weights = rows["terms"].combine_chunks(), rows["weights"].combine_chunks()
        self.ids = rows["id"].to_pylist()
        self.starts = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.terms, self.weights = terms.flatten().to_numpy(), weights.flatten().to_numpy()
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        self.by_term = np.argsort(self.terms, kind="stable")
        self.sorted_terms = self.terms[self.by_term]

    def part(self, at: int) -> slice:
        return slice(self.starts[at], self.starts[min(at + _ROWS, len(self.ids))])

    def matrix(self, at: int, vocabulary: np.ndarray) -> np.ndarray:
        """Up to 512 rows from ``at`` on, with a column for each term of ``vocabulary``."""
        part, last = self.part(at), min(at + _ROWS, len(self.ids))
        out = np.zeros((last - at, len(vocabulary)))
        row = np.repeat(np.arange(last - at), np.diff(self.starts[at:last + 1]))
        column = np.minimum(np.searchsorted(vocabulary, self.terms[part]), len(vocabulary) - 1)
        known = vocabulary[column] == self.terms[part]
        out[row[known], column[known]] = self.weights[part][known]
        return out


def _scores(left: _Block, at: int, right: _Block) -> np.ndarray:
    """The similarity of up to 512 rows of ``left`` from ``at`` on to every row of ``right``."""
    part, width = left.part(at), len(right.ids)
    height = min(at + _ROWS, len(left.ids)) - at
    vocabulary, code, own = np.unique(left.terms[part], return_inverse=True, return_counts=True)
    first = np.searchsorted(right.sorted_terms, vocabulary)
    met = np.searchsorted(right.sorted_terms, vocabulary, side="right") - first
    shared = own * met  # pairs of rows that have the term
    order = np.argsort(shared, kind="stable")
    common = shared * _SHARED_COST > height * width
    common[order[np.cumsum(shared[order]) > 2 * _ROWS * BLOCK]] = True  # bounds the memory for rarer ones

    rare = ~common[code]
    term, times = code[rare], met[code[rare]]
    entry = right.by_term[np.arange(times.sum()) + np.repeat(first[term] - np.cumsum(times) + times, times)]
    pair = np.repeat((left.rows[part][rare] - at) * width, times) + right.rows[entry]
    out = np.bincount(pair, np.repeat(left.weights[part][rare], times) * right.weights[entry], height * width).astype(float).reshape(height, width)
    if common.any():
        matrix = left.matrix(at, vocabulary[common])
        for b in range(0, width, _ROWS):
            out[:, b:b + _ROWS] += matrix @ right.matrix(b, vocabulary[common]).T
    return out.round(_DIGITS)


def _best(left: _Block, right: _Block, k: int) -> tuple[list[str], list[str], list[float]]:
    """The ``k`` rows of ``right`` most similar to each row of ``left``, ties by id."""
    ids, found, scores = [], [], []
    for at in range(0, len(left.ids) if right.ids else 0, _ROWS):
        score = _scores(left, at, right)
        if left is right:
            score[np.arange(len(score)), at + np.arange(len(score))] = 0
        least = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.zeros(len(score))
        row, column = np.nonzero((score >= least[:, None]) & (score > 0))
        order = np.lexsort((column, -score[row, column], row))
        row, column = row[order], column[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        for r, c in zip(row[place < k].tolist(), column[place < k].tolist()):
            ids.append(left.ids[at + r])
            found.append(right.ids[c])
            scores.append(score[r, c])
    return ids, found, scores


def similar_within(decisions: DataFrame, group: tuple[str, ...] = ("ministro_relator", "orgao_julgador"), k: int = 5,
                   text: str = "ementa", block: int = BLOCK) -> DataFrame:
    """(id, position, similar_id, similarity): for each decision the ``k`` most similar of its group.

    ``similarity`` is the cosine of the term weights, rounded to 12 digits; only values above 0 count.  Groups
    compare exactly, and rows where a group column is null or empty take no part.  Ties go to the smaller id.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        first, last = (_Block(table.filter(pc.equal(table["block"], x))) for x in (a, b))
        pairs = [(first, first)] if a == b else [(first, last), (last, first)]
        ids, found, scores = (sum(part, []) for part in zip(*(_best(a, b, k) for a, b in pairs)))
        return pa.table({"id": pa.array(ids, pa.string()), "similar_id": pa.array(found, pa.string()), "similarity": pa.array(scores, pa.float64())})

    named = decisions.select("id", *group).where(" AND ".join(f"{c} != ''" for c in group))
    sizes = named.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.min("id").alias("group"))
    placed = named.join(sent_if_small(stored(sizes, "groups")), list(group)).select(
        "id", "group", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    rows = stored(term_weights(decisions, text).join(placed, "id"), "weights")
    # A block meets every other one, and itself: alone if it is the group's only one.
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = rows.select("id", "terms", "weights", "group", "block", meets).select(
        "id", "terms", "weights", "group", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    best = tiles.groupBy("group", "a", "b").applyInArrow(compare, "id string, similar_id string, similarity double")
    order = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "similar_id")
    return best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "id", "position", "similar_id", "similarity")
