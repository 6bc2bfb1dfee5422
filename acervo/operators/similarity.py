"""Near-duplicate headnotes by shingle overlap (MinHash with LSH banding).

Shingles of a decision are the distinct runs of 5 consecutive folded ementa
tokens; ementas with fewer than 5 tokens are left out.  Two decisions are
near copies when the Jaccard similarity of their shingle sets is at least the
threshold.

1. Each decision gets ``bands * rows`` MinHash values in the task that reads it.
   Only a key for each band and a fingerprint of the shingle set are kept.
2. Decisions with identical shingle sets are collapsed to one representative,
   so large groups of exact copies are compared once, not once per copy.
3. Representatives sharing a band bucket become candidates; every candidate's
   Jaccard similarity is then computed from the two sets of 64-bit shingle
   hashes (exact up to hash collisions), so no reported pair is below the
   threshold.  Shingle sets are made again for candidates alone, so those of other
   decisions are never stored or shuffled.  With 20 bands of 5 rows a pair
   at similarity 0.8 becomes a candidate with probability above 0.999.
4. Pairs are expanded back to the member decisions, and members of one exact
   group pair with each other at similarity 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.text import tokens
from acervo.session import sent_if_small, stored, with_small_batches

# Largest prime below 2^31 keeps (a * h + b) inside a signed 64-bit long for 31-bit h.
_PRIME = 2147483647


def shingle_sets(decisions: DataFrame, width: int = 5, column: str = "ementa") -> DataFrame:
    """(id, shingles): distinct ``width``-token shingles of one field; short texts left out."""
    t = tokens(F.col(column))
    base = decisions.select("id", t.alias("_t"))
    # Zip the token array with its shifted copies: element i holds tokens i .. i+width-1.
    # No lambda refers to the token column itself, so it is computed once per row.
    shifted = [F.col("_t")] + [F.slice(F.col("_t"), k + 1, F.greatest(F.size("_t") - k, F.lit(1)))
                               for k in range(1, width)]
    zipped = F.arrays_zip(*[c.alias(f"t{k}") for k, c in enumerate(shifted)])
    full = F.filter(zipped, lambda z: z[f"t{width - 1}"].isNotNull())
    grams = F.transform(full, lambda z: F.concat_ws(" ", *[z[f"t{k}"] for k in range(width)]))
    return base.where(F.size("_t") >= width).select("id", F.array_sort(F.array_distinct(grams)).alias("shingles"))


def _coefficients(n: int, seed: int = 7) -> list[tuple[int, int]]:
    import random

    rnd = random.Random(seed)
    return [(rnd.randrange(1, _PRIME), rnd.randrange(0, _PRIME)) for _ in range(n)]


def _modulo_prime(x: np.ndarray) -> np.ndarray:
    """Numbers below 2^62 modulo 2^31 - 1, by adding up their halves; multiples of it may stay the prime itself."""
    for _ in range(2):
        x = (x & _PRIME) + (x >> 31)
    return x


def _hashed_sets(decisions: DataFrame, width: int) -> DataFrame:
    """(id, shingles): the shingles as sorted distinct 64-bit hashes."""
    hashes = F.array_sort(F.array_distinct(F.transform("shingles", lambda x: F.xxhash64(x))))
    return shingle_sets(decisions, width).select("id", hashes.alias("shingles"))


def _sketches(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """(id, fp, n, keys): a fingerprint and the size of each shingle set, and its key in every band."""
    coefficients = _coefficients(bands * rows)

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch["shingles"]
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            hashes, starts = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
            low = hashes & _PRIME
            least_of = np.stack([np.minimum.reduceat(_modulo_prime(a * low + b), starts) for a, b in coefficients], axis=1)
            ends = pa.array(np.arange(batch.num_rows + 1) * len(coefficients), pa.int32())
            # The hashes are evenly spread, so their sum, which wraps around, tells different sets apart.
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.add.reduceat(hashes, starts)), pa.array(sizes, pa.int32()),
                 pa.ListArray.from_arrays(ends, pa.array(least_of.ravel()))], ["id", "fp", "n", "least"])

    keys = F.array(*[F.xxhash64(*[F.col("least")[j * rows + r] for r in range(rows)]) for j in range(bands)])
    return with_small_batches(sets).mapInArrow(least, "id string, fp long, n int, least array<long>").select("id", "fp", "n", keys.alias("keys"))


def near_duplicates(decisions: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = 20,
                    rows: int = 5) -> DataFrame:
    """(id_a, id_b, jaccard) for every pair with exact shingle Jaccard >= ``threshold``, id_a < id_b."""
    sketches = stored(_sketches(_hashed_sets(decisions, width), bands, rows), "sketches")
    # Equal sets have equal keys, so any of a group will do.
    groups = stored(sketches.groupBy("fp", "n").agg(F.min("id").alias("rep"), F.first("keys").alias("keys")), "groups")
    members = sketches.select("id", "fp", "n").join(groups.select("fp", "n", "rep"), ["fp", "n"]).select("id", "rep")
    buckets = groups.select("rep", F.posexplode("keys").alias("band", "key"))
    left, right = buckets.alias("l"), buckets.alias("r")
    candidates = left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.key") == F.col("r.key"))
                           & (F.col("l.rep") < F.col("r.rep"))).select(
        F.col("l.rep").alias("a"), F.col("r.rep").alias("b")).distinct()
    candidates = stored(candidates, "candidates")

    compared = stored(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    reps = _hashed_sets(decisions.join(sent_if_small(compared), "id", "left_semi"), width).withColumnRenamed("id", "rep")
    sa, sb = reps.alias("sa"), reps.alias("sb")
    scored = (candidates.join(sa, F.col("a") == F.col("sa.rep")).join(sb, F.col("b") == F.col("sb.rep"))
              .select("a", "b", (F.size(F.array_intersect("sa.shingles", "sb.shingles"))
                                 / F.size(F.array_union("sa.shingles", "sb.shingles"))).alias("jaccard")))
    rep_pairs = scored.where(F.col("jaccard") >= threshold)

    ma, mb = members.alias("ma"), members.alias("mb")
    across = (rep_pairs.join(ma, F.col("a") == F.col("ma.rep")).join(mb, F.col("b") == F.col("mb.rep"))
              .select(F.col("ma.id").alias("x"), F.col("mb.id").alias("y"), "jaccard"))
    within = ma.join(mb, (F.col("ma.rep") == F.col("mb.rep")) & (F.col("ma.id") < F.col("mb.id"))).select(
        F.col("ma.id").alias("x"), F.col("mb.id").alias("y"), F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(within)
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard")
