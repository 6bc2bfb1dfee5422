"""Find benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of 13 consecutive words (a shorter item is one
window).  A window is a set of shingles, here pairs of neighbouring words.  A document
that contains the window must contain all of its shingles, so joining on a single one,
the rarest in the corpus, loses nothing: that shingle is the window's prefix.  Where a
document has a prefix shingle, the window's place follows from the shingle's offset;
places that would start before the document or run past its end are dropped, and the
others are compared word by word.

Benchmarks are small next to a corpus, so documents never shuffle: the windows travel to
them, in blocks of at most about ``block_bytes`` of item text.  A larger benchmark takes
more blocks, each with its own pass; nothing is left out.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.words import words
from acervo.session import stored, with_small_batches

WINDOW = 13
BLOCK_BYTES = 16 << 20


class Windows:
    """The distinct windows of some items, as arrays of word numbers.

    All items stand in one array, with empty places (number 0) after each, so a window is a place in it.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], width: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.names = sorted({i for i, _ in items if i is not None})
        name_of, parts, begins, owners, at = {n: k for k, n in enumerate(self.names)}, [], [], [], 0
        for item_id, text in items:
            found = words(text)
            if found:
                parts.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found] + [0] * width, np.int32))
                begins.append(np.arange(at, at + max(1, len(found) - width + 1), dtype=np.int32))
                owners.append(np.full(len(begins[-1]), name_of.get(item_id, -1), np.int32))
                at += len(parts[-1])
        self.base = len(self.vocabulary) + 1
        self.width = width
        self.words, begin, owner = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (parts, begins, owners))
        _, first, same = np.unique(self._classes()[begin], return_index=True, return_inverse=True)
        self.begin = begin[first]
        pairs = np.unique(same[owner >= 0] * np.int64(len(self.names)) + owner[owner >= 0])
        self.owners = (pairs % max(1, len(self.names))).astype(np.int32)
        self.owners_from = np.searchsorted(pairs, np.arange(len(first) + 1) * np.int64(len(self.names)))
        places = self.begin[:, None] + np.arange(width, dtype=np.int32)
        self.lengths = (self.words[places] > 0).sum(1).astype(np.int32)

    def _classes(self) -> np.ndarray:
        """Equal numbers for places where the same ``width`` words follow: runs of doubled length, then two that overlap."""
        classes, length = self.words.astype(np.int64), 1
        while length < self.width:
            step = min(length, self.width - length)
            after = np.append(classes[step:], np.zeros(min(step, len(classes)), np.int64))
            classes = np.unique(classes * (after.max(initial=0) + 1) + after, return_inverse=True)[1]
            length += step
        return classes

    def shingles(self, ids: np.ndarray) -> np.ndarray:
        """A number for each word and its successor; -1 where either is no benchmark word."""
        return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * np.int64(self.base) + ids[1:], -1)

    def all_shingles(self) -> np.ndarray:
        codes = np.unique(self.shingles(self.words))
        return codes[codes >= 0]

    def order(self, known: np.ndarray, counts: np.ndarray) -> None:
        """Choose every window's rarest shingle by the corpus counts of all shingles, and group windows by it."""
        rank = np.empty(len(known) + 1, np.int32)
        rank[np.lexsort((known, counts))] = np.arange(len(known))
        rank[-1] = len(known)  # no shingle
        codes = np.append(self.shingles(self.words), -1) if len(self.words) else np.zeros(0, np.int64)
        ranks = rank[np.where(codes >= 0, np.searchsorted(known, codes), len(known))]
        best, offsets = np.full(len(self.begin), len(known), np.int32), np.zeros(len(self.begin), np.int32)
        for k in range(self.width - 1):
            here = np.where(k + 1 < self.lengths, ranks[self.begin + k], len(known))
            offsets[here < best] = k
            best = np.minimum(best, here)
        pairs = np.flatnonzero(self.lengths > 1)
        prefixes = codes[self.begin[pairs] + offsets[pairs]]
        by_prefix = np.argsort(prefixes, kind="stable")
        self.grouped, self.offsets = pairs[by_prefix].astype(np.int32), offsets
        self.keys, self.first = np.unique(prefixes[by_prefix], return_index=True)
        self.last = np.append(self.first[1:], len(pairs)).astype(np.int64)
        single = np.flatnonzero(self.lengths == 1)
        self.single = dict(zip(self.words[self.begin[single]].tolist(), single.tolist()))

    def numbered(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts in a row, 0 for other words and after each text; word counts."""
        parts, sizes, get = [], [], self.vocabulary.get
        for text in texts:
            found = words(text)
            sizes.append(len(found))
            parts.append(np.fromiter(map(get, found, repeat(0)), np.int64, len(found)))
            parts.append(np.zeros(1, np.int64))
        return np.concatenate(parts) if parts else np.zeros(0, np.int64), np.array(sizes, np.int64)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window number of every occurrence, by prefix shingle, bounds and comparison."""
        if not len(self.keys) or len(ids) < 2:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        codes = self.shingles(ids)
        places = np.flatnonzero(codes >= 0)
        slots = np.minimum(np.searchsorted(self.keys, codes[places]), len(self.keys) - 1)
        same = self.keys[slots] == codes[places]
        places, slots = places[same], slots[same]
        each = self.last[slots] - self.first[slots]
        window = self.grouped[np.repeat(self.first[slots] - np.cumsum(each) + each, each) + np.arange(each.sum())]
        start = np.repeat(places, each) - self.offsets[window]
        inside = (start >= 0) & (start + self.lengths[window] <= len(ids))
        start, window = start[inside], window[inside]
        for k in range(self.width):
            good = (k >= self.lengths[window]) | (ids[np.minimum(start + k, len(ids) - 1)] == self.words[self.begin[window] + k])
            start, window = start[good], window[good]
        return start, window

    def match(self, texts: list[str | None]) -> list[dict]:
        """For each text its word count, the positions of hit words, and the ids of items found."""
        ids, sizes = self.numbered(texts)
        begins = np.cumsum(sizes + 1) - sizes - 1
        start, window = self.find(ids)
        out = [{"n_words": int(n), "hit_words": [], "items": []} for n in sizes]
        hits, items = defaultdict(set), defaultdict(set)
        owners = lambda w: self.owners[self.owners_from[w]:self.owners_from[w + 1]].tolist()
        for s, w, d in zip(start.tolist(), window.tolist(), (np.searchsorted(begins, start, "right") - 1).tolist()):
            at = s - int(begins[d])
            hits[d].update(range(at, at + int(self.lengths[w])))
            items[d].update(owners(w))
        if self.single:
            for s in np.flatnonzero(np.isin(ids, list(self.single))).tolist():
                d = int(np.searchsorted(begins, s, "right")) - 1
                hits[d].add(s - int(begins[d]))
                items[d].update(owners(self.single[int(ids[s])]))
        for d in hits:
            out[d]["hit_words"] = sorted(hits[d])
            out[d]["items"] = [self.names[i] for i in sorted(items[d])]
        return out


_FOUND = "struct<n_words:bigint,hit_words:array<int>,items:array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def _shingle_counts(docs: DataFrame, text: str, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of the windows and how often each occurs in the corpus."""
    shingles = windows.all_shingles()
    shared = docs.sparkSession.sparkContext.broadcast((windows, shingles))

    def count(batches):
        own, known = shared.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, _ = own.numbered(batch.column(0).slice(at, 256).to_pylist())
                codes = own.shingles(ids) if len(ids) > 1 and len(known) else np.zeros(0, np.int64)
                codes = codes[codes >= 0]
                slots = np.searchsorted(known, codes)
                slots[slots == len(known)] = 0
                total += np.bincount(np.where(known[slots] == codes, slots, len(known)) if len(codes) else slots,
                                     minlength=len(total))
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(known[seen]), pa.array(total[seen])], ["code", "n"])

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "code bigint, n bigint")
    found, counts = rows.groupBy("code").agg(F.sum("n").alias("n")).toArrow(), np.zeros(len(shingles), np.int64)
    counts[np.searchsorted(shingles, found["code"].to_numpy())] = found["n"].to_numpy()
    return shingles, counts


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, hit_words (positions inside found windows) and items (their sorted ids).

    One row comes out for each row of ``docs``, also for repeated ones; columns of these three
    names are replaced.  A null or wordless text has no words and no hits.  Items without words
    never match, an item without an id hits words but is not listed, and repeated items count
    once.  An empty benchmark leaves every document clean.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    names = ("n_words", "hit_words", "items")
    out = docs.drop(*names)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = Windows([tuple(r) for r in own.collect()], width)
        windows.order(*_shingle_counts(docs, text, windows))
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        @F.arrow_udf(_FOUND)
        def found(column: pa.Array) -> pa.Array:
            parts = [shared.value.match(column.slice(at, 256).to_pylist()) for at in range(0, len(column), 256)]
            return pa.array([x for part in parts for x in part], _FOUND_ARROW)

        out = out.withColumn("_found", found(F.col(text).cast("string")))
        new = {n: F.col(f"_found.{n}") for n in names}
        if block:
            new["hit_words"] = F.array_union("hit_words", new["hit_words"])
            new["items"] = F.array_sort(F.array_union("items", new["items"]))
        out = out.withColumns(new).drop("_found")
        if block + 1 < blocks:
            out = stored(out, "benchmark-hits")
    return out


def is_contaminated(percent: int = 5) -> F.Column:
    """True where found windows cover at least ``percent`` percent of a document's words."""
    hit = F.size("hit_words")
    return (hit > 0) & (100 * hit >= percent * F.col("n_words"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """The documents, in their own columns, that are not contaminated."""
    marked = benchmark_hits(with_small_batches(docs).select(F.struct("*").alias("row"), F.col("text").alias("text")), benchmark)
    return marked.where(~is_contaminated(percent)).select("row.*")


def contamination_report(spark, folder: str) -> DataFrame:
    """How much benchmark text every document holds, which items, and whether that is too much."""
    found = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
