"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelling or an unseen inflection shares
most of its vectors with the words it comes from.  A text is the average of its different
words.  Embeddings and softmax are trained together in numpy on a bounded sample of labelled
texts.  After training, a word adds a single number to a text's score, so whole texts are
scored with one look-up for each word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.llm.words import words
from acervo.session import with_small_batches

BUCKETS = 1 << 17
SAMPLE = 2000
THRESHOLD = 0.3
# Averages are multiplied by this, so that one telling word among hundreds can decide.
SCALE = 100.0
# Words of more bytes, such as sentences in scripts without spaces, hardly ever come again as a whole.
LONG = 64
# Words whose values a worker remembers, in some 30 MB.
_KNOWN_WORDS = 200_000


def subwords(word: bytes) -> Iterator[int]:
    """Bucket numbers of a word and of its 4- and 5-byte n-grams, with marks at both ends."""
    marked = b"<" + word + b">"
    yield crc32(marked) % BUCKETS
    for n in (4, 5):
        for i in range(len(marked) - n + 1):
            yield crc32(marked[i:i + n]) % BUCKETS


class Model:
    """What each subword adds to the log-odds, and the constant part."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights.tolist(), constant
        self.known: dict[bytes, float] = {}

    def __getstate__(self):
        return {"weights": self.weights, "constant": self.constant, "known": {}}

    def _value(self, word: bytes) -> float:
        return sum(map(self.weights.__getitem__, subwords(word))) / max(1, 2 * len(word) - 2)

    def score(self, text: str | None) -> float:
        """The probability of label 1; a text without words gets that of the constant alone.

        Long words are not remembered, so memory does not grow with them.
        """
        known, different = self.known, set(words(text))
        if len(known) > _KNOWN_WORDS:
            known.clear()
        number, long = len(different), [w for w in different if len(w) > LONG]
        different.difference_update(long)
        for word in (w for w in different if w not in known):
            known[word] = self._value(word)
        total = SCALE * (sum(map(known.__getitem__, different)) + sum(map(self._value, long))) / max(1, number) + self.constant
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _flat(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values, the number of the list each is in, and each list's share for one value."""
    lists = list(lists)
    sizes = np.array([max(1, len(x)) for x in lists])
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    values = np.fromiter((v for x in lists for v in x), np.int64, len(owner))
    return values, owner, 1 / sizes


def fitted(texts: list[str | None], labels: list[int], size: int = 3, rounds: int = 60, decay: float = 0.02, seed: int = 1) -> Model:
    """Train on texts and their labels; with one kind of label only, every score is near that label.

    Words of a single text only count for its length, unless they are long: those share n-grams with others.
    """
    random = np.random.default_rng(seed)
    bags = [dict.fromkeys(words(t)) for t in texts]
    found = Counter(w for bag in bags for w in bag)
    numbers = {w: i for i, w in enumerate(w for w, n in found.items() if n > 1 or len(w) > LONG)}
    used, text_of, _ = _flat([numbers[w] for w in bag if w in numbers] for bag in bags)
    text_share = np.array([SCALE / max(1, len(bag)) for bag in bags])
    parts, word_of, word_share = _flat(np.fromiter(subwords(w), np.int32) for w in numbers)
    target = np.eye(2)[np.array(labels, np.int64)] if len(labels) else np.zeros((0, 2))
    state = [random.normal(0, 0.1, (size, BUCKETS)), random.normal(0, 1, (2, size)), np.log(target.mean(0) + 1e-3) if len(labels) else np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in state]
    summed = lambda at, values, source, n: np.stack([np.bincount(at, row[source], n) for row in values])
    for step in range(1, rounds + 1 if len(numbers) else 1):
        embedding, softmax, constant = state
        word = summed(word_of, embedding, parts, len(numbers)) * word_share
        text = summed(text_of, word, used, len(texts)) * text_share
        odds = (softmax @ text).T + constant
        chance = np.exp(odds - odds.max(1, keepdims=True))
        error = ((chance / chance.sum(1, keepdims=True) - target) / len(texts)).T
        back = summed(used, softmax.T @ error * text_share, text_of, len(numbers)) * word_share
        slopes = [summed(parts, back, word_of, BUCKETS), error @ text.T, error.sum(1)]
        for p, slope, (mean, spread) in zip(state, slopes, moments):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope ** 2 - spread)
            p *= 1 - decay
            p -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    embedding, softmax, constant = state
    return Model((softmax[1] - softmax[0]) @ embedding, float(constant[1] - constant[0]))


def held_out(key: Column) -> Column:
    """Whether a document's label is kept from training: a fixed quarter, chosen by the key's checksum."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def trained(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
            sample: int = SAMPLE, longest: int = 100_000) -> Model:
    """Train on labelled documents that are not held out.

    At most ``sample`` with label 1 and twice as many with label 0 are used, chosen by a hash of the
    key, of texts up to ``longest`` bytes; so the driver holds a bounded sample however many labels
    there are.  Rows with a null key, label or text teach nothing.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col(key))).select(
        F.col(key).alias("doc"), F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc")
    chosen = known.where("label = 1").orderBy(order).limit(sample).unionByName(
        known.where("label = 0").orderBy(order).limit(2 * sample))
    own = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    rows = own.where(F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc").sort(order, "text").collect()
    return fitted([r["text"] for r in rows], [r["label"] for r in rows])


def toxicity(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The probability, from 0 to 1, that a text is toxic; for null and wordless texts that of an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(x.as_py()) for x in column], pa.float64())

    return score(F.col(text).cast("string"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose score is below the threshold; repeated rows are judged alike."""
    return with_small_batches(docs).where(toxicity(docs, trained(docs, labels)) < threshold)


def toxicity_report(spark, folder: str) -> DataFrame:
    """Score and verdict of every document, and whether its label was kept from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = trained(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
