"""Encode texts with a SentencePiece BPE model through a table of last tokens.

Every prefix of a text has one encoding, and that encoding has one last token.  An
automaton lists the pieces that end at each character; the right one is the piece that
can follow the last token of the prefix before it, which a merge of just the two pieces'
characters decides.  Reading last tokens back from the end gives the ids.  The work per
character is bounded, however long a stretch without spaces is.

Where no piece of the model runs across the start of a word, or mixes letters with signs,
texts are cut there and repeated words are looked up.  Other models encode texts uncut.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.session import with_small_batches

SPACE = "▁"
# Letters and digits without superscripts; other characters.  A stretch is a run of either kind with the spaces before it.
_ALNUM, _OTHER = r"[^\W_¹²³]", rf"(?:[^\w{SPACE}]|[_¹²³])"
_STRETCH = rf"{SPACE}*(?:{_ALNUM}+|{_OTHER}+)|{SPACE}+"
# A piece like this would run across two stretches.
_CROSSING = rf"[^{SPACE}\n]{SPACE}|{_ALNUM}(?!\n){_OTHER}|(?!\n){_OTHER}{_ALNUM}"
# Kept words and pairs take about 100 MB in a worker.  Words are kept in two halves: when the
# newer one is full, words not used since the last change are forgotten.
_CACHED_WORDS = 200_000
_CACHED_PAIRS = 1 << 17
_CACHED_LENGTH = 48


@cache
def library(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


class PieceEncoder:
    """Ids of a text as the SentencePiece library gives them, without begin and end ids."""

    def __init__(self, model_file: str):
        self.model = library(model_file)
        m, self.ids, self.scores, self.bytes = self.model, {}, {}, {}
        for i in range(m.get_piece_size()):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
            elif not (m.is_control(i) or m.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, m.get_score(i)
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.lengths = {i: len(piece) for i, piece in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[str, list[str]] = {}  # what the last merge of a piece joins
        for piece, i in self.ids.items():
            parts = self.merged(piece, 2)
            if len(parts) <= 2:
                self.automaton.add_word(piece, i)
            if len(parts) == 2:
                self.halves[piece] = parts
        self.automaton.make_automaton()
        # Pieces whose scores don't tell the order of their merges, such as runs of spaces with equal scores.
        self.unordered: set[str] = set()
        for piece in sorted(self.halves, key=len):
            if any(x in self.unordered or x in self.halves and self.scores[x] <= self.scores[piece] for x in self.halves[piece]):
                self.unordered.add(piece)
        inside = "\n".join(self.ids)
        cut = not re.search(_CROSSING, inside)
        self.stretches = re.compile(_STRETCH if cut else "(?s).+").findall
        self.follows = lru_cache(_CACHED_PAIRS)(self.stays_apart)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str, least: int = 1) -> list[str]:
        """The characters of a short text after merges, best score first, then leftmost, down to ``least`` parts."""
        parts, scores = list(text), self.scores
        while len(parts) > least:
            best, at = max((scores.get(parts[i] + parts[i + 1], -np.inf), -i) for i in range(len(parts) - 1))
            if best == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces gives just these two again."""
        a, b = self.pieces[left], self.pieces[right]
        if a in self.unordered or b in self.unordered:
            return self.merged(a + b) == [a, b]
        # Go back in time from the whole pieces: at each step, would the parts at the border have merged next?
        scores, halves = self.scores, self.halves
        next_a = next_b = -np.inf
        while True:
            across = scores.get(a + b)
            if across is not None and across > next_a and across >= next_b:
                return False
            if a in halves and (b not in halves or scores[a] < scores[b]):
                next_a, a = scores[a], halves[a][1]
            elif b in halves:
                next_b, b = scores[b], halves[b][0]
            else:
                return True

    def stretch(self, text: str) -> bytes:
        """Ids of a stretch, as bytes of 32-bit integers, from the table of last tokens."""
        last: list[int | None] = [None] * len(text)  # None: a character without a piece
        follows, lengths = self.follows, self.lengths
        for end, piece in self.automaton.iter(text):
            if last[end] is None:
                before = end - lengths[piece]
                if before < 0 or (left := last[before]) is None or follows(left, piece):
                    last[end] = piece
        out, end = array("i"), len(text) - 1
        while end >= 0:
            if (piece := last[end]) is not None:
                out.append(piece)
                end -= lengths[piece]
            else:
                out.extend(self.bytes.get(b, self.model.unk_id()) for b in reversed(text[end].encode()))
                end -= 1
        out.reverse()
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        known, parts = self.known, []
        for word in self.stretches(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = known.get(word)
            if ids is None:
                ids = self.older.pop(word, None) or self.stretch(word)
                if len(word) <= _CACHED_LENGTH:
                    if 2 * len(known) >= _CACHED_WORDS:
                        self.older, self.known = known, {}
                        known = self.known
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)


@cache
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(text: Column | str, model_file: str) -> Column:
    """Token ids of a text column (array of int); a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        own = encoder(model_file)
        parts = [own.encode(x.as_py() or "") for x in column]
        offsets = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    once = encode.asNondeterministic()  # so that each use of the ids does not encode again
    return once(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))


def decoded(ids: Column | str, model_file: str) -> Column:
    """The text of a column of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        model = library(model_file)
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        values = column.flatten().to_numpy(zero_copy_only=False)
        return pa.array([model.decode(values[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def tokenized(docs: DataFrame, model_file: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``ids``, which replaces one of that name."""
    return with_small_batches(docs).withColumn(ids, encoded(text, model_file or default_model()))


def token_digests(spark, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    model = default_model()
    docs = tokenized(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), model)
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2(decoded("token_ids", model), 256).alias("decoded_sha256"))
