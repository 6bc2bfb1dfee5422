"""Token folding: the tokenizer shared by indexing and searching.

A token is a maximal run of Unicode letters, numbers and private-use
characters.  Tokens are lower-cased and Latin letters lose their diacritics
(``Ação`` and ``acao`` give ``acao``); letters without a decomposition such as
``ß`` and ``ø``, and the ordinal ``º``, stay.  Combining diacritical marks are
dropped, so a word written with decomposed accents folds like the precomposed
spelling.  Every other character separates tokens, so ``1.234`` is two tokens.

Everything is a built-in Column expression (``lower``, ``translate``,
``regexp_extract_all``), so tokenizing stays inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}\p{Co}]+"

# Unicode blocks of Latin letters whose accented forms fold to a base letter:
# Latin-1 Supplement, Latin Extended-A and -B, Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))
# Combining Diacritical Marks block; these are deleted.
_COMBINING_RANGE = (0x0300, 0x036F)


@functools.lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: accented Latin letter -> base.

    Built by rule from the Unicode canonical decomposition: a Latin letter whose
    decomposition is one base letter followed only by combining marks maps to
    that base letter, lower-cased.  Combining marks come last in ``from`` with
    no partner in ``to``, which makes ``translate`` delete them.
    """
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            if len(decomposed) < 2:
                continue
            base, marks = decomposed[0], decomposed[1:]
            if not unicodedata.category(base).startswith("L"):
                continue
            if not all(unicodedata.combining(m) for m in marks):
                continue
            src.append(ch)
            dst.append(base.lower())
    for cp in range(_COMBINING_RANGE[0], _COMBINING_RANGE[1] + 1):
        src.append(chr(cp))
    return "".join(src), "".join(dst)


def fold(text: Column) -> Column:
    """Lower-case and strip Latin diacritics, keeping every other character."""
    src, dst = accent_table()
    return F.translate(F.lower(text), src, dst)


def tokens(text: Column) -> Column:
    """array<string> of folded tokens; NULL text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(fold(text), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def fold_word(word: str) -> str:
    """Fold one query word on the driver exactly as ``fold`` does in Spark."""
    src, dst = accent_table()
    table = {ord(s): (dst[i] if i < len(dst) else None) for i, s in enumerate(src)}
    return word.lower().translate(table)


def query_tokens(text: str) -> list[str]:
    """Tokens of a query string, folded like indexed text."""
    import regex

    return regex.findall(r"[\p{L}\p{N}\p{Co}]+", fold_word(text))
