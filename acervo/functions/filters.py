"""Metadata filters with the store's text-matching rules.

``contains_pattern`` keeps rows whose column contains a pattern, ignoring case
for ASCII letters only (``Ã`` and ``ã`` stay different), with ``%`` matching
any run and ``_`` any one character; NULL never matches.  ``on_or_after``
compares dates as text, so ``2023`` is a valid lower bound and NULL or ``''``
fail.  An unset parameter (None or ``''``) turns a filter off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    return F.translate(c, _UPPER, _LOWER)


def _ascii_lower_text(s: str) -> str:
    return s.translate(str.maketrans(_UPPER, _LOWER))


def contains_pattern(column: Column, pattern: str) -> Column:
    """``column LIKE '%pattern%'`` with ASCII-only case folding and no escape character."""
    literal = _ascii_lower_text(pattern).replace("\\", "\\\\")
    return ascii_lower(column).like(f"%{literal}%")


def on_or_after(column: Column, since: str) -> Column:
    return column >= F.lit(since)


def is_set(value: str | None) -> bool:
    return value is not None and value != ""


def decision_filter(judge: str | None = None, klass: str | None = None, since: str | None = None) -> Column | None:
    """AND of the set filters over ministro_relator, sigla_classe and data_decisao; None when all are off."""
    parts = []
    if is_set(judge):
        parts.append(contains_pattern(F.col("ministro_relator"), judge))
    if is_set(klass):
        parts.append(contains_pattern(F.col("sigla_classe"), klass))
    if is_set(since):
        parts.append(on_or_after(F.col("data_decisao"), since))
    if not parts:
        return None
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond
