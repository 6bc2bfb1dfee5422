"""Lists of strings that the store keeps as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(text: Column) -> Column:
    """The entries of a JSON list, or the text itself as the only entry; none for a null or empty text."""
    entries = F.when(text.rlike(r"^\s*\["), F.from_json(text, "array<string>"))
    return F.when(F.coalesce(text, F.lit("")) != "", F.coalesce(entries, F.array(text))).otherwise(F.array().cast("array<string>"))


def without_leading_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, "^0+(?=.)", "")
