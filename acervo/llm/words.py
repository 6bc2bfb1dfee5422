"""Words of a text as lower-case byte strings.

A word is a run of ASCII letters and digits and of any characters beyond ASCII; only
A-Z are folded.  One table lookup per byte and one split make this the cheapest way
to cut long texts in Python.
"""

from __future__ import annotations

_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def folded(text: str | None) -> bytes:
    """The text in UTF-8, A-Z folded and everything between words turned to spaces."""
    return (text or "").encode("utf-8", "replace").translate(_TABLE)


def words(text: str | None) -> list[bytes]:
    return folded(text).split()
