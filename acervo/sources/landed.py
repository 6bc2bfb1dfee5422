"""Landed files: JSON arrays and ZIP archives of JSON arrays.

A document is a plain ``.json`` file, or a member of a ``.zip`` archive whose name ends in
lower-case ``.json``, taken in archive order.  ``scan_files`` opens every file once, in the
task that holds it, and gives a row for each document and, after it, a row for each element
of its array.  Elements are decoded one at a time, so a document of hundreds of megabytes
needs room for its text but not for its parsed values.  Every document is checked to its end
before its first element is given out.

An element that is an object becomes a ``map<string,string>``: strings unchanged, numbers as
they are spelled, booleans in JSON form, lists and objects as compact JSON, null as NULL.  Of
a repeated key the last value counts.  Any other element has a NULL record.
"""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from acervo.schema import LIST_KEYS

# Document status values.
OK, UNPARSEABLE, BAD_RECORD = "ok", "unparseable", "bad_record"

_BATCH = 256
_MAP = T.MapType(T.StringType(), T.StringType())
_SCANNED = T.StructType([
    T.StructField("member_pos", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded", T.BooleanType()),
    T.StructField("n_elements", T.LongType()),
    T.StructField("element_pos", T.IntegerType()),
    T.StructField("record", _MAP),
    T.StructField("lists", _MAP),
])
_ARROW_MAP = pa.map_(pa.string(), pa.string())
_ARROW = [pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int32(), _ARROW_MAP, _ARROW_MAP]


class Number(str):
    """A JSON number as it is spelled."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_no_constant)
_GAP = re.compile(r"[ \t\n\r]*")


def array_elements(text: str) -> Iterator:
    """The elements of a JSON array, one by one; a ValueError where the text is anything else."""
    def after_gap(at: int) -> int:
        return _GAP.match(text, at).end()

    at = after_gap(0)
    if text[at:at + 1] != "[":
        raise ValueError("not an array")
    at = after_gap(at + 1)
    mark = text[at:at + 1]
    if mark == "]":
        at = after_gap(at + 1)
    while mark != "]":
        value, at = _DECODER.raw_decode(text, at)
        yield value
        at = after_gap(at)
        mark = text[at:at + 1]
        if mark not in (",", "]"):
            raise ValueError("an array element is followed by neither comma nor bracket")
        at = after_gap(at + 1)
    if at < len(text):
        raise ValueError("text after the array")


def json_text(value, comma: str = ",", colon: str = ":") -> str:
    """A decoded value as JSON, non-ASCII characters kept."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return "[" + comma.join(json_text(v, comma, colon) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + comma.join(f"{json.dumps(k, ensure_ascii=False)}{colon}{json_text(v, comma, colon)}"
                                for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def _storable(text: str) -> str:
    """Half a surrogate pair, which JSON can spell but UTF-8 cannot, becomes a question mark."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _as_map(element) -> list[tuple[str, str | None]] | None:
    if not isinstance(element, dict):
        return None
    return list({_storable(k): None if v is None else _storable(v if isinstance(v, str) else json_text(v))
                 for k, v in element.items()}.items())


def _list_fields(element) -> list[tuple[str, str]] | None:
    """The list fields as the store spells them: items joined by ', ', and nothing for an empty list."""
    if not isinstance(element, dict):
        return None
    return [(k, _storable(json_text(element[k], ", ", ": ")) if element[k] else "") for k in LIST_KEYS
            if isinstance(element.get(k), list)]


def _checked(content: bytes | None) -> tuple[str, str, int]:
    """Status, text and number of elements of a document."""
    try:
        text, count, status = (content or b"").decode("utf-8"), 0, OK
        for element in array_elements(text):
            count += 1
            if not isinstance(element, dict) or element.get("id") is None:
                status = BAD_RECORD
        return status, text, count
    except (ValueError, RecursionError):
        return UNPARSEABLE, "[]", 0


def _documents(path: str, content: bytes | None) -> Iterator[tuple[int | None, str | None, bytes | None]]:
    """(position, name, content) of a file's documents; an unreadable archive is one without content."""
    if path.endswith(".json"):
        yield None, None, content
    if not path.endswith(".zip"):
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except (zipfile.BadZipFile, ValueError, OSError, NotImplementedError):
        yield None, None, None
        return
    # Entries, not names: two members may have the same name.
    for at, entry in enumerate(e for e in archive.infolist() if e.filename.endswith(".json")):
        try:
            data = archive.read(entry)
        except Exception:  # a damaged member can fail in any layer of its compression
            data = None
        yield at, entry.filename, data


def _rows(path: str, content: bytes | None, records: bool) -> Iterator[tuple]:
    whole = True
    for member, name, data in _documents(path, content):
        status, text, count = _checked(data)
        whole = whole and status == OK
        yield member, name, status, whole, count, None, None, None
        if records:
            for at, element in enumerate(array_elements(text)):
                yield member, name, None, whole, None, at, _as_map(element), _list_fields(element)


def scan_files(landed: DataFrame, *keep: str, records: bool = True) -> DataFrame:
    """The documents and elements of all landed files, with their ``path`` and the ``keep`` columns.

    A document's row has ``status`` (ok, unparseable, or bad_record when an element is no
    object with a non-null id) and ``n_elements``; an element's row has ``element_pos`` from 0,
    ``record`` and ``lists``, its list fields as they are stored.  ``loaded`` is true
    in both when the document and all earlier ones of its file are ok: a broken member cuts
    itself and the rest of its archive.  An archive that cannot be opened is one unparseable
    document without a member position.  ``records=False`` leaves the elements out.
    """
    labels = landed.select("path", *keep)
    width = len(labels.columns)
    names = labels.columns + _SCANNED.names

    def scan(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                rows: list[tuple] = []

                def packed() -> pa.RecordBatch:
                    copies = [c.take(pa.array([i] * len(rows))) for c in batch.columns[:width]]
                    return pa.RecordBatch.from_arrays(
                        copies + [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)], names)

                for row in _rows(batch.column(0)[i].as_py(), batch.column(width)[i].as_py(), records):
                    rows.append(row)
                    if len(rows) == _BATCH:
                        yield packed()
                        rows = []
                if rows:
                    yield packed()

    return landed.select("path", *keep, "content").mapInArrow(scan, T.StructType(labels.schema.fields + _SCANNED.fields))


def documents(scanned: DataFrame) -> DataFrame:
    return scanned.where("element_pos IS NULL")


def elements(scanned: DataFrame) -> DataFrame:
    return scanned.where("element_pos IS NOT NULL")
