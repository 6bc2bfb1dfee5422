"""Write pages as WARC archives and read archives in parallel.

An archive is a chain: each record's length gives the next record's start.  To read one
file with many tasks, every task looks for record heads in its own range of bytes and
notes, for each candidate, where its chain leaves the range.  A page may well contain the
text of a record head, so candidates prove nothing.  Pointer jumping from the start of
each file then finds the one true entry of every range: each round joins the jumps with
themselves, which doubles their reach, so the rounds grow with the logarithm of a file's
ranges.  Tasks finally read each range from its entry on, and false heads are never met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.shared_files import TaskFile, located
from acervo.session import new_run_dir, sent_if_small, stored

RANGE = 16 << 20
STEP = 1 << 16
SMALLEST_REVISIT = 100
_HEAD = b"WARC/1."
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LENGTH_NAME = re.compile(rb"(?im)^content-length:")
_LENGTH = re.compile(rb"(?m)[ \t]*([0-9]{1,18})[ \t]*\r?$")
_FIELD = re.compile(rb"(?im)^([A-Za-z-]+):[ \t]*(.*?)[ \t]*\r?$")


def _record(page: dict, date: str) -> bytes:
    payload, revisit = page["payload"], page["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}", "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return (file, length) of the archives.

    Of the pages with one payload of at least 100 bytes, that with the smallest id is stored in
    full and the others refer to it.  A null html is an empty payload; a null url is left out of
    the record.  A row without an id is always stored in full.  Repeated rows each get a record.
    An empty table writes no archive.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digests = stored(rows.where((F.octet_length("payload") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull())
                     .select("page_id", "digest"), "digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(digests.join(firsts, "digest").where("page_id != refers_to").distinct(), "revisits")

    def write(batches):
        out = None
        for batch in batches:
            for at in range(batch.num_rows):
                out = out or TaskFile(folder, ".warc")
                out.write(_record(batch.slice(at, 1).to_pylist()[0], date))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [out.uri], "length": [out.size]})

    known = rows.join(sent_if_small(revisits), ["page_id", "digest"], "left")
    return stored(known.mapInArrow(write, "file string, length bigint"), "archives")


def _heads(data: bytes, stop: int) -> Iterator[tuple[int, int, int]]:
    """The place of each whole head that begins before ``stop``, last one first, and where its block begins and ends.

    What a head needs is looked for up to the head after it and else known from there, so that
    a page full of heads is read once.
    """
    above, blank, named, size = len(data), -1, -1, None
    at = data.rfind(_HEAD, 0, stop + len(_HEAD) - 1)
    while at >= 0:
        if (found := data.find(b"\r\n\r\n", at, above + 3)) >= 0:
            blank = found
        if field := _LENGTH_NAME.search(data, at, min(above + 14, blank)) if blank >= 0 else None:
            named, size = field.start(), _LENGTH.match(data, field.end())
        if size and 0 <= named < blank:
            yield at, blank + 4, blank + 4 + int(size[1])
        above, at = at, data.rfind(_HEAD, 0, at + len(_HEAD) - 1)


def _with_head(stream, data: bytes, at: int) -> bytes:
    """``data``, read on in growing steps until the head at ``at`` ends in it or the file does."""
    step = STEP
    while data.find(b"\r\n\r\n", at) < 0 and (more := stream.read(step)):
        at, step = max(at, len(data) - 3), 2 * step
        data += more
    return data


def _jumps(ranges: DataFrame) -> DataFrame:
    """(file, at, next): where the chain from each candidate head leaves the range."""

    def find(batches):
        for batch in batches:
            for r in batch.to_pylist():
                system, path = located(r["file"])
                with system.open_input_file(path) as stream:
                    stream.seek(r["begin"])
                    data = stream.read(r["end"] - r["begin"] + STEP)
                    at = data.rfind(_HEAD, 0, r["end"] - r["begin"] + len(_HEAD) - 1)
                    data = _with_head(stream, data, at) if at >= 0 else data
                leaves: dict[int, int] = {}
                for at, _, end in _heads(data, r["end"] - r["begin"]):
                    after = end + 4 + r["begin"]
                    leaves[at + r["begin"]] = leaves.get(after, after)
                yield pa.RecordBatch.from_pydict(
                    {"file": [r["file"]] * len(leaves), "at": list(leaves), "next": list(leaves.values())},
                    schema=pa.schema([("file", pa.string()), ("at", pa.int64()), ("next", pa.int64())]))

    return ranges.mapInArrow(find, "file string, at bigint, next bigint")


def range_entries(archives: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """(file, at, end): the first true record of each range of bytes in which a record begins."""
    begins = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("begin")
    ranges = stored(archives.where("length > 0").select("file", "length", begins).select(
        "file", "begin", F.least(F.col("begin") + range_bytes, "length").alias("end")), "ranges")
    jumps = stored(_jumps(ranges.repartition(max(1, ranges.count()))), "jumps")
    reached, size = archives.where("length > 0").select("file", F.lit(0).cast("long").alias("at")), 0
    while True:
        there = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = stored(reached.unionByName(there).distinct(), "reached")
        if (now := reached.count()) == size:
            break
        size = now
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(jumps.join(onward, ["file", "next"], "left").select(
            "file", "at", F.coalesce("beyond", "next").alias("next")), "jumps")
    begin = (F.col("at") - F.col("at") % range_bytes).alias("begin")
    return reached.select("file", "at", begin).join(ranges, ["file", "begin"]).where("at < end").select("file", "at", "end")


def read_archives(archives: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """The records of archives given as (file, length), checked to form whole chains.

    Returns record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes and payload;
    a revisit has the size and digest of the payload it refers to, and no payload.  A file that is
    cut off or holds anything but records is an error.  No archives give no rows.
    """
    entries = stored(range_entries(archives, range_bytes), "entries")
    text, number = pa.string(), pa.int64()
    schema = pa.schema([("record_id", text), ("record_type", text), ("target_uri", text), ("refers_to", text),
                        ("payload_digest", text), ("payload_bytes", number), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for r in batch.to_pylist():
                system, path = located(r["file"])
                with system.open_input_file(path) as stream:
                    at, size = r["at"], stream.size()
                    while at < r["end"]:
                        stream.seek(at)
                        data = stream.read(STEP)
                        data = _with_head(stream, data, 0) if data.startswith(_HEAD) else data
                        _, begin, end = next(_heads(data, 1), (0, 0, size))
                        if at + end + 4 > size:
                            raise ValueError(f"{r['file']} has no whole record at {at}")
                        if end > len(data):
                            data += stream.read(end - len(data))
                        yield pa.RecordBatch.from_pylist([_parsed(data[:begin], data[begin:end])], schema=schema)
                        at += end + 4

    spread = entries.repartition(max(1, entries.count()))
    return spread.mapInArrow(read, "record_id string, record_type string, target_uri string, refers_to string, "
                                   "payload_digest string, payload_bytes bigint, payload binary")


def _parsed(head: bytes, block: bytes) -> dict:
    fields = {k.decode().lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head)}
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    length = (name := _LENGTH_NAME.search(http)) and _LENGTH.match(http, name.end())
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest"),
            "payload_bytes": (length and int(length[1])) if revisit else len(payload), "payload": None if revisit else payload}


def archive_report(spark, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each payload is stored."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    records = read_archives(write_archives(pages, new_run_dir(spark, "warc")))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(
            F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
