"""Write token ids as length-delimited binary records and read them back.

Each document is one record in the TFRecord framing: its length (8 bytes), the masked
CRC-32C of the length, the data, and the masked CRC-32C of the data.  The data are the
document's key (8 bytes) and its ids, 2 bytes each where the vocabulary allows and else 4,
all little-endian.  A separate index table names the file, offset and length of every
record, so a reader can fetch any record alone, in any order.

Documents are range-partitioned and sorted by key, and every task writes one file, so
files in name order hold the corpus in key order.
"""

from __future__ import annotations

import os
import re
import struct
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acervo.llm.shared_files import TaskFile, located
from acervo.session import new_run_dir, stored

END_ID = 2
_BLOCK = 256
_READ = 8 << 20

# A word of Latin letters with the space before it.  The tokenizer always starts a new word
# there, except after an apostrophe or more white space, and always ends one before a
# character that is no letter.
_WORD = re.compile(r"((?: |(?<![\w'\s]))[A-Za-zÀ-ÖØ-öø-ɏ]+(?!\w))")


class ByteEncoder:
    """Ids of the tokenizers library, with repeated words looked up.

    Texts that hold the string of an added token, such as an end mark, go through the library whole.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [bool(self.added.search(t)) for t in texts]
        plain = iter(self._by_words([t for t, w in zip(texts, whole) if not w]))
        return [self._ids(self.tokenizer.encode(t, add_special_tokens=False).ids) if w else next(plain) for t, w in zip(texts, whole)]

    def _ids(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _by_words(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > 600_000:
            self.known.clear()
        parts = [_WORD.split(t) for t in texts]
        ids = [list(map(self.known.get, p)) for p in parts]
        missing = dict.fromkeys(p for own, found in zip(parts, ids) if None in found
                                for p, x in zip(own, found) if x is None)
        new = self._library(list(missing))
        ids = [[new[p] if x is None else x for p, x in zip(own, found)] if None in found else found
               for own, found in zip(parts, ids)]
        self.known.update((p, x) for p, x in new.items() if len(p) <= 48)
        return [b"".join(x) for x in ids]

    def _library(self, parts: list[str]) -> dict[str, bytes]:
        """Words with a space before them go through the library as one text: only their first ids have a space."""
        kind = f"<u{self.width}"
        words = [p for p in parts if p[:1] == " " and p[1:].isalpha()]
        others = [p for p in parts if not (p[:1] == " " and p[1:].isalpha())]
        together, *alone = self.tokenizer.encode_batch_fast(["".join(words), *others], add_special_tokens=False)
        ids = np.array(together.ids, kind)
        begins = np.flatnonzero(self.spaced[ids]) if len(ids) else ids
        data, at = ids.tobytes(), (np.append(begins, len(ids)) * self.width).tolist()
        out = {w: data[a:b] for w, a, b in zip(words, at[:-1], at[1:], strict=True)}
        out.update((p, self._ids(e.ids)) for p, e in zip(others, alone, strict=True))
        return out


@cache
def byte_encoder(file: str) -> ByteEncoder:
    return ByteEncoder(file)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C after one byte and up to three zero bytes; the effect of a block of zeros on each state byte."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0x82F63B78), one >> 1).astype(np.uint32)
    bytewise = [one]
    for _ in range(3):
        bytewise.append(bytewise[-1] >> 8 ^ one[bytewise[-1] & 255])
    states = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    for _ in range(_BLOCK):
        states = states >> 8 ^ one[states & 255]
    return np.stack(bytewise), states


def masked_crcs(records: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of records of at least 4 bytes each, all at once.

    The checksum is linear: blocks of all records go through the tables together, and
    each record's blocks are then added up, shifted by the blocks behind them.
    """
    bytewise, shift = _tables()
    sizes = np.array([-(-len(r) // _BLOCK) for r in records])
    data = bytearray(int(sizes.sum()) * _BLOCK)
    end = 0
    for record, n in zip(records, sizes.tolist()):
        end += n * _BLOCK
        at = end - len(record)  # zeros in front leave a zero state as it is
        data[at:end] = record
        data[at:at + 4] = bytes(x ^ 255 for x in record[:4])
    blocks = np.ascontiguousarray(np.frombuffer(data, "<u4").reshape(-1, _BLOCK // 4).T)
    state = np.zeros(blocks.shape[1], np.uint32)
    for four in blocks:
        state ^= four
        state = bytewise[3][state & 255] ^ bytewise[2][state >> 8 & 255] ^ bytewise[1][state >> 16 & 255] ^ bytewise[0][state >> 24]
    first = np.cumsum(sizes) - sizes
    total = np.zeros(len(records), np.uint32)
    for k in range(int(sizes.max(initial=0))):
        at = np.flatnonzero(sizes > k)
        s = total[at]
        total[at] = shift[0][s & 255] ^ shift[1][s >> 8 & 255] ^ shift[2][s >> 16 & 255] ^ shift[3][s >> 24] ^ state[first[at] + k]
    crc = ~total
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def framed(records: list[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(r)) for r in records]
    return [n + struct.pack("<I", a) + r + struct.pack("<I", b) for n, a, r, b in
            zip(lengths, masked_crcs(lengths).tolist(), records, masked_crcs(records).tolist())]


def unframed(data: bytes) -> tuple[list[bytes], int]:
    """All whole records at the start of ``data`` and where they end; a wrong checksum is an error."""
    at, lengths, records, sums = 0, [], [], []
    while at + 16 <= len(data):
        (size,) = struct.unpack_from("<Q", data, at)
        if at + 16 + size > len(data):
            break
        lengths.append(data[at:at + 8])
        records.append(data[at + 12:at + 12 + size])
        sums += [struct.unpack_from("<I", data, at + 8)[0], struct.unpack_from("<I", data, at + 12 + size)[0]]
        at += 16 + size
    if masked_crcs(lengths).tolist() != sums[::2] or masked_crcs(records).tolist() != sums[1::2]:
        raise ValueError("a record does not match its checksum")
    return records, at


def write_token_records(docs: DataFrame, folder: str, tokenizer: str | None = None, text: str = "text",
                        key: str = "doc_id", end_id: int = END_ID) -> DataFrame:
    """Write one record per row into ``folder`` and return the index, in no fixed order.

    The index has part, file, width (bytes of an id), doc_id, at, length (of the framed record)
    and n_tokens.  Every record ends with ``end_id``; a null or empty text has only that.  Rows
    with a null key come first and are stored under the smallest 64-bit number.  Repeated keys
    keep all their rows.  An empty table writes no record.
    """
    file = tokenizer or default_tokenizer()

    def write(batches):
        own, out = byte_encoder(file), None
        end = np.array([end_id], f"<u{own.width}").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                keys, texts = (c.to_pylist() for c in batch.slice(at, 512).columns)
                out = out or TaskFile(folder, ".tfrecord")
                ids = own.encode([t or "" for t in texts])
                records = framed([struct.pack("<q", k) + x + end for k, x in zip(keys, ids)])
                begins = [out.write(r) for r in records]
                n = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([out.partition] * n, pa.int32()), pa.array([out.uri] * n), pa.array([own.width] * n, pa.int32()),
                     pa.array(keys, pa.int64()), pa.array(begins, pa.int64()), pa.array([len(r) for r in records], pa.int64()),
                     pa.array([(len(r) - 24) // own.width for r in records], pa.int64())],
                    ["part", "file", "width", "doc_id", "at", "length", "n_tokens"])
        if out:
            out.close()

    keyed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("k"), F.col(text).cast("string").alias("t"))
    index = keyed.repartitionByRange("k").sortWithinPartitions("k").mapInArrow(
        write, "part int, file string, width int, doc_id bigint, at bigint, length bigint, n_tokens bigint")
    return stored(index, "record-index")


def read_token_records(index: DataFrame) -> DataFrame:
    """(doc_id, start, token_ids) of every indexed record, read from the files and checked.

    ``start`` counts the ids of all documents before this one; ``token_ids`` are little-endian
    32-bit integers.
    """
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("n"))  # a row for each file
    files = stored(files.select("file", "width", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "record-files")

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = located(row["file"])
                start, rest = row["start"], b""
                with system.open_input_stream(path) as stream:
                    while data := stream.read(_READ):
                        records, end = unframed(rest + data)
                        rest = (rest + data)[end:]
                        ids = [np.frombuffer(r, f"<u{row['width']}", offset=8).astype("<u4").tobytes() for r in records]
                        sizes = np.array([len(x) // 4 for x in ids], np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([struct.unpack_from("<q", r)[0] for r in records], pa.int64()),
                             pa.array(start + np.cumsum(sizes) - sizes), pa.array(ids, pa.binary())],
                            ["doc_id", "start", "token_ids"])
                        start += int(sizes.sum())
                if rest:
                    raise ValueError(f"{row['file']} ends inside a record")

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, token_ids binary")


def record_checksums(spark, folder: str) -> DataFrame:
    """Write all documents as token records, read the files back and sum up every record."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    records = read_token_records(write_token_records(docs, new_run_dir(spark, "token-records")))
    return records.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("token_ids").alias("ids_crc32"))
