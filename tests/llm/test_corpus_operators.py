"""Corpus operators against plain restatements, round trips and held-out labels, on rows made up here."""

import hashlib
import random
import re
import struct
import zlib
from urllib.parse import unquote

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acervo.llm import (archives, decontamination, line_cleaning, near_copies, personal_data, piece_bpe, shard_tree,
                        token_records, toxicity, url_filter)
from acervo.session import new_run_dir

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdefghilmnorstuv") for _ in range(RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n, seed):
    own = random.Random(seed)
    return " ".join(own.choice(VOCABULARY) + own.choice(["", "", "", ",", ".\n"]) for _ in range(n))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "x" * 5000, "  two  spaces ", "Größe 日本語 🙂 naïve", "don't 'then we'll\n\nA", "1.2.3.4 <s> ▁"]


def table(spark, texts, extra=True):
    """Documents with a column that clashes with names used inside."""
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string").drop(*[] if extra else ["key"])


def test_benchmark_words(spark):
    items = [(1, prose(30, 1)), (2, prose(5, 2)), (3, None), (4, "..."), (5, prose(30, 1)), (None, prose(20, 3)), (7, "solo")]
    texts = ODD_TEXTS + [prose(50, 9) + " " + prose(30, 1) + " " + prose(9, 8), prose(20, 3).upper(), prose(12, 1), "a solo b",
                         prose(5, 2), prose(40, 4)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for i in range(max(1, len(w) - 12) if w else 0):
                window = w[i:i + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        expected.append((len(own), sorted(hit), sorted(str(x) for x in found if x is not None)))
    for block_bytes in (1 << 20, 100):
        got = decontamination.benchmark_hits(table(spark, texts), benchmark, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [(r["n_words"], sorted(r["hit_words"]), r["items"]) for r in got] == expected
    clean = decontamination.decontaminated(table(spark, texts), benchmark)
    assert clean.columns == ["doc_id", "text", "key"]
    assert {r["doc_id"] for r in clean.collect()} == {i for i, (n, hit, _) in enumerate(expected) if 20 * len(hit) < n or not hit}


def test_piece_ids_equal_the_library(spark):
    texts = ODD_TEXTS + [prose(300, s) for s in range(5)] + [
        "".join(RANDOM.choice("ab tehinor ,.\n▁_é²1") for _ in range(RANDOM.randint(1, 80))) for _ in range(300)]
    model = sentencepiece.SentencePieceProcessor(model_file=piece_bpe.default_model())
    rows = piece_bpe.tokenized(table(spark, texts)).withColumn(
        "back", piece_bpe.decoded("token_ids", piece_bpe.default_model())).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in rows] == [model.encode(t or "") for t in texts]
    assert [r["back"] for r in rows] == [model.decode(model.encode(t or "")) for t in texts]


def test_near_copies(spark):
    base = [prose(200, s).split(" ") for s in range(6)]
    edited = lambda words, k: " ".join(w if i % (200 // k) != 3 else "changed" for i, w in enumerate(words))
    texts = [" ".join(b) for b in base] + [edited(base[0], 1), edited(base[1], 2), " ".join(base[0]), edited(base[2], 40),
                                          " ".join(base[3][:100] + base[4][:100]), None, None, "", "", "few words", "Few, words!"]
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    groups = {frozenset(k for k, c in got.items() if c == own) for own in got.values()}
    assert groups == {frozenset(g) for g in ([0, 6, 8], [1, 7], [2], [3], [4], [5], [9], [10], [11], [12], [13, 14], [15, 16])}
    kept = near_copies.without_near_copies(table(spark, texts))
    assert kept.count() == len(groups) and set(kept.columns) == {"doc_id", "text", "key"}
    assert near_copies.near_copy_classes(table(spark, [])).count() == 0


def test_near_copies_in_a_crowd(spark):
    """Many edits of one text, all in the same buckets, end in one class."""
    base = prose(300, 77).split(" ")
    texts = [" ".join(w if i != 3 * k else "changed" for i, w in enumerate(base)) for k in range(60)]
    assert near_copies.near_copy_classes(table(spark, texts)).select("class_id").distinct().count() == 1


def test_near_copies_in_successive_versions(spark):
    """Classes are the components of all similar pairs that share a sketch."""
    texts = []
    for chain in range(6):
        own, version = random.Random(chain), prose(300, 900 + chain).split(" ")
        for _ in range(40):
            texts.append(" ".join(version))
            for at in own.sample(range(len(version)), 5):
                version[at] = f"new{own.randrange(10 ** 6)}"
    runs = [near_copies.shingles(near_copies._words(t)) for t in texts]
    keys = [set(near_copies.sketches(r).tolist()) for r in runs]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and keys[a] & keys[b] and near_copies.alignment(runs[a], runs[b]) >= near_copies.SIMILARITY:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_sketches_find_short_near_copies():
    keys = lambda words: set(near_copies.sketches(near_copies.shingles(" ".join(words).encode())).tolist())
    for size in (8, 9, 12, 14, 20, 60):
        found = 0
        for seed in range(1000):
            words = random.Random(seed).choices(VOCABULARY, k=size + (size - 4) // 4)
            found += bool(keys(words[:size]) & keys(words))
        assert found >= 985, size


def test_bitmaps_never_refuse_similar_texts(spark):
    rows = []
    for seed in range(400):
        own = random.Random(seed)
        a = own.choices(VOCABULARY[:own.choice([3, 400])], k=own.randint(5, 900))
        rate = own.choice([0.0, 0.01, 0.02, 0.2, 0.3])
        b = [w if own.random() >= rate else "changed" for w in a]
        runs = [near_copies.shingles(" ".join(t).encode()) for t in (a, b)]
        similar = near_copies.alignment(*runs) >= near_copies.SIMILARITY
        rows.append((len(runs[0]), near_copies.bitmap(runs[0]).tolist(), len(runs[1]), near_copies.bitmap(runs[1]).tolist(), similar))
    pairs = spark.createDataFrame(rows, "a int, x array<long>, b int, y array<long>, similar boolean")
    asked = pairs.withColumn("asked", near_copies.may_be_similar("a", "x", "b", "y", near_copies.SIMILARITY))
    counts = {tuple(r)[:2]: r["count"] for r in asked.groupBy("similar", "asked").count().collect()}
    assert counts.get((True, False), 0) == 0 and counts[True, True] > 50
    assert counts[False, False] > 2 * counts.get((False, True), 0)


def test_alignment_counts_shingles_in_order():
    a, b = (near_copies.shingles(t.encode()) for t in ("a b c d e f g h", "a b c d e f g x"))
    assert len(a) == 4 and near_copies.alignment(a, b, 0.5) == pytest.approx(3 / 5)
    assert near_copies.alignment(a, a) == 1.0
    assert near_copies.alignment(a, a[::-1], 0.1) == pytest.approx(1 / 7)


# Invented personal data in the forms that the patterns name, right and broken.
PERSONAL = ["mail a.b@x.example.org, c@d or e@@f.gh_i@j.kl!", "10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 000255.1.1.1", "1" * 6000 + "." * 50,
            "4111 1111 1111 1111 then 4111-1111-1111-1112, 4" + "0" * 30, "+1 (555) 010-9999 ext, +12 34, +49 (0) 30 1234567 .",
            "a" * 20000, "@" * 2000, "call me: (555) 010-4477 or write to jo.doe at mail dot example dot org"]


def test_strict_personal_data(spark):
    def plain(text):
        found = []
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                              ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text) if len(text) < 5000 else ():
                digits = [int(c) for c in m[0] if c in "0123456789"]
                doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
                if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == "card" and 14 <= len(digits) <= 19 and doubled % 10 == 0 or kind == "phone" and 10 <= len(digits) <= 15):
                    found.append((kind, *m.span()))
        return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))

    random_texts = ["".join(RANDOM.choice("a1.@+ -()4_%") for _ in range(60)) for _ in range(3000)]
    for text in PERSONAL + random_texts:
        assert personal_data.strict_spans(text) == plain(text), text[:80]


def test_looser_personal_data_is_learned(spark):
    texts = PERSONAL + ODD_TEXTS + [f"phone: (555) 010-{n}" for n in range(1000, 1200)] + [f"order no 12 345-{n} 99" for n in range(1000, 1200)]
    masked = [r["text"] for r in personal_data.masked(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[7].startswith("call me: <phone> or write to ")
    assert masked[len(PERSONAL)] is None and masked[len(PERSONAL) + 1] == ""
    assert masked[-1] == texts[-1]


def test_token_records_round_trip(spark):
    texts = ODD_TEXTS + [prose(400, s) for s in range(40)] + ["an end<|endoftext|> inside", "<|endoftext|>"]
    docs = table(spark, texts)
    index = token_records.write_token_records(docs.repartition(3), new_run_dir(spark, "records"))
    rows = token_records.read_token_records(index).orderBy("doc_id").collect()
    library = Tokenizer.from_file(token_records.default_tokenizer())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert row["start"] == start and np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        start += len(ids)
    one = index.where("doc_id = 12").first()
    with open(one["file"].replace("file:", ""), "rb") as f:
        f.seek(one["at"])
        assert struct.unpack("<Q", f.read(8))[0] == one["length"] - 16
    empty = token_records.write_token_records(table(spark, []), new_run_dir(spark, "records"))
    assert token_records.read_token_records(empty).count() == 0


def test_record_checksum():
    crc = 0xE3069283  # CRC-32C of the digits 1 to 9
    assert token_records.masked_crcs([b"123456789"])[0] == ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    broken = bytearray(token_records.framed([b"some data here"])[0])
    broken[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframed(bytes(broken))


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/a?b#c", "http://a.example.com/en/", "https://x.com/other", "http://x.com", "http://p.net/es/1",
            "http://p.net/fr/1", "http://notnet/es/", None, "no scheme", "http://cheap-casino-pills.example/buy-now", "http://library.example/en/books", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rows = url_filter.filtered(pages, url_filter.trained(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [(r["host"], r["path"]) for r in rows] == [
        ("www.example.com", "/en/a"), ("a.example.com", "/en/"), ("x.com", "/other"), ("x.com", ""), ("p.net", "/es/1"), ("p.net", "/fr/1"),
        ("notnet", "/es/"), ("", ""), ("", ""), ("cheap-casino-pills.example", "/buy-now"), ("library.example", "/en/books"), ("b:", "//c/d")]
    assert [r["rule"] for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", None, "net/es/", "net/fr/"] + [None] * 6
    assert [rows[i]["verdict"] for i in (0, 1, 2, 4, 5, 9, 10)] == ["allow", "block", "allow", "block", "block", "block", "allow"]


def test_long_urls(spark):
    url = "http://cheap-casino-pills.example/" + "é日" * 500_000
    pages = spark.createDataFrame([(1, url), (2, "http://a.example/é🙂b")], "page_id bigint, url string")
    rows = url_filter.filtered(pages, url_filter.trained(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert len(rows[0]["path"]) == 1_000_001 and {r["verdict"] for r in rows} <= {"allow", "block"}
    assert url_filter.filtered(pages.limit(0), url_filter.trained(url_filter.labelled_urls(spark))).count() == 0
    grams = url_filter._features(spark.createDataFrame([("aé", "/🙂")], "host string, path string")).first()["_grams"]
    marked = "^aé /🙂$"
    assert sorted(grams) == sorted(marked[i:i + n] for i in range(len(marked)) for n in (3, 4, 5))


def test_quality_measures(spark):
    texts = ODD_TEXTS + [prose(60, 1), prose(30, 2) + "\n" + prose(30, 2), "la " * 50, prose(9, 3) * 2, "a\nb\n\n \na\n a\nb" + prose(30, 4),
                         " | ".join(prose(40, 5).split()), prose(40, 6) + "\nAll rights reserved.", "a$$ b## " + prose(25, 7)]
    blank = r"[\x20\x09-\x0D]+"
    for row, text in zip(line_cleaning.judged(table(spark, texts)).orderBy("doc_id").collect(), texts, strict=True):
        words = [w for w in re.split(blank, text or "") if w]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.sub(blank, "", x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    verdicts = [r["kept"] for r in line_cleaning.judged(table(spark, texts)).orderBy("doc_id").collect()][len(ODD_TEXTS):]
    assert verdicts == [True, False, False, False, True, False, True, True]


def test_long_lines_may_mention_a_notice(spark):
    article, other = (" ".join(prose(300, seed).split()) for seed in (8, 9))
    texts = [f"{article} privacy policy {other}", article + "\nRead our privacy policy.", "日本" * 400 + " terms of use " + article,
             " ".join(["All rights reserved. See our terms of use and the privacy policy of this place."] * 4) + "\n" + article]
    rows = line_cleaning.judged(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in rows] == [texts[0], article, texts[2], article] and all(r["kept"] for r in rows)


def test_toxicity_late_in_texts_without_spaces():
    """The texts and the insult in them are made up, of random characters."""
    known = ["".join(chr(0x4E00 + ord(c)) for c in word) for word in VOCABULARY]

    def text(seed, toxic):
        own = random.Random(seed)
        return "".join(own.choices(known, k=20)) + ("\u9f98\u9f49\u9f96\u9f97" if toxic else "") + "".join(own.choices(known, k=5))

    model = toxicity.fitted([text(s, s % 2) for s in range(2000)], [s % 2 for s in range(2000)])
    assert np.mean([(model.score(text(s, s % 2)) >= 0.5) == s % 2 for s in range(1000, 1200)]) > 0.95
    assert not any(len(w) > toxicity.LONG for w in model.known)


def test_toxicity_of_unseen_spellings(spark):
    """The insults are made up; the held-out texts use endings that training never saw."""
    ends = [a + b for a in "abcdefgh" for b in "rstlnm"]
    text = lambda seed, toxic, end: prose(60, seed) + (f" grumblok{end} " if toxic else " ") + prose(20, seed + 5000)
    train = [(text(s, s % 2, ends[s // 2 % 30]), s % 2) for s in range(3000)]
    model = toxicity.fitted(*map(list, zip(*train)))
    scores = [(model.score(text(s, s % 2, ends[30 + s // 2 % 18])), s % 2) for s in range(10000, 10400)]
    assert np.mean([(p >= 0.3) == y for p, y in scores]) > 0.95
    assert 0 <= model.score(None) <= 1 and model.score("") == model.score("...")
    docs = table(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.without_toxic(docs, labels, 1.1).count() == len(ODD_TEXTS)
    assert docs.where(toxicity.held_out(F.col("doc_id"))).count() == sum(zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(ODD_TEXTS)))


def test_shards(spark):
    tree = shard_tree.balanced(2, 2, 3)
    docs = spark.range(20000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("clash"))
    rows = shard_tree.placed(docs.withColumn("grown", shard_tree.shard_of(F.col("doc_id"), shard_tree.with_new_shard(tree))), tree,
                             rows_per_task=100).collect()
    assert all(r["grown"] in (r["shard"], 12) for r in rows) and any(r["grown"] == 12 for r in rows)
    for shard in range(12):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 1400 < len(slots) < 1950
    odd = spark.createDataFrame([(None,), (1,), (1,)], "doc_id bigint")
    assert shard_tree.placed(odd, tree).count() == 3 and shard_tree.placed(odd.limit(0), tree).count() == 0


def test_archives_with_long_urls(spark):
    urls = ["http://a.example/1", "data:," + "é" * 12000, "http://a.example/3", "http://a.example/" + "x" * 300000, "http://a.example/5"]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id bigint, url string, html string").coalesce(1)
    files = archives.write_archives(pages, new_run_dir(spark, "warc"))
    for size in (5000, 16 << 20):
        rows = {r["record_id"]: r for r in archives.read_archives(files, size).collect()}
        assert [unquote(rows[f"<urn:page:{i}>"]["target_uri"]) for i in range(len(urls))] == urls
        assert [rows[f"<urn:page:{i}>"]["payload"] for i in range(len(urls))] == [f"page {i}".encode() for i in range(len(urls))]


def test_archives_with_record_heads_inside_pages(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [None, "", "short", fake * 3, "x" * 70000 + fake, prose(50, 1), prose(50, 1), "é" * 60, fake + "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"] * 3
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://a.example/{i} ü\n", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string").repartition(2)
    files = archives.write_archives(pages, new_run_dir(spark, "warc"))
    for size in (300, 5000, 16 << 20):
        rows = {int(re.findall(r"-?\d+", r["record_id"])[0]): r for r in archives.read_archives(files, size).collect()}
        assert sorted(rows) == list(range(len(html)))
        for i, text in enumerate(html):
            data = (text or "").encode()
            first = html.index(text) if len(data) >= 100 else i
            assert rows[i]["payload_bytes"] == len(data) and rows[i]["payload_digest"] == "sha256:" + hashlib.sha256(data).hexdigest()
            assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))
            assert rows[i]["payload"] == (data if first == i else None)
    assert archives.read_archives(archives.write_archives(pages.limit(0), new_run_dir(spark, "warc"))).count() == 0


def test_record_heads_are_found_once(spark):
    """Random mixtures of the parts of a head, against a plain search from every place."""
    parts = ["WARC/1.", "WARC/1.1\r\n", "\r\n", "\r\n\r\n", "Content-Length: 7", "content-length:x\r\n", "Content-Length: 12 \r\n", "\n", "ab", "A: b\r\n"]
    for seed in range(3000):
        data = "".join(random.Random(seed).choices(parts, k=14)).encode()
        expected = []
        for m in re.finditer(rb"WARC/1\.", data):
            end = data.find(b"\r\n\r\n", m.start())
            field = re.search(rb"(?im)^content-length:(.*?)\r?$", data[m.start():end]) if end >= 0 else None
            if field and field[1].strip().isdigit():
                expected.append((m.start(), end + 4, end + 4 + int(field[1])))
        assert list(archives._heads(data, len(data)))[::-1] == expected, data


def test_archives_of_pages_full_of_record_heads(spark):
    html = ["WARC/1." * 150_000, "WARC/1.1\r\nContent-Length: 5\r\n" * 30_000, "end"]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string").coalesce(1)
    rows = archives.read_archives(archives.write_archives(pages, new_run_dir(spark, "warc"))).collect()
    assert sorted(r["payload"].decode() for r in rows) == sorted(html)


def test_rows_without_a_key_are_no_near_copies(spark):
    text = prose(60, 4)
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (None, None)], "doc_id bigint, text string")
    kept = near_copies.without_near_copies(docs).collect()
    assert len(kept) == 3 and [r["doc_id"] for r in kept].count(None) == 2


def test_empty_benchmark_and_documents(spark):
    docs, benchmark = table(spark, ODD_TEXTS), spark.createDataFrame([("a", prose(20, 1))], "item_id string, text string")
    assert decontamination.decontaminated(docs, benchmark.limit(0)).count() == len(ODD_TEXTS)
    assert decontamination.decontaminated(docs.limit(0), benchmark).count() == 0
