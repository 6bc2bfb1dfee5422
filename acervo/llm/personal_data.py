"""Find personal data: strict patterns, and a span classifier trained without labels.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual forms are
found by strict patterns and always count.  Looser forms (a phone number without a country
code, "name at host dot org") are candidates.  Six labelers vote on each: patterns of its
shape, lists of known calling and domain codes, and words in the text before it.  None is
trusted beforehand: expectation-maximisation over the votes of the whole corpus estimates
how reliable each is and how likely each candidate is right.  A logistic regression on the
candidate's own features then learns from these estimates and makes the final decision.

The corpus is summed up as counts of vote and feature patterns, of which there is a fixed
number, so what reaches the driver does not grow with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.session import with_small_batches

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_PHONE = re.compile(r"(?<![\w+.,/:=-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|[.,/][0-9])")
_LOOSE_EMAIL = re.compile(r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}(?: at | ?[(\[]at[)\]] ?)[a-z0-9-]{1,63}(?:(?: dot | ?[(\[]dot[)\]] ?)[a-z0-9-]{1,63}){1,4}+")
_DOMAIN_ENDINGS = frozenset("com org net edu gov info io de fr es br pt uk it nl eu".split())
_CALLING_AREAS = frozenset("020 030 040 069 089 0800 0900 11 21 31 91 93 800 888 877 212 310 415 555 617 646 718".split())
_CUE = re.compile(r"(?i)\b(?:tel|telephone|phone|mobile|cell|call|fax|whatsapp|e-?mail|mail|contact|write to|telefon|téléphone|teléfono|telefone|correo|courriel)\b")
_COUNTER_CUE = re.compile(r"(?i)\b(?:isbn|version|page|pages|order|invoice|article|section|no|nr|process|processo|look|looked|arrive[sd]?|price|eur|usd)\b")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` outwards, so that long runs of other characters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the usual forms, by start and then kind; positions count code points."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(digits := _digits(m[0])) < 20 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> Iterator[tuple[tuple[str, int, int], tuple[int, ...], tuple[int, ...]]]:
    """Looser forms as (span, votes, features).  A vote is 1, -1, or 0 for none."""
    def context(start: int) -> tuple[int, int]:
        before = text[max(0, start - 40):start]
        return int(bool(_CUE.search(before))), -int(bool(_COUNTER_CUE.search(before)))

    for m in _LOOSE_PHONE.finditer(text):
        digits, cue, counter = _digits(m[0]), *context(m.start())
        known = re.split(r"[^0-9]+", m[0].strip("("))[0] in _CALLING_AREAS
        bracket, even = "(" in m[0] and ")" in m[0], len(set(re.findall(r"[ .-]", m[0]))) == 1
        votes = (1 if bracket else 0, 1 if 9 <= len(digits) <= 11 else -1, 1 if known else 0, 1 if even else -1, cue, counter)
        yield ("phone", *m.span()), votes, (1, 0, bracket, len(digits) == 10, known, even, cue, -counter)
    if "dot" in text or "DOT" in text:
        for m in _LOOSE_EMAIL.finditer(text):
            cue, counter = context(m.start())
            known = re.split(r"[^a-z0-9-]+", m[0].lower().rstrip(" )]"))[-1] in _DOMAIN_ENDINGS
            bracket, signs = "(" in m[0] or "[" in m[0], bool(re.match(r"\w*[._0-9]", m[0]))
            votes = (1 if bracket else 0, 1 if signs else 0, 1 if known else -1, 0, cue, counter)
            yield ("email", *m.span()), votes, (0, 1, bracket, signs, known, 0, cue, -counter)


def estimated(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each vote pattern belongs to a right candidate, by expectation-maximisation.

    Every labeler has a table of how often it says yes, nothing or no for right and for wrong
    candidates.  It starts from the balance of votes; one vote of each kind is always assumed.
    """
    chance = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    for _ in range(rounds):
        right, wrong = chance * counts, (1 - chance) * counts
        odds = np.log((right.sum() + 1) / (wrong.sum() + 1)) * np.ones(len(votes))
        for column in votes.T:
            for vote in (-1, 0, 1):
                said = column == vote
                odds[said] += np.log((right[said].sum() + 1 + (vote > 0)) / (right.sum() + 4)) - np.log(
                    (wrong[said].sum() + 1 + (vote < 0)) / (wrong.sum() + 4))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def span_classifier(patterns: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> np.ndarray:
    """Weights of a logistic regression on the features, fitted to the estimated chances.

    ``patterns`` has votes, features and their count.  Without any, no candidate is accepted.
    """
    if not patterns:
        return np.zeros(0)
    votes, features = (np.array([p[k] for p in patterns], float) for k in (0, 1))
    counts = np.array([p[2] for p in patterns], float)
    chance, weights = estimated(votes, counts), np.zeros(features.shape[1])
    for _ in range(25):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (counts * (chance - p)) - weights
        bend = (features * (counts * p * (1 - p))[:, None]).T @ features + np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def trained(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The span classifier's weights, from the votes on every candidate of the corpus."""

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update((votes, tuple(map(int, features))) for _, votes, features in candidates(value.as_py() or ""))
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], kind), pa.array([k[1] for k in seen], kind),
                                          pa.array(list(seen.values()), pa.int64())], ["votes", "features", "n"])

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "votes array<int>, features array<int>, n bigint")
    total = rows.groupBy("votes", "features").agg(F.sum("n").alias("n")).collect()
    return span_classifier(sorted((tuple(r["votes"]), tuple(r["features"]), r["n"]) for r in total))


def all_spans(text: str, weights: np.ndarray) -> list[dict]:
    """Strict spans and the accepted candidates that touch none of them, in order."""
    strict = strict_spans(text)
    found = [{"kind": k, "start": s, "end": e, "strict": True} for k, s, e in strict]
    for (kind, start, end), _, features in candidates(text) if len(weights) else ():
        if features @ weights > 0 and all(end <= s or e <= start for _, s, e in strict):
            found.append({"kind": kind, "start": start, "end": end, "strict": False})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def personal_spans(weights: np.ndarray, text: str = "text") -> Column:
    """The spans of a text column: an array of kind, start, end and strict; none for a null or empty text."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def find(column: pa.Array) -> pa.Array:
        return pa.array([all_spans(x.as_py() or "", weights) for x in column], span)

    return find(F.col(text).cast("string"))


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, like ``<phone>``.

    A null text stays null.  Each row is treated alone; other columns pass through.
    """
    weights = trained(with_small_batches(docs), text)

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            own, parts, end = value.as_py(), [], 0
            for span in all_spans(own or "", weights):
                if span["start"] >= end:
                    parts += [own[end:span["start"]], f"<{span['kind']}>"]
                end = max(end, span["end"])
            out.append(own and "".join(parts) + own[end:])
        return pa.array(out, pa.string())

    return docs.withColumn(text, mask(F.col(text).cast("string")))


def personal_data_report(spark, folder: str) -> DataFrame:
    """Counts and places of personal data in every document; counts and digest are those of the strict patterns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(trained(docs)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in KINDS],
                        F.sha2(joined(strict), 256).alias("base_sha256"), joined("found").alias("spans"))
