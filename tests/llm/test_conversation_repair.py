"""All turns here are made up for the tests."""

import heapq
import itertools
import random

from acervo.llm.conversation_repair import repair_digests, repaired, repairs

SCHEMA = "conv_id long, turn int, role string, text string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(signature):
    """Least cost and audit by searching all edits of one conversation, cheapest first."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(signature) and state in ("", "a"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        made = NEXT[state][-1]
        heapq.heappush(heap, (cost + 5, audit + "I", at, made))
        if at < len(signature):
            letter = signature[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state))
            if letter != "-":
                extra = 5 * letter.isupper()
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, made))
                if letter.lower() in NEXT[state]:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, letter.lower()))


def test_every_short_signature_and_long_ones_get_the_cheapest_edits(spark):
    letters, rng = "suaxSUAX-", random.Random(5)
    signatures = ["".join(p) for n in range(4) for p in itertools.product(letters, repeat=n)]
    signatures += ["".join(rng.choices(letters, k=rng.randint(5, 60))) for _ in range(300)]
    rows = repairs(spark.createDataFrame([(s,) for s in signatures + signatures[:50]], "signature string")).collect()
    assert {r.signature: (r.cost, r.audit) for r in rows} == {s: _cheapest(s) for s in signatures}
    assert len(rows) == len(set(signatures))


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Good day."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 3, "user", " \n"),
            (1, 4, "user", "And then?"), (1, 5, "user", "It rains."),
            (2, None, None, None), (2, 7, "tool", "42."), (2, 8, "assistant", "so it is")]
    extra = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", rows string")
    known = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    out = {r.conv_id: r for r in repaired(extra, known).collect()}
    assert set(out) == {1, 2, 3}
    one = out[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 0, 3)
    assert (one.cost, one.audit) == (5, "KKDDKR")
    assert [tuple(t) for t in one.repaired] == [("user", "Good day."), ("assistant", "Hello!"), ("user", "And then?"), ("assistant", "It rains.")]
    assert (out[2].gaps, out[2].blank, out[2].truncated, out[2].illegal, out[2].audit, out[2].cost) == (0, 1, 1, 2, "DDD", 6)
    assert tuple(out[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])


def test_digest_of_repaired_turns_and_empty_table(spark):
    import hashlib
    rows = spark.createDataFrame([(1, 0, "user", "A."), (1, 1, "assistant", "B.")], SCHEMA)
    assert repair_digests(rows).first().repaired_sha256 == hashlib.sha256(b"user:A.\nassistant:B.").hexdigest()
    none = rows.where("false")
    assert repair_digests(none).collect() == []
    assert repair_digests(none, rows.select("conv_id")).first().repaired_sha256 == hashlib.sha256(b"").hexdigest()
