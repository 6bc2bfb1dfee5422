"""Find faults in conversations and repair their structure at the least cost.

A whole conversation alternates user and assistant turns, with at most one system turn before
them.  Repairing one means to keep, rerole, delete or insert turns until it does, and to delete
blank and repeated ones.

What a turn may cost depends only on its role's initial and its fault, so a conversation becomes
a short signature of such letters.  Signatures are sorted by their endings and walked as an
automaton that shares these: each different ending is one node.  A node keeps, for every state
of the grammar, the least cost of repairing that ending and the edit to begin with, worked out
once for all conversations that end so.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.session import sent_if_small, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# Signature letters: what must go, and role initials, in upper case for a truncated turn.  Other roles are "x".
_GONE = "-"
# Grammar states are named by the last turn's initial ("" at the start).  Next turn by state, and where a conversation may end.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_FULL = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_LAST_VISIBLE = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

# By grammar state: least cost, first edit (None at the end), and the state after it.
Node = dict[str, tuple[float, str | None, str]]


def _added(state: str) -> str:
    """The initial of the turn that can be made in a state: never a system turn."""
    return _NEXT[state][-1]


def _with_inserts(node: Node) -> Node:
    """The node with the edits that begin with an inserted turn; two in a row are the most that can help."""
    for _ in range(3):
        for state in _NEXT:
            to = _added(state)
            node[state] = min(node[state], (node[to][0] + COST[INSERT], INSERT, to), key=lambda e: (e[0], e[1] or ""))
    return node


def ending() -> Node:
    """The node of the empty ending."""
    return _with_inserts({state: (0 if state in _ENDS else float("inf"), None, state) for state in _NEXT})


def before(letter: str, rest: Node) -> Node:
    """The node of an ending that begins with ``letter`` and goes on as ``rest`` does."""
    node: Node = {}
    for state in _NEXT:
        edits = [(rest[state][0] + COST[DELETE], DELETE, state)]
        if letter != _GONE:
            extra = TRUNCATED_COST if letter.isupper() else 0
            own, new = letter.lower(), _added(state)
            edits.append((rest[new][0] + COST[REROLE] + extra, REROLE, new))
            if own in _NEXT[state]:
                edits.append((rest[own][0] + COST[KEEP] + extra, KEEP, own))
        node[state] = min(edits)
    return _with_inserts(node)


def audit(nodes: list[Node]) -> str:
    """The cheapest edits, least in ASCII among equals, from the nodes of all endings, longest first."""
    out, state, at = [], "", 0
    while True:
        _, edit, state = nodes[at][state]
        if edit is None:
            return "".join(out)
        out.append(edit)
        at += edit != INSERT


def repairs(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of each different ``signature``, with the work on common endings shared."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes = "", [ending()]
        for batch in batches:
            rows = batch["signature"].to_pylist()
            costs, audits = [], []
            for signature in rows:
                backwards = signature[::-1]
                shared = 0
                while shared < min(len(last), len(backwards)) and last[shared] == backwards[shared]:
                    shared += 1
                del nodes[shared + 1:]
                for letter in backwards[shared:]:
                    nodes.append(before(letter, nodes[-1]))
                last = backwards
                costs.append(nodes[-1][""][0])
                audits.append(audit(nodes[::-1]))
            yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                             ["signature", "cost", "audit"])

    ends = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(ends).sortWithinPartitions(ends)
    return ordered.mapInArrow(walk, "signature string, cost long, audit string")


def _faults(turns: list[dict]) -> dict:
    """Counts of faults and the signature of one conversation."""
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    out = {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
           "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    letters, seen = [], set()
    for t in turns:
        role, text = t["role"], t["text"]
        same = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not _VISIBLE.search(text):
            out["blank"] += 1
            letters.append(_GONE)
        elif same in seen:
            out["duplicate"] += 1
            letters.append(_GONE)
        elif _LAST_VISIBLE.search(text)[1] not in ".!?":
            out["truncated"] += 1
            letters.append(initial.upper())
        else:
            letters.append(initial)
        seen.add(same)
    out["illegal"] = sum(a["role"][:1] + b["role"][:1] not in _LEGAL for a, b in zip(turns, turns[1:]))
    return out | {"signature": "".join(letters)}


def edited(turns: list[dict], edits: str) -> list[tuple[str, str]]:
    """(role, text) of every turn after the edits of an audit."""
    out, rest, state = [], iter(turns), ""
    for edit in edits:
        turn = None if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        state = turn["role"][:1] if edit == KEEP else _added(state)
        out.append((turn["role"] if edit == KEEP else _FULL[state], turn["text"] if turn else ""))
    return out


def repaired(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key``, fault counts, cost and audit of its repair, and its repaired turns.

    ``turns`` has ``key``, turn, role and text.  Turns are taken by number, nulls first, then by role and text,
    so repeated rows lie side by side.  A null role or text counts as one space.  A turn with a null
    key is in the conversation of that key.  ``conversations`` names, by ``key``, conversations to report
    even if they have no turns; these have no faults.  Roles other than system, user and assistant, told
    apart by their initials, can't be kept.  Other columns do not matter; an empty table gives an empty one.

    Columns: gaps (missing turn numbers), blank, duplicate and truncated (each turn's first fault), illegal
    (neighbours whose roles can't follow each other), cost, audit (K keep, R rerole, D delete, I insert) and
    repaired, an array of (role, text).
    """

    @F.arrow_udf("struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,signature:string>")
    def faults(column: pa.Array) -> pa.Array:
        return pa.array([_faults(x.as_py()) for x in column], pa.struct([
            *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal")), ("signature", pa.string())]))

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def edit(column: pa.Array, edits: pa.Array) -> pa.Array:
        return pa.array([[{"role": r, "text": t} for r, t in edited(x.as_py(), e.as_py())] for x, e in zip(column, edits)],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col(key).alias("key"), F.struct(F.col("turn").cast("long").alias("turn"), *filled).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).alias("key")).distinct(), allowMissingColumns=True)
    whole = rows.groupBy("key").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    judged = stored(whole.select("key", "rows", faults("rows").alias("f")).select("key", "rows", "f.*"), "conversations")
    plans = stored(repairs(judged), "repairs")
    out = judged.join(sent_if_small(plans, 100_000), "signature")
    return out.select(F.col("key").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                      edit("rows", "audit").alias("repaired"))


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repair of every conversation, with a digest of its turns in place of them."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired(turns, conversations).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
