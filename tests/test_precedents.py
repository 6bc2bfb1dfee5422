"""Named cases and statutes against plain restatements.  Entries written here are made up."""

import collections
import json
import re

from acervo.operators.precedents import cited_cases, cited_together, mentions
from acervo.operators.statutes import statute_counts
from acervo.plans import analysis_jobs


def _ranked(rows):
    counts = collections.defaultdict(lambda: [0, 0, 0])
    plain = lambda n: n.lstrip("0") or "0"
    for r in rows:
        own = None
        if r["sigla_classe"] is not None and re.fullmatch("[0-9]+", r["numero_processo"] or ""):
            own = r["sigla_classe"], plain(r["numero_processo"])
            counts[own][2] += 1
        cited, similar = set(), set()
        for line in (r["jurisprudencia_citada"] or "").split("\n"):
            if m := re.fullmatch(r"([^ ].*) ([0-9]+)-[A-Z]{2}", line.rpartition(" - ")[2]) if " - " in line else None:
                cited.add((m[1], plain(m[2])))
        for entry in json.loads(r["acordaos_similares"] or "[]"):
            if m := re.fullmatch(r"(.+) ([0-9]+) [A-Z]{2} [0-9]{8}", entry or ""):
                similar.add((m[1], plain(m[2])))
        for c in cited - {own}:
            counts[c][0] += 1
        for c in similar - {own}:
            counts[c][1] += 1
    named = {c: v for c, v in counts.items() if v[0] + v[1]}
    return sorted((1 + sum(o[0] > v[0] for o in named.values()), *c, *v) for c, v in named.items())


def test_precedents_of_a_folder(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/linked_decisions.parquet").collect()
    assert sorted(map(tuple, analysis_jobs.leading_precedents(spark, sf_small).collect())) == _ranked(rows)


def test_precedents_of_odd_rows(spark):
    rows = [(1, "REsp", "0012", "A - REsp 12-SP\nB - C - REsp 0013-RJ\nREsp 14-SP\n - HC 0-DF", '["REsp 13 SP 20200101", "REsp 13 RJ 2020", null]'),
            (2, None, "13", "X - REsp 13-SP\nX - REsp 13-SP\nX - AgInt no AREsp 7-PR", ""),
            (3, "REsp", "13", None, None), (4, "REsp", "13/SP", "", "[]"), (5, "HC", "00", "A - HC 000-SP \nA - HC 12-sp", "")]
    table = spark.createDataFrame(rows, "id long, sigla_classe string, numero_processo string, jurisprudencia_citada string, acordaos_similares string")
    assert sorted(map(tuple, cited_cases(table).collect())) == [
        (1, "REsp", "13", 2, 1, 1), (2, "AgInt no AREsp", "7", 1, 0, 0), (2, "HC", "0", 1, 0, 1)]
    assert cited_cases(table.where("false")).collect() == []


def test_statutes(spark):
    cdc = "LEG:FED LEI:008078 ANO:1990\n***** CDC-90 CÓDIGO DO CONSUMIDOR \n ART:00014 ART:00006 INC:00008 ART:00014"
    rows = [(json.dumps([cdc, "LEG:FED SUM:7", " ", "\n"]),), (json.dumps([cdc.replace("ART:00006", "ART:000")]),), (None,), ("",), ("[]",), ("[null]",),
            ("LEG:FED SUM:7",), ("[broken",), ("[broken",)]
    got = {(r.statute, r.article): r.decisions for r in statute_counts(spark.createDataFrame(rows, "referencias_legislativas string")).collect()}
    name = "CDC-90 CÓDIGO DO CONSUMIDOR"
    assert got == {(name, "14"): 2, (name, "6"): 1, (name, "0"): 1, ("LEG:FED SUM:7", None): 2, ("[broken", None): 2}


def test_statutes_of_a_folder(spark, sf_small):
    want = collections.Counter()
    for (text,) in spark.read.parquet(f"{sf_small}/acordaos.parquet").select("referencias_legislativas").collect():
        try:
            entries = json.loads(text or "[]")
        except ValueError:
            entries = [text]
        found = set()
        for e in entries:
            if e and e.strip():
                lines = e.split("\n")
                name = next((x.split("*****", 1)[1] for x in lines if "*****" in x), lines[0]).strip()
                found |= {(name, a.lstrip("0") or "0") for a in re.findall("ART:([0-9]+)", e)} or {(name, None)}
        want.update(found)
    assert want and {(r.statute, r.article): r.decisions for r in analysis_jobs.cited_statutes(spark, sf_small).collect()} == want


def _related(cited, most=5):
    counts, pairs = collections.Counter(), collections.defaultdict(collections.Counter)
    for cases in cited:
        counts.update(cases)
        for a in cases:
            pairs[a].update(cases - {a})
    out = []
    for a, others in pairs.items():
        best = sorted((-n / (counts[a] + counts[b] - n), b, n) for b, n in others.items())[:most]
        out += [(*a, i, *b, n, -overlap) for i, (overlap, b, n) in enumerate(best, 1)]
    return sorted(out)


def test_cases_cited_together(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/linked_decisions.parquet")
    cited = [{tuple(c) for c in r.cited} for r in mentions(table).select("cited").collect()]
    want = _related(cited)
    assert want and sorted(map(tuple, analysis_jobs.related_precedents(spark, sf_small).collect())) == want


def test_one_case_is_cited_with_all_others(spark):
    texts = [f"A - REsp 1-SP\nB - HC {i % 40}-SP\nC - REsp 1-RJ" for i in range(100)] + ["A - HC 7-SP", "", None]
    table = spark.createDataFrame([(i, "REsp", "9", t, "") for i, t in enumerate(texts)],
                                  "id long, sigla_classe string, numero_processo string, jurisprudencia_citada string, acordaos_similares string")
    cited = [{("REsp", "1"), ("HC", str(i % 40))} for i in range(100)] + [{("HC", "7")}]
    assert sorted(map(tuple, cited_together(table).collect())) == _related(cited)
    assert cited_together(table.where("false")).collect() == []
