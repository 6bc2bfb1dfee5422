import hashlib

import pytest

from acervo.llm import merkle_manifest as M


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes, run):
    """Root and, for each node, its siblings (left, right) on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            first = own // run * run
            paths[i].append(("".join(nodes[first:own]), "".join(nodes[own + 1:first + run])))
            at[i] = own // run
        nodes = [_h("".join(nodes[i:i + run])) for i in range(0, len(nodes), run)]
    return nodes[0], paths


@pytest.mark.parametrize("run, levels", [(2, 12), (2, 2), (3, 1)])
def test_equals_a_tree_built_in_one_piece(spark, monkeypatch, run, levels):
    monkeypatch.setattr(M, "_BAND_LEVELS", levels)
    rows = [(i, lang, None if i % 5 == 0 else f"né {i}") for lang, n in ((None, 1), ("", 2), ("pt", 37), ("é", 8), ("en", 64)) for i in range(n)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, digest string").repartition(5)
    got = M.manifest(docs, ["doc_id", "text"], run=run)
    leaf = lambda r: _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))
    groups = [[leaf(r) for r in rows if r[1] == lang] for lang in (None, "", "en", "pt", "é")]
    subtrees = [_tree(g, run) for g in groups]
    root, tops = _tree([s[0] for s in subtrees], run)
    want = sorted((own, subroot, root, path + top) for g, (subroot, paths), top in zip(groups, subtrees, tops) for own, path in zip(g, paths))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got.collect()) == want
    assert got.where(M.folded("leaf", "path") != M.manifest(docs, ["doc_id", "text"], run=run).first().root).count() == 0


def test_a_changed_row_is_found_and_a_null_one_is_not_an_empty_one(spark):
    docs = spark.createDataFrame([(1, "a", 3, ""), (2, "a", 4, None), (2, "a", 4, None), (None, None, None, None)],
                                 "doc_id long, lang string, n int, text string")
    now = docs.withColumn("now", M.row_digest("doc_id", "n", "text")).replace(3, 5, "n")
    found = M.manifest(now, ["doc_id", "n", "text"], keep=("now",))
    assert {r.doc_id for r in found.where(M.folded("now", "path") != found["root"]).collect()} == {1}
    assert found.count() == 4
    assert docs.select(M.row_digest("text")).distinct().count() == 2


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "a", "t")], "doc_id long, lang string, text string")
    one = M.manifest(docs, ["text"]).select("*", M.proof_digest("path").alias("proof")).first()
    assert one.leaf == one.subroot == one.root == _h("1:t") and one.path == [] and one.proof == _h("")
    assert M.manifest(docs.where("false"), ["text"]).collect() == []
    with pytest.raises(ValueError):
        M.manifest(docs, ["text"], run=1)
