"""Proofs of a dataset manifest, against trees built level by level."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from softcluster.llm import manifest
from softcluster.llm.manifest import append_log, build_manifest, fold_path, log_position, prove, read_paths

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def level_by_level(leaves):
    """The root of ``leaves`` and each leaf's siblings, in order, up to it."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, k in enumerate(at):
            siblings[i] += nodes[k ^ 1 : (k ^ 1) + 1]
            at[i] = k // 2
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def leaf(doc_id, source, lang, n_chars, text, *_):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 11, 16, 21, 64, 100])
def test_logs_hold_every_node_where_its_position_says(n):
    leaves = [digest(str(i)) for i in range(n)]
    height = (n - 1).bit_length()
    log = append_log([bytes.fromhex(x) for x in leaves], height)
    root, siblings = level_by_level(leaves)
    assert log[-32:].hex() == root
    nodes = leaves
    for level in range(height + 1):
        at = log_position(level, np.arange(len(nodes)), n)
        assert [log[32 * a : 32 * a + 32].hex() for a in at] == nodes
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    paths = read_paths(bytes(log), n, height)
    assert ["".join(s) for s in siblings] == [p.translate({ord(c): None for c in "<>-"}) for p in paths]
    assert {fold_path(x, p) for x, p in zip(leaves, paths)} == {root}
    assert n == 1 or fold_path(digest("altered"), paths[0]) != root


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_match_trees_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "RUN", 1 << levels)
    rows = [(i * 3 % 101, f"s{i % 4}", ["xa", "xa", "é", None, "\U0001f600", "￮"][i % 6], i, f"text {i}", "x", "y") for i in range(101)]
    rows += [(500, None, "", None, None, "x", "y"), (501, "s", "alone", 3, "long " * 60_000, "x", "y")]
    received = {"n_chars": F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    found = {r.doc_id: r for r in prove(build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), received)).collect()}
    assert len(found) == len(rows)

    trees = {}
    for row in sorted(rows):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    made = {name: level_by_level([leaf(*r) for r in trees[name]]) for name in names}
    root, above = level_by_level([made[name][0] for name in names])
    for name, upper in zip(names, above):
        for row, own in zip(trees[name], made[name][1]):
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root) == (leaf(*row), made[name][0], root)
            assert r.path.translate({ord(c): None for c in "<>-"}) == "".join(own + upper)
            assert (r.folded_root == root) == (row[0] % 7 != 0 or row[3] is None)


def test_repeated_rows_and_an_empty_table(spark):
    row = (1, "s", "xa", 2, "ab", "x", "y")
    frame = spark.createDataFrame([row, row, (1, "s", "xa", 2, "other", "x", "y")], SCHEMA)
    found = prove(build_manifest(frame)).collect()
    root, _ = level_by_level(sorted([leaf(*row), leaf(*row), leaf(1, "s", "xa", 2, "other")]))
    assert len(found) == 3
    assert {r.subroot for r in found} == {r.folded_root for r in found} == {root}
    assert prove(build_manifest(frame.limit(0))).count() == 0
