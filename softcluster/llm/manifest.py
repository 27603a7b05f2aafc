"""A Merkle manifest of a dataset: an append log of tree nodes, from which every document's proof is read.

The documents of a language, in order of their id, are the leaves of a binary
tree; the roots of these trees are the leaves of one more, whose root names
the whole dataset.  Builders each take an aligned run of ``RUN`` leaves and
append nodes to their log as soon as they are complete, which is postorder.
The roots of the builders are the leaves of the next tier of builders, until
one is left.  Where a node stands in a log follows from its level and index
alone, so a proof is read by position, without pointers or searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: log2 of the leaves of one builder.
LEVELS = 10
RUN = 1 << LEVELS
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 over each of ``FIELDS``: ``-`` if null, else its number of UTF-8 bytes, a colon and the value."""
    texts = [columns[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(*children: bytes) -> bytes:
    return sha256("".join(c.hex() for c in children).encode()).digest()


def log_position(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where node ``index`` of ``level`` (0: leaves) stands in the log of a tree with ``leaves`` leaves.

    Before leaf ``i`` stand ``i`` leaves and the ``i - popcount(i)`` full nodes
    over them; a full node follows its last leaf by ``level`` places.  Nodes at
    the right edge that lack leaves come last, from the lowest level up.
    """
    last = ((index + 1) << level) - 1
    full = 2 * last - np.bitwise_count(last) + level
    lowest = (leaves & -leaves).bit_length()
    return np.where(last < leaves, full, 2 * leaves - leaves.bit_count() + level - lowest)


def append_log(leaves: list[bytes], height: int) -> bytearray:
    """All nodes over ``leaves``, up to ``height`` levels above them, in order of completion."""
    log = bytearray()

    def node(back: int) -> bytes:
        at = len(log) - back * DIGEST
        return bytes(log[at : at + DIGEST])

    for i, leaf in enumerate(leaves):
        log += leaf
        # The right child was just written; its subtree of 2^level - 1 nodes stands between it and the left one.
        for level in range(1, ((i + 1) & -(i + 1)).bit_length()):
            log += _parent(node(1 << level), node(1))
    n = len(leaves)
    for level in range((n & -n).bit_length(), height + 1):
        first = (n - 1) >> level << 1
        children = [first, first + 1] if (first + 1) << (level - 1) < n else [first]
        at = [int(log_position(level - 1, np.int64(c), n)) * DIGEST for c in children]
        log += _parent(*(bytes(log[a : a + DIGEST]) for a in at))
    return log


def read_paths(log: bytes, leaves: int, height: int) -> list[str]:
    """For each leaf, from the bottom up: ``<`` or ``>`` and the digest of its left or right sibling, or ``-`` without one."""
    text = log.hex()
    own = np.arange(leaves)
    steps = []
    for level in range(height):
        sibling = own ^ 1
        there = sibling << level < leaves
        at = np.where(there, log_position(level, np.where(there, sibling, 0), leaves), -1) * 2 * DIGEST
        marks = np.where(there, np.where(sibling < own, "<", ">"), "-")
        steps.append([m + text[a : a + 2 * DIGEST] if a >= 0 else m for m, a in zip(marks.tolist(), at.tolist())])
        own = own >> 1
    return ["".join(s) for s in zip(*steps)] if steps else [""] * leaves


def fold_path(digest: str, path: str) -> str:
    """The root that ``digest`` leads to by ``path`` (see :func:`read_paths`)."""
    at = 0
    while at < len(path):
        sibling = path[at + 1 : at + 1 + 2 * DIGEST] if path[at] != "-" else ""
        pair = sibling + digest if path[at] == "<" else digest + sibling
        digest = sha256(pair.encode()).hexdigest()
        at += 1 + len(sibling)
    return digest


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``height``, ``log`` and ``root`` to runs whose first column is the leaves and second the tree's size."""
    for batch in batches:
        heights, logs = [], []
        for leaves, n in zip(batch.column(0), batch.column(1).to_pylist()):
            heights.append(LEVELS if n > RUN else (n - 1).bit_length())
            logs.append(bytes(append_log(leaves.values.field("digest").to_pylist(), heights[-1])))
        made = [pa.array(heights, pa.int32()), pa.array(logs, pa.binary()), pa.array([log[-DIGEST:] for log in logs], pa.binary())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, "height", "log", "root"])


def _tier(leaves: DataFrame) -> DataFrame:
    """One row per builder from ``leaves`` (tree, place, n, digest and any more columns)."""
    more = [c for c in leaves.columns if c not in ("tree", "place", "n", "digest")]
    runs = leaves.groupBy("tree", F.shiftright("place", LEVELS).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", *more))).alias("leaves"), F.first("n").alias("n")
    )
    runs = runs.select("leaves", "n", "tree", "run")
    kind = runs.schema["leaves"].dataType.simpleString()
    return runs.mapInArrow(_build, f"leaves {kind}, n long, tree string, run long, height int, log binary, root binary").checkpoint()


def _tiers(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """Tiers of builders, lowest first; in the last one every tree has one builder."""
    tiers = [_tier(leaves)]
    while largest > RUN:
        largest = -(-largest // RUN)
        above = tiers[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("n") / RUN).alias("n"), F.col("root").alias("digest"))
        tiers.append(_tier(above))
    return tiers


def _number(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Adds ``place`` (from 0, by ``order``) and ``n`` within each ``tree``; also gives the largest ``n``.

    Rows are sorted across all tasks, so a tree may span many of them; only
    the number of rows of each tree in each task is gathered.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    rows = rows.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row"))
    sizes = rows.groupBy("tree", "task").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("size").over(Window.partitionBy("tree")).alias("n")).checkpoint()
    largest = shifts.agg(F.max("n")).first()[0] or 0
    return rows.join(shifts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift"), largest


@dataclass
class Manifest:
    """``documents``: builders over documents; ``above``: those over them, lowest first; ``top``: those over the trees.

    ``trees`` has the place of each language's tree among all.
    """

    documents: DataFrame
    above: list[DataFrame]
    top: list[DataFrame]
    trees: DataFrame


def build_manifest(documents: DataFrame, received: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``documents`` (doc_id, source, lang, n_chars, text).

    Trees are ordered by lang, null first.  ``received`` gives other values of
    some columns, as a reader of the dataset has got them; :func:`prove`
    checks them against the manifest.  Rows with the same doc_id are leaves
    each, in order of their digest.  Further columns are ignored.
    """
    columns = {name: F.col(name) for name in FIELDS}
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = documents.select(
        tree.alias("tree"),
        "doc_id",
        F.unhex(document_digest(columns)).alias("digest"),
        F.unhex(document_digest(columns | (received or {}))).alias("received"),
    )
    tiers = _tiers(*_number(leaves, ["doc_id", "digest"]))
    roots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    trees, n_trees = _number(roots, ["name"])
    trees = trees.checkpoint()
    return Manifest(tiers[0], tiers[1:], _tiers(trees.drop("name"), n_trees), trees)


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole path of each leaf of upper builders, from (log, height, leaves, path, tree)."""
    for batch in batches:
        for log, height, leaves, path, tree in zip(*(c.to_pylist() for c in batch.columns)):
            paths = [p + path for p in read_paths(log, len(leaves), height)]
            yield pa.RecordBatch.from_arrays([pa.array([tree] * len(paths)), pa.array([x["place"] for x in leaves], pa.int64()), pa.array(paths)], names=["tree", "place", "path"])


def _paths(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths (tree, place, path) of the leaves of the lowest of ``tiers``, given those of the highest one's builders."""
    for tier in reversed(tiers):
        joined = tier.join(paths.withColumnRenamed("place", "run"), ["tree", "run"]).select("log", "height", "leaves", "path", "tree")
        paths = joined.mapInArrow(_descend, "tree string, place long, path string")
    return paths


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document from (log, height, leaves, path, subroot)."""
    for batch in batches:
        for log, height, leaves, above, subroot in zip(*batch.columns):
            digest, received = (leaves.values.field(c).to_pylist() for c in ("digest", "received"))
            above = above.as_py()
            known: dict[str, str] = {}
            paths, folded = [], []
            for got, path in zip(received, read_paths(log.as_py(), len(digest), height.as_py())):
                top = fold_path(got.hex(), path)
                # All sound documents of a run lead to the same node.
                if top not in known:
                    known[top] = fold_path(top, above)
                paths.append(path + above)
                folded.append(known[top])
            columns = [leaves.values.field("doc_id"), *map(pa.array, ([d.hex() for d in digest], [subroot.as_py()] * len(digest), paths, folded))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "leaf", "subroot", "path", "folded_root"])


def prove(manifest: Manifest) -> DataFrame:
    """Every document's ``leaf``, ``subroot``, ``root``, ``path`` and ``folded_root``.

    ``path`` lists the siblings up to the root (:func:`read_paths`);
    ``folded_root`` is the root to which the document leads as it was received,
    equal to ``root`` if it is unaltered.
    """
    root = manifest.top[-1].select(F.lower(F.hex("root"))).first()
    start = manifest.top[-1].select("tree", F.col("run").alias("place"), F.lit("").alias("path"))
    subroot = F.lower(F.hex("digest")).alias("subroot")
    trees = manifest.trees.select("place", F.col("name").alias("tree"), subroot).join(_paths(manifest.top, start).drop("tree"), "place")
    paths = _paths(manifest.above, trees.select("tree", F.lit(0).cast("long").alias("place"), "path"))
    paths = paths.join(trees.select("tree", "subroot"), "tree").withColumnRenamed("place", "run")
    runs = manifest.documents.join(paths, ["tree", "run"]).select("log", "height", "leaves", "path", "subroot")
    doc_id = manifest.documents.schema["leaves"].dataType.elementType["doc_id"].dataType.simpleString()
    proofs = runs.mapInArrow(_prove, f"doc_id {doc_id}, leaf string, subroot string, path string, folded_root string")
    return proofs.withColumn("root", F.lit(root[0] if root else None).cast("string"))
