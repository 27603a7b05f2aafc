"""Near-duplicate embeddings: spherical k-means cells, and cosine products of blocks within them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.llm.components import connected_components

MIN_COSINE = 0.95
#: Vectors that the cells are fitted on, and the most cells.
SAMPLE_ROWS = 20_000
MAX_CELLS = 1_024
#: Vectors of one side of a block of cosine products, and rows of it that are multiplied at a time.
BLOCK_ROWS = 4_000
PRODUCT_ROWS = 500
#: Share of the farthest possible reach of a link that cells look beyond their borders; 1 finds every link.
REACH = 1.0
#: Enough for links in random directions: of 3,000 pairs of cosine 0.951 in 64 dimensions and 113 cells none was
#: lost, while vectors went to 8 cells each instead of 46.
USUAL_REACH = 0.4


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision, shorter vectors filled up with zeros."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(size), max(width, int(size.max(initial=0)))))
    out[np.arange(out.shape[1]) < size[:, None]] = flat
    # Scaling by the largest component first keeps squares of extreme values finite.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Unit centers of ``cells`` groups of the unit rows ``x``."""
    centers = x[np.random.default_rng(seed).permutation(len(x))[:cells]]
    for _ in range(rounds):
        nearest = (x @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, x)
        norm = np.linalg.norm(sums, axis=1)
        centers = np.where(norm[:, None] > 1e-12, sums / np.maximum(norm, 1e-12)[:, None], centers)
    return centers


def _visits(x: np.ndarray, centers: np.ndarray, min_cosine: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit row of ``x``, and which cells it goes to (see :func:`_assign`)."""
    reach = reach * math.sqrt(max(0.0, 1 - min_cosine**2)) + 1e-9
    near = x[:, : centers.shape[1]] @ centers.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centers[home] @ centers.T, 0))
    margin = near[np.arange(len(x)), home][:, None] - near
    visits = (margin <= reach * apart) & (np.arange(len(centers)) < home[:, None])
    visits[np.arange(len(x)), home] = True
    return home, visits


def _worthwhile(x: np.ndarray, centers: np.ndarray, min_cosine: float, reach: float) -> np.ndarray:
    """``centers``, or only one of them if vectors visit so many cells that comparing all with all is less work."""
    cells = np.mean([_visits(part, centers, min_cosine, reach)[1].sum(axis=1).mean() for part in np.array_split(x[:2_000], 4) if len(part)])
    return centers if cells**2 < len(centers) else centers[:1]


def _assign(centers: np.ndarray, min_cosine: float, reach: float):
    """Puts each vector into the cell of its nearest center, and as a guest into others where it may have links.

    Two linked vectors of different cells lie on both sides of the plane midway
    between the two centers, and each within their angle of it.  So a vector
    visits every lower-numbered cell whose plane is within ``reach`` times that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                x = _matrix(part.column(1), centers.shape[1])
                home, visits = _visits(x, centers, min_cosine, reach)
                row, cell = np.nonzero(visits)
                took = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [took.column(0), took.column(1), took.column(2), pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                    names=["id", "vector", "copies", "cell", "home"],
                )

    return run


def _spanning_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row of a symmetric link matrix."""
    root = np.arange(len(linked))
    open_ = linked.any(axis=1)
    for start in range(len(linked)):
        if not open_[start]:
            continue
        front = np.array([start])
        open_[start] = False
        while len(front):
            root[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & open_)
            open_[front] = False
    return root


def _compare(min_cosine: float):
    """Links within one block pair: per vector the number of links, and one vector of its local component."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, copies, part, home = (table[c].to_numpy() for c in ("id", "copies", "part", "home"))
        x = _matrix(table["vector"].combine_chunks(), 0)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        linked, n_links = np.zeros((len(x), len(x)), dtype=bool), np.zeros(len(x), dtype=np.int64)
        for at in range(0, len(x), PRODUCT_ROWS):
            rows = slice(at, at + PRODUCT_ROWS)
            near = x[rows] @ x.T >= min_cosine
            # Guests meet in their own cell, and rows of one part in the pair of that part with itself.
            near &= home[rows, None] | home[None]
            if low != high:
                near &= part[rows, None] != part[None]
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
            linked[rows], n_links[rows] = near, near @ copies
        some = n_links > 0
        return pa.table({"id": ids[some], "n_links": n_links[some].astype(np.int64), "root": ids[_spanning_roots(linked)][some]})

    return run


def group_near_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
    reach: float = REACH,
    seed: int = 1,
) -> DataFrame:
    """Links, groups and representatives of near-equal ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least
    ``min_cosine``.  Returns one row per row of ``vectors``: ``vec_id``,
    ``n_links`` (other vectors linked), ``component_id`` (smallest ``vec_id``
    reachable over links) and ``kept`` (true for that one).

    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing; neither do vectors of different length, or
    rows without ``vec_id``.  Equal vectors are compared once and counted as
    often as they occur.

    Cells come from spherical k-means on a sample of ``sample_rows``; every
    vector is placed whatever the sample, and ``reach`` (see ``REACH``) sets
    how far links across borders are sought.  A cell of many vectors is split into parts, and each
    pair of parts is one task's product, which reduces its links to counts and
    a spanning forest.  So no pair leaves a task.
    """
    # Single precision is kept as it is, as it takes half the space; products are in double precision anyway.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    x = F.col("embedding").cast(kind)
    usable = (
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
        & F.exists(x, lambda v: v != 0)
    )
    valid = vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), x.alias("vector"))
    distinct = valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "vector", "copies").checkpoint()
    n = distinct.count()
    found = None
    if n:
        drawn = distinct.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) <= int(min(1.0, sample_rows / n) * (1 << 20)))
        sample = drawn.select("id", "vector").toArrow().sort_by("id")
        cells = min(MAX_CELLS, max(1, math.isqrt(n) // 2), max(1, sample.num_rows // 8))
        if sample.num_rows:
            drawn_rows = _matrix(sample["vector"].combine_chunks(), 0)
            centers = _worthwhile(drawn_rows, spherical_kmeans(drawn_rows, cells, seed=seed), min_cosine, reach)
        else:
            centers = np.ones((1, 1))
        placed = distinct.mapInArrow(
            _assign(centers, min_cosine, reach), f"id long, vector {kind}, copies long, cell int, home boolean"
        ).withColumn("width", F.size("vector"))
        parts = placed.groupBy("width", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.col("parts")).cast("int")
        pairs = (
            placed.join(parts, ["width", "cell"])
            .withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("id", "vector", "copies", "cell", "home", "width", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        )
        # Products take long for few bytes: their tasks are dealt by all keys and not merged by size.
        tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys = ["width", "cell", "low", "high"]
        found = (
            pairs.repartition(tasks, *keys)
            .groupBy(*keys)
            .applyInArrow(_compare(min_cosine), "id long, n_links long, root long")
            .checkpoint()
        )
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "id long, n_links long, root long")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = (
        distinct.join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        .checkpoint()
    )
    rows = vectors.select(F.col("vec_id"), F.when(usable, x).alias("vector"))
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return rows.join(groups, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
