"""Arrow kernel for the per-pass fuzzy sums.

``fuzzy_sums_arrow`` computes the same ``(key, cluster_id, vector_sum,
weight_sum)`` table as :func:`softcluster.operators.centers.fuzzy_sums`, but
each task turns its Arrow batches into NumPy matrices and reduces them all to
``k`` partial rows per group before anything leaves the task (``mapInArrow``).
The final merge is a small hash aggregate over those partial rows.  The
model (``k`` centers per group, checked to be model-sized) travels with the
task closure.
"""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.functions.vectors import element_sums, trimmed_vector
from softcluster.operators.centers import fuzzy_sums
from softcluster.operators.model import BROADCAST_LIMIT_BYTES, ModelSet
from softcluster.operators.scoring import memberships
from softcluster.storage import spread

# The task code is shipped by value, so executors need NumPy and PyArrow but
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType(), False),
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("weight_sum", T.DoubleType(), False),
        T.StructField("vector_sum", T.ArrayType(T.DoubleType(), False), False),
    ]
)


#: For each key of the points, the groups over them: group, centers, fuzzifier, smoothing.
Shipped = dict[int, list[tuple[int, np.ndarray, float, float]]]


#: Points whose numbers are worked on together, few enough to stay in the processor's cache.
CHUNK = 4096


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Distances (centers x points) for points given by coordinate (coordinates x points)."""
    dist = np.zeros((centers.shape[0], x.shape[1]))
    diff = np.empty(x.shape[1])
    for row, center in zip(dist, centers):
        for values, c in zip(x, center):
            np.subtract(values, c, out=diff)
            np.multiply(diff, diff, out=diff)
            row += diff
    return np.sqrt(dist, out=dist)


def _memberships(dist: np.ndarray, m: float, smoothing: float) -> np.ndarray:
    shifted = dist + smoothing
    ratios = (shifted.min(axis=0) / shifted) ** (2.0 / (m - 1.0))
    return ratios / ratios.sum(axis=0)


def _ship(models: ModelSet) -> Shipped:
    shipped: Shipped = {}
    for g, m in models.models.items():
        centers = np.array(m.centers, dtype=np.float64)
        shipped.setdefault(int(models.points_key(g)), []).append((int(g), centers, float(m.fuzzifier), float(m.smoothing)))
    return shipped


def _groups(keys: pa.Array, feats: pa.ListArray, models: Shipped):
    """Each group over the points of a batch: some of its rows, their coordinates (coordinates x points), and its model."""
    keys = keys.to_numpy(zero_copy_only=False)
    lengths = feats.value_lengths().to_numpy(zero_copy_only=False)
    flat = feats.flatten().to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for key in np.unique(keys):
        own = np.nonzero(keys == key)[0]
        for at in range(0, len(own), CHUNK):
            rows = own[at : at + CHUNK]
            x = None
            for g, centers, m, smoothing in models.get(int(key), []):
                d = centers.shape[1]
                if (lengths[rows] != d).any():
                    raise ValueError(f"group {g} has centers of {d} coordinates but points of other widths")
                if x is None:
                    x = flat[np.arange(d)[:, None] + starts[rows]]
                yield rows, x, g, centers, m, smoothing


class _Sums:
    """``sum(u^m)`` and ``sum(u^m x)`` of every group, added up over many points."""

    def __init__(self):
        self.groups: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, x: np.ndarray, g: int, centers: np.ndarray, m: float, smoothing: float) -> None:
        w = _memberships(_distances(x, centers), m, smoothing) ** m
        weight, vector = self.groups.setdefault(g, (np.zeros(len(centers)), np.zeros(centers.shape)))
        weight += w.sum(axis=1)
        vector += w @ x.T

    def rows(self) -> pa.RecordBatch:
        rows = [(g, j, float(w), v.tolist()) for g, sums in self.groups.items() for j, (w, v) in enumerate(zip(*sums))]
        types = (pa.int64(), pa.int32(), pa.float64(), pa.list_(pa.float64()))
        return _record_batch(rows, ("key", "cluster_id", "weight_sum", "vector_sum"), types)


def partial_sums(batches, models: Shipped):
    """Per group, ``k`` rows of ``sum(u^m)`` and ``sum(u^m x)`` over all ``batches``."""
    sums = _Sums()
    for rb in batches:
        for _, x, *model in _groups(rb.column(0), rb.column(1), models) if rb.num_rows else ():
            sums.add(x, *model)
    yield sums.rows()


def _blocks(batches, widths: dict[int, int]):
    """The coordinates of up to ``CHUNK`` points of one key as the bytes of a matrix (coordinates x points)."""
    for rb in batches:
        models = {key: [(key, np.empty((0, d)), 2.0, 1.0)] for key, d in widths.items()}
        found = [(g, x.tobytes()) for _, x, g, *_ in _groups(rb.column(0), rb.column(1), models)] if rb.num_rows else []
        yield _record_batch(found, ("key", "block"), (pa.int64(), pa.binary()))


def pack_points(points: DataFrame, models: ModelSet, key: str = "run_id", features: str = "features") -> DataFrame:
    """The points that ``models`` use in blocks, for :func:`block_sums` to read many times at little cost."""
    widths = {int(models.points_key(g)): m.width for g, m in models.models.items()}
    for g, m in models.models.items():
        if m.width != widths[int(models.points_key(g))]:
            raise ValueError(f"group {g} has centers of {m.width} coordinates but points of other widths")
    inputs = points.select(F.col(key).cast("long").alias("key"), F.col(features).alias("features"))
    return inputs.mapInArrow(lambda it: _blocks(it, widths), "key long, block binary").withColumnRenamed("key", key)


def _block_sums(batches, models: Shipped):
    sums = _Sums()
    for rb in batches:
        for key, block in zip(rb.column(0).to_pylist(), rb.column(1)):
            values = np.frombuffer(block.as_buffer(), dtype=np.float64)
            for model in models.get(key, []):
                sums.add(values.reshape(model[1].shape[1], -1), *model)
    yield sums.rows()


def block_sums(blocks: DataFrame, models: ModelSet, key: str = "run_id", features: str = "features") -> DataFrame:
    """The sums of :func:`fuzzy_sums_arrow` from the blocks of :func:`pack_points`."""
    shipped = _ship(models)
    partial = blocks.select(F.col(key).alias("key"), "block").mapInArrow(lambda it: _block_sums(it, shipped), PARTIAL_SCHEMA)
    return _merged(partial, models, key)


def _record_batch(rows: list[tuple], names: tuple[str, ...], types: tuple[pa.DataType, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(types)], names=list(names))


INDEX_TERMS = ("n_points", "objective", "partition_coefficient", "partition_entropy")


def partial_indexes(batches, models: Shipped):
    """Per group, the sums of ``INDEX_TERMS`` over all points of ``batches``."""
    sums: dict[int, np.ndarray] = {}
    for rb in batches:
        for rows, x, g, centers, m, smoothing in _groups(rb.column(0), rb.column(1), models) if rb.num_rows else ():
            dist = _distances(x, centers)
            u = _memberships(dist, m, smoothing)
            entropy = -(u * np.log(np.where(u > 0, u, 1.0))).sum()
            terms = np.array([len(rows), (u**m * dist * dist).sum(), (u * u).sum(), entropy])
            sums[g] = sums[g] + terms if g in sums else terms
    rows = [(g, int(s[0]), *s[1:].tolist()) for g, s in sums.items()]
    yield _record_batch(rows, ("key", *INDEX_TERMS), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()))


def index_sums_arrow(points: DataFrame, models: ModelSet, key: str = "run_id", features: str = "features") -> DataFrame:
    """Per group, the number of its points and the sums of their objective, squared memberships and entropy."""
    shipped = _ship(models)
    inputs = points.select(F.col(key).cast("long").alias("key"), F.col(features).alias("features"))
    schema = "key long, n_points long, " + ", ".join(f"{term} double" for term in INDEX_TERMS[1:])
    partial = inputs.mapInArrow(lambda it: partial_indexes(it, shipped), schema)
    return partial.groupBy(F.col("key").alias(key)).agg(*[F.sum(term).alias(term) for term in INDEX_TERMS])


def _label_moves(batches, models: Shipped, sizes: dict[int, list[int]]):
    """Per group and center set but its first, how many points have which nearest center in the set before and in this one."""
    counts: Counter = Counter()
    for rb in batches:
        for _, x, g, centers, *_ in _groups(rb.column(0), rb.column(1), models) if rb.num_rows else ():
            before = None
            for t, own in enumerate(np.split(centers, np.cumsum(sizes[g])[:-1])):
                after = _distances(x, own).argmin(axis=0)
                if t:
                    for pair, n in zip(*(v.tolist() for v in np.unique(before * len(own) + after, return_counts=True))):
                        counts[g, t, *divmod(pair, len(own))] += n
                before = after
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
    yield _record_batch([(*place, n) for place, n in counts.items()], ("key", "set", "before", "after", "n_points"), types)


def label_moves_arrow(points: DataFrame, models: ModelSet, sizes: dict[int, list[int]], key: str = "run_id", features: str = "features") -> DataFrame:
    """Partial counts for :func:`softcluster.operators.multiset.label_moves`, a few rows per task.

    Each model holds several center sets one after another, of the given ``sizes``.
    """
    shipped = _ship(models)
    inputs = points.select(F.col(key).cast("long").alias("key"), F.col(features).alias("features"))
    schema = "key long, set int, before int, after int, n_points long"
    return inputs.mapInArrow(lambda it: _label_moves(it, shipped, sizes), schema).withColumnRenamed("key", key)


def fuzzy_sums_arrow(
    points: DataFrame, models: ModelSet, key: str = "run_id", features: str = "features"
) -> DataFrame:
    """Arrow-kernel version of the per-pass sums, same output as ``fuzzy_sums``.

    A model too large to travel with every task is joined to the points instead.
    """
    if models.n_doubles() * 8 > BROADCAST_LIMIT_BYTES:
        return fuzzy_sums(points, models, key, features)
    shipped = _ship(models)
    inputs = points.select(F.col(key).cast("long").alias("key"), F.col(features).alias("features"))
    return _merged(inputs.mapInArrow(lambda it: partial_sums(it, shipped), PARTIAL_SCHEMA), models, key)


def _merged(partial: DataFrame, models: ModelSet, key: str) -> DataFrame:
    """The sums of all tasks together."""
    width = max((m.width for m in models.models.values()), default=0)
    merged = partial.groupBy("key", "cluster_id").agg(
        F.sum("weight_sum").alias("weight_sum"),
        F.max(F.size("vector_sum")).alias("_width"),
        *[s.alias(f"_s{i}") for i, s in enumerate(element_sums(F.col("vector_sum"), None, width))],
    )
    vector = trimmed_vector([F.col(f"_s{i}") for i in range(width)], F.col("_width"))
    return merged.select(F.col("key").alias(key), "cluster_id", vector.alias("vector_sum"), "weight_sum")


def _scientific(value: float) -> str:
    """Java's text of a number below 1e-3 or from 1e7 on."""
    if not np.isfinite(value):
        return "NaN" if value != value else "Infinity" if value > 0 else "-Infinity"
    mantissa, _, power = repr(abs(value)).partition("e")
    whole, _, part = mantissa.partition(".")
    digits = (whole + part).lstrip("0")
    exponent = int(power or 0) + len(whole) - 1 - (len(whole + part) - len(digits))
    digits = digits.rstrip("0")
    if len(digits) == 1 and abs(value) < 1e-300:
        # The smallest numbers are told apart by one digit; Java writes the nearest two.
        digits = f"{abs(value):.1e}".partition("e")[0].replace(".", "")
    return f"{'-' if value < 0 else ''}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def number_texts(values: np.ndarray) -> pa.Array:
    """The shortest text in Java's format that reads as each value."""
    text = pa.array(values).cast(pa.string())
    text = pc.if_else(pc.match_substring(text, "."), text, pc.binary_join_element_wise(text, ".0", ""))
    size = np.abs(values)
    far = ~((size >= 1e-3) & (size < 1e7) | (size == 0))
    return pc.replace_with_mask(text, pa.array(far), pa.array([_scientific(v) for v in values[far].tolist()], pa.string()))


def _lines(batches, sep: str, opening: str, closing: str):
    for rb in batches:
        vectors = rb.column(rb.num_columns - 1)
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        borders = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        texts = pa.ListArray.from_arrays(borders, number_texts(vectors.flatten().to_numpy(zero_copy_only=False)))
        line = pc.binary_join_element_wise(opening, pc.binary_join(texts, sep), closing, "")
        yield pa.RecordBatch.from_arrays([*rb.columns[:-1], line], names=[*rb.schema.names[:-1], "value"])


def vector_lines(df: DataFrame, keys: list[str], column: str, sep: str = ",", brackets: str = "") -> DataFrame:
    """``keys`` and ``value``, the coordinates of ``column`` as text.

    The same lines as those of :mod:`softcluster.functions.format`, for whole tables.
    """
    opening, closing = brackets[:1], brackets[1:]
    schema = T.StructType([*df.select(*keys).schema.fields, T.StructField("value", T.StringType())])
    return df.select(*keys, column).mapInArrow(lambda it: _lines(it, sep, opening, closing), schema)


def _score(batches, models: Shipped, columns: tuple[str, ...]):
    for rb in batches:
        if rb.num_rows == 0:
            continue
        for rows, x, g, centers, m, smoothing in _groups(rb.column(0), rb.column(2), models):
            dist = _distances(x, centers)
            out = {"key": pa.array(np.full(len(rows), g)), "point_id": rb.column(1).take(pa.array(rows))}
            if "features" in columns:
                out["features"] = rb.column(2).take(pa.array(rows))
            if "label" in columns:
                out["label"] = pa.array(dist.argmin(axis=0).astype(np.int32))
            if "membership" in columns:
                borders = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(centers))
                out["membership"] = pa.ListArray.from_arrays(borders, pa.array(_memberships(dist, m, smoothing).T.ravel()))
            yield pa.RecordBatch.from_pydict(out)


SCORES = {"features": "array<double>", "label": "int", "membership": "array<double>"}


def score_points(points: DataFrame, models: ModelSet, columns: tuple[str, ...] = ("label", "membership"), key: str = "run_id") -> DataFrame:
    """``key``, ``point_id`` and the chosen ``columns`` (of ``SCORES``) of every point and group over it.

    The same values as :func:`softcluster.operators.scoring.memberships`, for
    whole tables: NumPy scores a batch of points at a time, and points that
    many groups share are read once.
    """
    if models.n_doubles() * 8 > BROADCAST_LIMIT_BYTES:
        return memberships(points, models, key).select(key, "point_id", *[c for c in SCORES if c in columns])
    shipped = _ship(models)
    fields = ", ".join(f"{c} {t}" for c, t in SCORES.items() if c in columns)
    inputs = points.select(F.col(key).cast("long").alias("key"), "point_id", "features")
    kind = points.schema["point_id"].dataType.simpleString()
    scored = inputs.mapInArrow(lambda it: _score(it, shipped, columns), f"key long, point_id {kind}, {fields}")
    return scored.withColumnRenamed("key", key)


def _first_distinct(batches, n: int):
    for rb in batches:
        keys, ids = (rb.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
        rows = []
        for key in np.unique(keys):
            own = np.nonzero(keys == key)[0]
            own = own[np.argsort(ids[own], kind="stable")]
            seen: dict[tuple, int] = {}
            for at in range(0, len(own), 4 * n):
                part = own[at : at + 4 * n]
                for point, x in zip(ids[part].tolist(), rb.column(2).take(pa.array(part)).to_pylist()):
                    if len(seen) < n:
                        seen.setdefault(tuple(v + 0.0 for v in x), point)
                if len(seen) >= n:
                    break
            rows += [(int(key), point, list(x)) for x, point in seen.items()]
        columns = [[r[c] for r in rows] for c in range(3)]
        types = (pa.int64(), pa.int64(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "point_id", "features"])


def first_distinct_vectors(points: DataFrame, n: int, key: str | None = None) -> dict[int, list[tuple]]:
    """Per ``key``, the vectors of the first ``n`` points in ``point_id`` order that differ from all earlier ones.

    Each Arrow batch keeps only its own first ``n`` distinct vectors of a key.
    A vector among the first ``n`` overall is among them wherever its first
    point lies, so that few rows are shuffled.  Without ``key`` all points
    count together, under 0.
    """
    group = F.col(key).cast("long") if key else F.lit(0).cast("long")
    vectors = points.select(group.alias("key"), F.col("point_id").cast("long").alias("point_id"), "features")
    local = vectors.mapInArrow(lambda it: _first_distinct(it, n), "key long, point_id long, features array<double>")
    firsts = local.groupBy("key", "features").agg(F.min("point_id").alias("point_id"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("point_id"))
    found: dict[int, list[tuple]] = {}
    for r in sorted(firsts.withColumn("_r", place).filter(F.col("_r") <= n).collect(), key=lambda r: (r.key, r.point_id)):
        found.setdefault(r.key, []).append(tuple(r.features))
    return found


def _smallest_distinct(batches, n: int):
    for rb in batches:
        if rb.num_rows == 0:
            continue
        feats = rb.column(0)
        lengths = feats.value_lengths().to_numpy(zero_copy_only=False)
        if len(set(lengths.tolist())) != 1:
            rows = sorted({tuple(v) for v in feats.to_pylist() if v is not None})[:n]
        else:
            d = int(lengths[0])
            flat = feats.flatten().to_numpy(zero_copy_only=False).reshape(-1, d) + 0.0
            uniq = np.unique(flat, axis=0)
            rows = [tuple(r) for r in uniq[:n].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(r) for r in rows], pa.list_(pa.float64()))], names=["features"]
        )


def smallest_distinct_vectors(df: DataFrame, column: str, n: int) -> list[list[float]]:
    """The ``n`` smallest distinct vectors of ``column`` in lexicographic order.

    Each Arrow batch is reduced to its own ``n`` smallest distinct vectors in
    the task; the global answer is among those, so only ``batches * n`` rows
    are shuffled and sorted, never the whole column.
    """
    schema = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    vectors = df.select(F.col(column).alias("features")).filter(F.col("features").isNotNull())
    local = spread(vectors).mapInArrow(lambda it: _smallest_distinct(it, n), schema)
    return [list(r.features) for r in local.distinct().orderBy("features").limit(n).collect()]
