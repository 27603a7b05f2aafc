"""Fuzzy c-means fitting of many independent groups at once.

``fit_groups`` runs the classic fuzzy c-means update for every group key of a
points table (a clustering run, one ``k`` of a sweep, ...) side by side.  A
pass over all still-running groups is one Spark job: score every point
against its group's centers, aggregate ``sum(u^m)`` and ``sum(u^m x)`` per
``(group, cluster)`` with map-side partial sums, and collect ``k`` rows per
group.  The points are persisted once, in blocks, and each pass plans from that same
table with new center values, so lineage never grows with the number of
passes.

Update rule (per group, pass ``t`` counted from 0, centers ``C(t)``):

* ``d_ij = ||x_i - c_j|| + smoothing``;
  ``u_ij = d_ij^(-2/(m-1)) / sum_l d_il^(-2/(m-1))``;
* ``candidate_j = sum_i u_ij^m x_i / sum_i u_ij^m`` (none for a zero weight sum);
* center ``j`` takes its candidate only when ``||candidate_j - c_j|| > tol``;
* a pass that moves nothing marks the group converged; otherwise the
  iteration count grows by one, and the group stops unconverged when it
  reaches ``max_iter`` (``0`` means no pass at all).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.operators.kernels import block_sums, fuzzy_sums_arrow, pack_points
from softcluster.operators.model import BROADCAST_LIMIT_BYTES, Model, ModelSet
from softcluster.storage import spread

DEFAULT_TOL = 0.7 * 0.7
DEFAULT_SMOOTHING = 0.001


@dataclass(frozen=True)
class FitParams:
    """Parameters of one fuzzy c-means fit."""

    k: int = 5
    fuzzifier: float = 10.0
    max_iter: int = 5
    tol: float = DEFAULT_TOL
    smoothing: float = DEFAULT_SMOOTHING

    def problem(self) -> str | None:
        """Why the parameters are unusable, or ``None`` when they are fine."""
        bad = (
            self.k is None
            or self.k < 1
            or self.fuzzifier is None
            or not self.fuzzifier > 1
            or self.max_iter is None
            or self.max_iter < 0
            or self.tol is None
            or self.tol < 0
            or self.smoothing is None
            or not self.smoothing > 0
        )
        return "bad_parameters" if bad else None

    def check(self) -> None:
        if self.problem():
            raise ValueError(f"invalid fuzzy c-means parameters: {self}")


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("shift", T.DoubleType(), True),
        T.StructField("moved", T.BooleanType(), False),
    ]
)


@dataclass
class FitResult:
    """Outcome of :func:`fit_groups`: final models, status and per-pass history."""

    params: dict[int, FitParams]
    initial: ModelSet
    final: ModelSet
    iterations: dict[int, int]
    converged: dict[int, bool]
    history: list[tuple] = field(default_factory=list)
    center_sets: dict[int, list[tuple]] = field(default_factory=dict)

    def history_frame(self, spark: SparkSession, key: str = "run_id") -> DataFrame:
        schema = HISTORY_SCHEMA
        if key != "run_id":
            schema = T.StructType([T.StructField(key, T.LongType(), False)] + HISTORY_SCHEMA.fields[1:])
        return spark.createDataFrame(self.history, schema)

    def status_frame(self, spark: SparkSession, key: str = "run_id") -> DataFrame:
        rows = [(int(g), int(self.iterations[g]), bool(self.converged[g])) for g in sorted(self.iterations)]
        schema = T.StructType(
            [
                T.StructField(key, T.LongType(), False),
                T.StructField("iterations", T.IntegerType(), False),
                T.StructField("converged", T.BooleanType(), False),
            ]
        )
        return spark.createDataFrame(rows, schema)

    def centers_frame(self, spark: SparkSession, key: str = "run_id") -> DataFrame:
        """Final centers, long form, with the group's ``iterations`` and ``converged``."""
        return self.final.centers_frame(spark, key).join(self.status_frame(spark, key), [key], "inner")

    def passes(self, group: int) -> int:
        """Passes made for ``group``, a last one that moved nothing included."""
        return len({row[1] for row in self.history if row[0] == group})

    def difference(self, other: "FitResult", relative: float = 1e-9) -> str | None:
        """The first group whose outcome is not that of ``other``; sums in another order may differ by ``relative``."""
        for g, model in self.final.models.items():
            same = (self.iterations[g], self.converged[g]) == (other.iterations[g], other.converged[g])
            pairs = [(a, b) for c, d in zip(model.centers, other.final.models[g].centers) for a, b in zip(c, d)]
            if not same or not all(math.isclose(a, b, rel_tol=relative, abs_tol=relative) for a, b in pairs):
                return f"group {g}"
        return None

    def moves(self, group: int) -> int:
        return sum(1 for row in self.history if row[0] == group and row[5])


def _distance(a, b) -> float:
    return math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


class PassObserver:
    """Receives each pass of a fit, for writing per-pass outputs or progress."""

    def completed(self) -> dict[int, list[tuple]]:
        """History rows of passes already finished by an earlier attempt, per group."""
        return {}

    def on_pass(self, iteration: int, before: ModelSet, after: ModelSet, moved: dict[int, bool], history: list[tuple]) -> None:
        """Called after pass ``iteration`` with ``C(t)``, ``C(t+1)`` and which groups moved."""

    def finish(self) -> None:
        """Called once the last pass is made."""


def fit_groups(
    points: DataFrame,
    initial: ModelSet,
    params: dict[int, FitParams],
    key: str = "run_id",
    features: str = "features",
    observer: PassObserver | None = None,
    sums: Callable[[DataFrame, ModelSet, str, str], DataFrame] | None = None,
    cache: bool = True,
    stop_after: int | None = None,
) -> FitResult:
    """Fit fuzzy c-means for every group of ``initial`` over its rows of ``points``.

    ``points`` has the group column ``key`` and the vector column ``features``;
    ``initial`` holds ``C(0)`` with each group's fuzzifier and smoothing, and
    which groups share the points of one key.
    Parameters and widths must have been validated (see
    :func:`validate_group`).  ``observer`` gets every pass, and its
    ``completed`` history lets a stopped fit resume after its last finished
    pass with the same result.  The rows the passes read are persisted unless
    ``points`` is cached already or ``cache`` is false; pass ``cache=False``
    when ``points`` is held by the caller.  ``stop_after`` ends every group
    after so many passes in all, to be continued later.
    """
    spark = points.sparkSession
    for g, p in params.items():
        p.check()
    current = {g: initial.models[g] for g in params}
    iterations = {g: 0 for g in params}
    converged = {g: False for g in params}
    history: list[tuple] = []
    center_sets = {g: [current[g].centers] for g in params}
    passes = {g: 0 for g in params}

    if observer is not None:
        for g, rows in observer.completed().items():
            if g not in params:
                continue
            for t in sorted({r[1] for r in rows}):
                pass_rows = sorted((r for r in rows if r[1] == t), key=lambda r: r[2])
                history.extend(pass_rows)
                new_centers = tuple(tuple(r[3]) for r in pass_rows)
                passes[g] = t + 1
                if any(r[5] for r in pass_rows):
                    iterations[g] += 1
                    current[g] = current[g].with_centers(new_centers)
                    center_sets[g].append(current[g].centers)
                else:
                    converged[g] = True

    def running(g):
        return not converged[g] and iterations[g] < params[g].max_iter and (stop_after is None or passes[g] < stop_after)

    active = [g for g in params if running(g)]
    cached = None
    if active:
        used = sorted({int(initial.points_key(g)) for g in active})
        work = points.select(key, features).filter(F.col(key).isin(used))
        if cache and not points.is_cached:
            work = spread(work)
            if sums is None and initial.n_doubles() * 8 <= BROADCAST_LIMIT_BYTES:
                used_models = ModelSet({g: current[g] for g in active}, initial.shares)
                work, sums = pack_points(work, used_models, key, features), block_sums
            cached = work.persist(StorageLevel.MEMORY_AND_DISK)
            work = cached
    sums = sums or fuzzy_sums_arrow
    try:
        while active:
            models = ModelSet({g: current[g] for g in active}, initial.shares)
            subset = work.filter(F.col(key).isin(sorted({int(models.points_key(g)) for g in active})))
            rows = sums(subset, models, key, features).collect()
            by_group: dict[int, dict[int, tuple]] = {g: {} for g in active}
            for r in rows:
                by_group[int(r[key])][int(r["cluster_id"])] = (r["vector_sum"], r["weight_sum"])
            before = models
            after_models = {}
            moved_any = {}
            pass_rows = []
            for g in active:
                p = params[g]
                t = passes[g]
                old = current[g].centers
                new = []
                moved_flags = []
                for j, center in enumerate(old):
                    vector_sum, weight_sum = by_group[g].get(j, (None, 0.0))
                    if vector_sum is None or not weight_sum or weight_sum <= 0:
                        shift = None
                        candidate = None
                    else:
                        candidate = tuple(v / weight_sum for v in vector_sum)
                        shift = _distance(candidate, center)
                    moved = shift is not None and shift > p.tol
                    new.append(candidate if moved else center)
                    moved_flags.append(moved)
                    pass_rows.append((int(g), int(t), int(j), list(new[-1]), shift, bool(moved)))
                after_models[g] = current[g].with_centers(new)
                moved_any[g] = any(moved_flags)
                passes[g] = t + 1
                if moved_any[g]:
                    iterations[g] += 1
                    current[g] = after_models[g]
                    center_sets[g].append(current[g].centers)
                else:
                    converged[g] = True
            history.extend(pass_rows)
            if observer is not None:
                # Groups of one fit always share the pass number, except after a resume.
                for t in sorted({passes[g] - 1 for g in active}):
                    gs = [g for g in active if passes[g] - 1 == t]
                    observer.on_pass(
                        t,
                        ModelSet({g: before.models[g] for g in gs}, initial.shares),
                        ModelSet({g: after_models[g] for g in gs}, initial.shares),
                        {g: moved_any[g] for g in gs},
                        [r for r in pass_rows if r[0] in gs],
                    )
            active = [g for g in active if running(g)]
        if observer is not None:
            observer.finish()
    finally:
        if cached is not None:
            cached.unpersist()
    return FitResult(
        params=dict(params),
        initial=ModelSet({g: initial.models[g] for g in params}),
        final=ModelSet(dict(current)),
        iterations=iterations,
        converged=converged,
        history=history,
        center_sets=center_sets,
    )


def validate_group(params: FitParams, n_points: int, width: int | None, centers: list | None) -> str | None:
    """First reason a group cannot be fit: ``bad_parameters``, ``no_points`` or ``bad_centers``."""
    reason = params.problem()
    if reason:
        return reason
    if not n_points:
        return "no_points"
    if centers is None or len(centers) != params.k:
        return "bad_centers"
    if any(c is None or len(c) != width for c in centers):
        return "bad_centers"
    return None


def fit(
    points: DataFrame,
    centers: list[list[float]],
    params: FitParams,
    features: str = "features",
    observer: PassObserver | None = None,
) -> FitResult:
    """Fit one model over all rows of ``points`` from the given initial centers."""
    params.check()
    keyed = points.select(F.lit(0).cast("long").alias("_group"), F.col(features).alias("features"))
    model = Model(tuple(tuple(float(v) for v in c) for c in centers), params.fuzzifier, params.smoothing)
    return fit_groups(keyed, ModelSet({0: model}), {0: params}, key="_group", observer=observer)
