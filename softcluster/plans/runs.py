"""Requested clustering runs: their points, initial centers, validation and fit.

``fit_runs`` lists the requests.  Each run clusters one source:

* ``point_lines``: the validated points of its dataset;
* ``meter_readings``: one point per distinct reading, coordinates from the
  run's ``feature_cols`` (nulls as 0.0);
* ``point_changes``: the current points of its dataset after merging the
  change feed, keeping vectors of the declared width.

Initial centers come from ``initial_centers`` (``init = 'given'``) or are
drawn from the run's own points with its ``sample_key`` (``'sample'``).  All
runs of a request set share one points table, staged once in the checkpoint
folder; runs over the same dataset or the same meter columns use the same rows
of it.  Every fit pass advances all runs in one job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.operators.centers import sample_centers
from softcluster.operators.fit import (
    DEFAULT_SMOOTHING,
    DEFAULT_TOL,
    FitParams,
    FitResult,
    PassObserver,
    fit,
    fit_groups,
    validate_group,
)
from softcluster.operators.model import Model, ModelSet
from softcluster.plans.tables import table
from softcluster.sources import changes as change_feed
from softcluster.sources import lines, meters
from softcluster.storage import stage

RUN_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("point_id", T.LongType(), False),
        T.StructField("features", T.ArrayType(T.DoubleType(), True), True),
    ]
)


@dataclass(frozen=True)
class RunSpec:
    """One requested run."""

    run_id: int
    source: str
    dataset_id: int | None
    feature_cols: tuple[str, ...] | None
    params: FitParams
    init: str
    sample_key: int | None
    output_path: str


def _or(value, default):
    return default if value is None else value


def load_runs(spark: SparkSession, folder: str) -> list[RunSpec]:
    """All run requests (a small fixed table), in ``run_id`` order."""
    rows = table(spark, folder, "fit_runs").orderBy("run_id").collect()
    out = []
    for r in rows:
        out.append(
            RunSpec(
                run_id=int(r.run_id),
                source=r.source,
                dataset_id=None if r.dataset_id is None else int(r.dataset_id),
                feature_cols=None if r.feature_cols is None else tuple(r.feature_cols),
                params=FitParams(
                    k=int(r.k),
                    fuzzifier=float(r.fuzzifier),
                    max_iter=int(r.max_iter),
                    tol=float(_or(r.tol, DEFAULT_TOL)),
                    smoothing=float(_or(r.smoothing, DEFAULT_SMOOTHING)),
                ),
                init=r.init,
                sample_key=None if r.sample_key is None else int(r.sample_key),
                output_path=r.output_path,
            )
        )
    return out


@dataclass
class Prepared:
    """Points, widths, counts, initial centers and status of a set of runs.

    ``stored`` has the points of each source once, under the first run that
    uses it; ``shares`` names that run for every run.
    """

    runs: dict[int, RunSpec]
    stored: DataFrame
    shares: dict[int, int]
    widths: dict[int, int]
    counts: dict[int, int]
    initial: dict[int, list | None]
    reasons: dict[int, str | None]
    extra: dict = field(default_factory=dict)

    @property
    def points(self) -> DataFrame:
        """``(run_id, point_id, features)`` of every run."""
        return _points_by_run(self.stored, self.shares)

    def ok(self) -> list[int]:
        return [r for r in sorted(self.runs) if self.reasons[r] is None]

    def models(self, runs: list[int] | None = None) -> ModelSet:
        runs = self.ok() if runs is None else runs
        return ModelSet(
            {
                r: Model(
                    tuple(tuple(float(v) for v in c) for c in self.initial[r]),
                    self.runs[r].params.fuzzifier,
                    self.runs[r].params.smoothing,
                )
                for r in runs
            }
        )

    def ok_points(self) -> DataFrame:
        return _points_by_run(self.stored, {r: self.shares[r] for r in self.ok()})


def _first_users(runs: list[RunSpec]) -> dict[int, int]:
    """For each run, the first one that uses the same points."""
    first: dict[tuple, int] = {}
    return {r.run_id: first.setdefault((r.source, r.dataset_id, r.feature_cols), r.run_id) for r in runs}


def _points_by_run(stored: DataFrame, shares: dict[int, int]) -> DataFrame:
    """The stored points once for each run that uses them; nothing is stored anew."""
    if all(run == first for run, first in shares.items()):
        return stored.filter(F.col("run_id").isin(list(shares)))
    users = stored.sparkSession.createDataFrame([(first, run) for run, first in shares.items()], "run_id long, _user long")
    return stored.join(F.broadcast(users), "run_id").select(F.col("_user").alias("run_id"), "point_id", "features")


def line_points(spark: SparkSession, folder: str) -> DataFrame:
    """Validated points of every dataset, from the raw lines."""
    return lines.points_table(table(spark, folder, "point_lines"), table(spark, folder, "datasets"))


def _run_points(spark: SparkSession, folder: str, runs: list[RunSpec], datasets_dim: dict[int, int]) -> DataFrame:
    parts = []
    by_source = {}
    for run in runs:
        by_source.setdefault(run.source, []).append(run)
    if "point_lines" in by_source:
        pairs = spark.createDataFrame(
            [(r.run_id, r.dataset_id) for r in by_source["point_lines"]], "run_id long, dataset_id long"
        )
        pts = line_points(spark, folder)
        parts.append(pts.join(F.broadcast(pairs), ["dataset_id"]).select("run_id", "point_id", "features"))
    if "point_changes" in by_source:
        pairs = spark.createDataFrame(
            [(r.run_id, r.dataset_id, datasets_dim.get(r.dataset_id)) for r in by_source["point_changes"]],
            "run_id long, dataset_id long, dim int",
        )
        current = change_feed.current_points(table(spark, folder, "point_changes"))
        joined = current.join(F.broadcast(pairs), ["dataset_id"])
        parts.append(
            joined.filter(F.size("features") == F.col("dim")).select("run_id", "point_id", "features")
        )
    if "meter_readings" in by_source:
        readings = table(spark, folder, "meter_readings")
        for run in by_source["meter_readings"]:
            pts = meters.meter_points(readings, list(run.feature_cols))
            parts.append(
                pts.select(
                    F.lit(run.run_id).cast("long").alias("run_id"),
                    F.col("reading_id").alias("point_id"),
                    "features",
                )
            )
    if not parts:
        return spark.createDataFrame([], RUN_POINTS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _given_centers(spark: SparkSession, folder: str, run_ids: list[int]) -> dict[int, list]:
    rows = (
        table(spark, folder, "initial_centers")
        .filter(F.col("run_id").isin(run_ids))
        .dropDuplicates(["run_id", "cluster_id"])
        .collect()
    )
    found: dict[int, dict[int, list]] = {}
    for r in rows:
        found.setdefault(int(r.run_id), {})[int(r.cluster_id)] = list(r.center)
    out = {}
    for run_id in run_ids:
        by_cluster = found.get(run_id, {})
        out[run_id] = [by_cluster.get(j) for j in range(len(by_cluster))] if by_cluster else []
    return out


def prepare(
    spark: SparkSession,
    folder: str,
    select=None,
    stage_points: bool = True,
) -> Prepared:
    """Resolve runs (``select(run) -> bool`` picks them) to points, centers and status."""
    runs = [r for r in load_runs(spark, folder) if select is None or select(r)]
    dims = {
        int(r.dataset_id): int(r.declared_dim)
        for r in table(spark, folder, "datasets").select("dataset_id", "declared_dim").collect()
    }
    shares = _first_users(runs)
    stored = _run_points(spark, folder, [r for r in runs if shares[r.run_id] == r.run_id], dims)
    if stage_points and runs:
        stored = stage(stored, "run-points")
    sizes = {int(r.run_id): int(r["count"]) for r in stored.groupBy("run_id").count().collect()}
    counts = {run: sizes[first] for run, first in shares.items() if first in sizes}
    widths = {}
    for run in runs:
        if run.source == "meter_readings":
            widths[run.run_id] = len(run.feature_cols or ())
        else:
            widths[run.run_id] = dims.get(run.dataset_id)
    given = _given_centers(spark, folder, [r.run_id for r in runs if r.init == "given"])
    initial: dict[int, list | None] = {}
    sampled = [
        r
        for r in runs
        if r.init == "sample" and r.params.problem() is None and counts.get(r.run_id, 0) > 0
    ]
    if sampled:
        params = spark.createDataFrame(
            [(r.run_id, r.params.k, r.sample_key or 0) for r in sampled], "run_id long, k int, seed long"
        )
        drawn = sample_centers(
            _points_by_run(stored, {r.run_id: shares[r.run_id] for r in sampled}),
            params.select("run_id", "k"),
            params.select("run_id", "seed"),
        ).collect()
        for r in sampled:
            initial[r.run_id] = [None] * r.params.k
        for row in drawn:
            initial[int(row.run_id)][int(row.cluster_id)] = list(row.center)
    for run in runs:
        if run.init == "given":
            initial[run.run_id] = given.get(run.run_id, [])
        initial.setdefault(run.run_id, None)
    reasons = {
        r.run_id: validate_group(r.params, counts.get(r.run_id, 0), widths[r.run_id], initial[r.run_id])
        for r in runs
    }
    return Prepared({r.run_id: r for r in runs}, stored, shares, widths, counts, initial, reasons)


def fit_prepared(prepared: Prepared, observer: PassObserver | None = None, stop_after: int | None = None) -> FitResult:
    """Fit every valid run of ``prepared`` together, over the stored points; see :func:`fit_groups`."""
    ok = prepared.ok()
    return fit_groups(
        prepared.stored,
        ModelSet(prepared.models(ok).models, prepared.shares),
        {r: prepared.runs[r].params for r in ok},
        key="run_id",
        observer=observer,
        stop_after=stop_after,
    )


def fit_over(points: DataFrame, folder: str, run_id: int) -> FitResult | None:
    """Fit a given-init run over other ``points`` than its own, such as part of them; ``None`` if that cannot be done.

    The result has one group, 0.
    """
    spark = points.sparkSession
    run = next((r for r in load_runs(spark, folder) if r.run_id == run_id), None)
    if run is None:
        return None
    centers = _given_centers(spark, folder, [run_id])[run_id]
    if validate_group(run.params, points.limit(1).count(), len(run.feature_cols or ()), centers):
        return None
    return fit(points, centers, run.params)


def text_runs(run: RunSpec) -> bool:
    """Runs over point lines with given initial centers."""
    return run.source == "point_lines" and run.init == "given"


def sampled_runs(run: RunSpec) -> bool:
    return run.init == "sample"


def meter_runs(run: RunSpec) -> bool:
    return run.source == "meter_readings" and run.init == "given"


def change_runs(run: RunSpec) -> bool:
    return run.source == "point_changes" and run.init == "given"


def only(*run_ids: int):
    wanted = set(run_ids)
    return lambda run: run.run_id in wanted


def result_rows(prepared: Prepared, result: FitResult, points_scored: DataFrame) -> DataFrame:
    """Final centers with status and hard sizes (``n_points``), zero for empty clusters."""
    spark = points_scored.sparkSession
    centers = result.centers_frame(spark)
    sizes = points_scored.groupBy("run_id", F.col("label").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n_points")
    )
    out = centers.join(sizes, ["run_id", "cluster_id"], "left")
    return out.select(
        "run_id",
        "cluster_id",
        "center",
        "iterations",
        "converged",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
    )
