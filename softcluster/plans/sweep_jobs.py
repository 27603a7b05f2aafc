"""Parameter sweeps, warm starts, approximate fits and model persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softcluster.ml import FuzzyCMeans, FuzzyCMeansModel
from softcluster.operators import metrics as M
from softcluster.operators.fit import FitParams, fit_groups
from softcluster.operators.kernels import first_distinct_vectors
from softcluster.operators.model import Model, ModelSet
from softcluster.operators.scoring import assign_clusters
from softcluster.plans import runs as R
from softcluster.plans.tables import table
from softcluster.sources import lines
from softcluster.storage import scratch_path, spread, stage

HOT_DATASET = 310457


def _dataset_points(spark: SparkSession, folder: str, dataset_id: int) -> DataFrame:
    pts = R.line_points(spark, folder).filter(F.col("dataset_id") == dataset_id).select("point_id", "features")
    return stage(pts, f"dataset-{dataset_id}")


def k_sweep_validity(spark: SparkSession, folder: str, dataset_id: int = HOT_DATASET, ks=range(2, 9)) -> DataFrame:
    """Fits for several ``k`` of one dataset, side by side, with validity indexes per ``k``."""
    points = _dataset_points(spark, folder, dataset_id)
    seeds = first_distinct_vectors(points, max(ks)).get(0, [])
    schema = "k int, iterations int, converged boolean, objective double, partition_coefficient double, xie_beni double"
    usable = [k for k in ks if k <= len(seeds)]
    if not usable:
        return spark.createDataFrame([], schema)
    params = {k: FitParams(k=k, fuzzifier=2.0, max_iter=30, tol=0.001, smoothing=0.001) for k in usable}
    initial = {k: Model(tuple(seeds[:k]), 2.0, 0.001) for k in usable}
    result, idx = _sweep(points.withColumn("run_id", F.lit(0).cast("long")), ModelSet(initial, dict.fromkeys(usable, 0)), params)
    sep = M.min_center_separation(result.final)
    rows = [
        (
            k,
            result.iterations[k],
            result.converged[k],
            idx[k].objective,
            idx[k].partition_coefficient,
            M.xie_beni(idx[k].objective, idx[k].n_points, sep[k]),
        )
        for k in usable
    ]
    return spark.createDataFrame(rows, schema)


def k_sweep_by_dataset(spark: SparkSession, folder: str, ks=range(2, 9)) -> DataFrame:
    """The ``k`` sweep of every dataset at once: validity indexes per dataset and ``k``.

    Seeds are the first distinct vectors in ``point_id`` order, as in the
    single-dataset sweep.  Each (dataset, ``k``) pair is one group of
    ``fit_groups``, so every pass advances all sweeps in a single job.
    """
    schema = (
        "dataset_id long, k int, iterations int, converged boolean, n_points long, objective double, "
        "partition_coefficient double, xie_beni double"
    )
    points = stage(R.line_points(spark, folder).select("dataset_id", "point_id", "features"), "sweep-points")
    seeds = first_distinct_vectors(points, max(ks), key="dataset_id")
    groups = [(d, k) for d in sorted(seeds) for k in ks if k <= len(seeds[d])]
    if not groups:
        return spark.createDataFrame([], schema)
    params = {g: FitParams(k=k, fuzzifier=2.0, max_iter=30, tol=0.001, smoothing=0.001) for g, (_, k) in enumerate(groups)}
    initial = {g: Model(tuple(seeds[d][:k]), 2.0, 0.001) for g, (d, k) in enumerate(groups)}
    shares = {g: d for g, (d, _) in enumerate(groups)}
    result, idx = _sweep(points.withColumnRenamed("dataset_id", "run_id"), ModelSet(initial, shares), params)
    sep = M.min_center_separation(result.final)
    rows = [
        (
            d,
            k,
            result.iterations[g],
            result.converged[g],
            int(idx[g].n_points),
            idx[g].objective,
            idx[g].partition_coefficient,
            M.xie_beni(idx[g].objective, idx[g].n_points, sep[g]),
        )
        for g, (d, k) in enumerate(groups)
    ]
    return spark.createDataFrame(rows, schema)


def _sweep(points: DataFrame, initial: ModelSet, params: dict[int, FitParams]) -> tuple:
    """Fits all models over their shared points; also gives each model's indexes at its final centers."""
    result = fit_groups(points, initial, params)
    final = ModelSet(result.final.models, initial.shares)
    return result, {int(r.run_id): r for r in M.run_indexes(spread(points), final).collect()}


def fuzzifier_sweep(spark: SparkSession, folder: str, run_id: int = 502, ms=(1.5, 2.0, 3.0, 5.0, 10.0)) -> DataFrame:
    """Refits of one run under several fuzzifiers, with softness indexes per fuzzifier."""
    prepared = R.prepare(spark, folder, R.only(run_id))
    schema = "m double, iterations int, converged boolean, objective double, partition_coefficient double, n_moved_total long"
    if run_id not in prepared.ok():
        return spark.createDataFrame([], schema)
    base = prepared.runs[run_id].params
    keys = range(len(ms))
    params = {i: FitParams(base.k, float(ms[i]), base.max_iter, base.tol, base.smoothing) for i in keys}
    centers = tuple(tuple(c) for c in prepared.initial[run_id])
    initial = {i: Model(centers, float(ms[i]), base.smoothing) for i in keys}
    result, idx = _sweep(prepared.stored, ModelSet(initial, dict.fromkeys(keys, run_id)), params)
    rows = [
        (float(ms[i]), result.iterations[i], result.converged[i], idx[i].objective, idx[i].partition_coefficient, result.moves(i))
        for i in keys
    ]
    return spark.createDataFrame(rows, schema)


def warm_start_refit(
    spark: SparkSession, folder: str, run_id: int = 502, cutoff: str = "2026-11-01 00:00:00+00:00"
) -> DataFrame:
    """Fit on lines loaded before ``cutoff``, save the model, then refit all lines from it."""
    schema = "cluster_id int, center array<double>, first_iterations int, first_converged boolean, iterations int, converged boolean, n_points long"
    prepared = R.prepare(spark, folder, R.only(run_id))
    if run_id not in prepared.ok():
        return spark.createDataFrame([], schema)
    run = prepared.runs[run_id]
    counted = lines.counted_lines(table(spark, folder, "point_lines"), table(spark, folder, "datasets"))
    early_ids = counted.filter(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))).select(
        F.col("line_id").alias("point_id")
    )
    points = prepared.points.filter(F.col("run_id") == run_id).select("point_id", "features")
    early = points.join(early_ids, ["point_id"], "left_semi")
    p = run.params
    estimator = FuzzyCMeans(k=p.k, fuzzifier=p.fuzzifier, smoothing=p.smoothing, maxIter=p.max_iter, tol=p.tol)
    estimator.setInitialCenters(prepared.initial[run_id])
    if early.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    first = estimator.fit(early)
    path = scratch_path(spark, "warm-start-model")
    first.save(path)
    saved = FuzzyCMeansModel.load(path)
    second = FuzzyCMeans(k=p.k, fuzzifier=p.fuzzifier, smoothing=p.smoothing, maxIter=p.max_iter, tol=p.tol)
    second.setInitialCenters(saved.centers)
    final = second.fit(points)
    labels = final.transform(points).groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n_points")
    )
    rows = [
        (j, list(c), first.iterations, first.converged, final.iterations, final.converged)
        for j, c in enumerate(final.centers)
    ]
    centers = spark.createDataFrame(
        rows, "cluster_id int, center array<double>, first_iterations int, first_converged boolean, iterations int, converged boolean"
    )
    return centers.join(labels, ["cluster_id"], "left").select(
        *centers.columns, F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points")
    )


def estimator_fit_save_load(spark: SparkSession, folder: str, run_id: int = 502) -> DataFrame:
    """Fit one run as an ML model, save and reload it, and score its points with the reloaded model."""
    prepared = R.prepare(spark, folder, R.only(run_id))
    if run_id not in prepared.ok():
        return spark.createDataFrame([], "point_id long, label int, membership array<double>")
    p = prepared.runs[run_id].params
    points = prepared.points.filter(F.col("run_id") == run_id).select("point_id", "features")
    estimator = FuzzyCMeans(k=p.k, fuzzifier=p.fuzzifier, smoothing=p.smoothing, maxIter=p.max_iter, tol=p.tol)
    estimator.setInitialCenters(prepared.initial[run_id])
    model = estimator.fit(points)
    path = scratch_path(spark, "fcm-model")
    model.save(path)
    loaded = FuzzyCMeansModel.load(path)
    return loaded.transform(points).select(
        "point_id", F.col("prediction").alias("label"), "membership"
    )


def minibatch_approx_fit(
    spark: SparkSession, folder: str, run_id: int = 502, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Approximate fit: fuzzy c-means on a seeded Bernoulli sample, then one exact pass over all points.

    The sample fit needs no full scans; one pass over every point then gives
    exact memberships, sizes and the objective at the approximate centers, and
    the same for the exact fit, so the loss of accuracy is measured rather
    than guessed.
    """
    prepared = R.prepare(spark, folder, R.only(run_id))
    schema = "method string, cluster_id int, center array<double>, n_points long, objective double, iterations int"
    if run_id not in prepared.ok():
        return spark.createDataFrame([], schema)
    run = prepared.runs[run_id]
    points = prepared.points.filter(F.col("run_id") == run_id)
    sample = points.sample(withReplacement=False, fraction=fraction, seed=seed)
    init = ModelSet({run_id: prepared.models([run_id]).models[run_id]})
    approx = fit_groups(sample, init, {run_id: run.params})
    exact = fit_groups(points, init, {run_id: run.params})
    out = []
    for method, res in (("sample", approx), ("exact", exact)):
        final = res.final
        objective = M.run_indexes(points, final).first().objective
        sizes = {
            int(r.cluster_id): int(r["count"])
            for r in assign_clusters(points, final).groupBy("cluster_id").count().collect()
        }
        for j, c in enumerate(final.models[run_id].centers):
            out.append((method, j, list(c), sizes.get(j, 0), objective, res.iterations[run_id]))
    return spark.createDataFrame(out, schema)
