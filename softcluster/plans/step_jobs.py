"""Single fuzzy c-means steps of the requested runs, from their initial centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softcluster.operators import centers as C
from softcluster.operators import scoring as S
from softcluster.plans import runs as R


def _text(spark: SparkSession, folder: str) -> R.Prepared:
    return R.prepare(spark, folder, R.text_runs)


def center_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every point to every initial center of its run, long form."""
    p = _text(spark, folder)
    return S.center_distances(p.ok_points(), p.models()).select("run_id", "point_id", "cluster_id", "distance")


def memberships_long(spark: SparkSession, folder: str) -> DataFrame:
    """Membership of every point in every initial center of its run, long form."""
    p = _text(spark, folder)
    return S.memberships_long(p.ok_points(), p.models()).select("run_id", "point_id", "cluster_id", "membership")


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest initial center of every point and the distance to it."""
    p = _text(spark, folder)
    return S.assign_clusters(p.ok_points(), p.models()).select("run_id", "point_id", "cluster_id", "distance")


def _tol_table(spark: SparkSession, p: R.Prepared) -> DataFrame:
    return spark.createDataFrame([(r, p.runs[r].params.tol) for r in p.ok()], "run_id long, tol double")


def weighted_vector_sums(spark: SparkSession, folder: str) -> DataFrame:
    """First-pass ``sum(u^m)`` and ``sum(u^m x)`` per run and cluster."""
    p = _text(spark, folder)
    return C.fuzzy_sums(p.ok_points(), p.models()).select("run_id", "cluster_id", "vector_sum", "weight_sum")


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    p = _text(spark, folder)
    models = p.models()
    sums = C.fuzzy_sums(p.ok_points(), models)
    return C.candidate_centers(sums, models.centers_frame(spark), _tol_table(spark, p))


def candidate_centers(spark: SparkSession, folder: str) -> DataFrame:
    """One step per run: candidate center, its shift and whether it moves."""
    return _candidates(spark, folder).select("run_id", "cluster_id", "candidate", "shift", "moved")


def update_centers_step(spark: SparkSession, folder: str) -> DataFrame:
    """One center update per run: moved centers take their candidate."""
    return C.update_centers(_candidates(spark, folder)).select("run_id", "cluster_id", "center", "moved", "any_moved")
