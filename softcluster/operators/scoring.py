"""Scoring points against centers: distances, memberships and hard labels.

All scoring is a projection: each point meets the ``k`` centers of its model
(attached by a broadcast join on the group key, see :mod:`.model`), so no
shuffle of the points is needed, and the long forms come from ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.functions.vectors import (
    center_distance_array,
    membership_array,
    nearest_index,
)
from softcluster.operators.model import MODEL_COLUMNS, ModelSet, attach


def _scored(points: DataFrame, models: ModelSet, key: str | None, features: str) -> DataFrame:
    with_model = attach(points, models, key)
    return with_model.withColumn("_dist", center_distance_array(F.col(features), F.col("_centers")))


def center_distances(
    points: DataFrame, models: ModelSet, key: str | None = "run_id", features: str = "features"
) -> DataFrame:
    """Long form: one row per point and cluster with the Euclidean ``distance`` (no smoothing)."""
    scored = _scored(points, models, key, features)
    keep = [c for c in points.columns if c != features]
    return scored.select(*keep, F.posexplode_outer("_dist").alias("cluster_id", "distance")).withColumn(
        "cluster_id", F.col("cluster_id").cast("int")
    )


def memberships(
    points: DataFrame,
    models: ModelSet,
    key: str | None = "run_id",
    features: str = "features",
    keep_distances: bool = False,
) -> DataFrame:
    """Add ``membership`` (array of ``k`` degrees summing to 1) and ``label``.

    ``label`` is the nearest center, lowest cluster id on ties, which is also
    the cluster of highest membership for any fuzzifier.
    """
    scored = _scored(points, models, key, features)
    out = scored.withColumn(
        "membership", membership_array(F.col("_dist"), F.col("_m"), F.col("_smoothing"))
    ).withColumn("label", nearest_index(F.col("_dist")))
    if keep_distances:
        out = out.withColumnRenamed("_dist", "distances")
    else:
        out = out.drop("_dist")
    return out.drop(*MODEL_COLUMNS)


def memberships_long(
    points: DataFrame, models: ModelSet, key: str | None = "run_id", features: str = "features"
) -> DataFrame:
    """Long form: one row per point and cluster with its ``membership``."""
    wide = memberships(points, models, key, features)
    keep = [c for c in points.columns if c != features]
    return wide.select(*keep, F.posexplode_outer("membership").alias("cluster_id", "membership")).withColumn(
        "cluster_id", F.col("cluster_id").cast("int")
    )


def assign_clusters(
    points: DataFrame, models: ModelSet, key: str | None = "run_id", features: str = "features"
) -> DataFrame:
    """Add ``cluster_id`` (nearest center, lowest id on ties) and its ``distance``."""
    scored = _scored(points, models, key, features)
    out = scored.withColumn("cluster_id", nearest_index(F.col("_dist"))).withColumn(
        "distance", F.array_min("_dist")
    )
    return out.drop("_dist", *MODEL_COLUMNS)


def cluster_members(assigned: DataFrame, cluster_id: int, column: str = "cluster_id") -> DataFrame:
    """The rows assigned to one cluster."""
    return assigned.filter(F.col(column) == F.lit(int(cluster_id)))
