"""Merging a change feed of points into the current set of points.

Changes of a point are ordered by ``changed_at`` and then ``change_id``; the
last valid one decides (an ``upsert`` sets the vector, a ``delete`` removes the
point).  A redelivered change repeats its row exactly and counts once.  An
upsert whose vector is null, empty, or holds a null, NaN or infinite value is
invalid and ignored.  Arrival order does not matter, so the merge is one
aggregate keyed by ``point_id``, after one shuffle by ``point_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_change(op: Column, features: Column) -> Column:
    """True for a delete, or an upsert with a non-empty vector of finite numbers."""
    finite = F.forall(
        features,
        lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))),
    )
    good_upsert = (op == F.lit("upsert")) & features.isNotNull() & (F.size(features) > 0) & finite
    return (op == F.lit("delete")) | F.coalesce(good_upsert, F.lit(False))


def current_points(changes: DataFrame) -> DataFrame:
    """``(point_id, dataset_id, features, changed_at, n_changes)`` of points whose last valid change is an upsert."""
    # One shuffle by point: copies of a change share its point, so removing them
    # and merging per point both run on the same partitioning.
    distinct = changes.repartition("point_id").dropDuplicates(["point_id", "change_id"])
    tagged = distinct.withColumn("_valid", valid_change(F.col("op"), F.col("features")))
    last = F.max(
        F.when(
            F.col("_valid"),
            F.struct("changed_at", "change_id", "op", "dataset_id", "features"),
        )
    )
    merged = tagged.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        last.alias("_last"),
    )
    upserts = merged.filter(F.col("_last.op") == F.lit("upsert"))
    return upserts.select(
        "point_id",
        F.col("_last.dataset_id").alias("dataset_id"),
        F.col("_last.features").alias("features"),
        F.col("_last.changed_at").alias("changed_at"),
        "n_changes",
    )
