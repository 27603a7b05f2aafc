"""Comparing the labels of points under several center sets of the same group in one scan.

Comparisons across center sets (pass ``t`` against pass ``t-1``, initial
against final, one run against another over the same points) would otherwise
need one scoring scan per set and a join on the point key.  Instead the sets
of a group are concatenated into one model, and the label under a set is the
nearest center within that set's part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.functions.vectors import center_distance_array, nearest_index
from softcluster.operators.kernels import label_moves_arrow
from softcluster.operators.model import BROADCAST_LIMIT_BYTES, Model, ModelSet, attach


def label_moves(points: DataFrame, sets: dict[int, list[tuple]], shares: dict[int, int] | None = None, key: str = "run_id") -> DataFrame:
    """How many points of each group go from which label to which, from one of its center sets to the next.

    Returns ``key``, ``set`` (from 1, the place in the group's ``sets``), ``before`` and ``after`` (nearest center in
    the set before and in this one, the lowest on ties) and ``n_points``.  Groups in ``shares`` use the points of
    the key given there.  Tasks count their own points first, so that only counts are shuffled.
    """
    models = ModelSet({g: Model(tuple(c for s in ss for c in s)) for g, ss in sets.items()}, shares or {})
    sizes = {g: [len(s) for s in ss] for g, ss in sets.items()}
    place = [key, "set", "before", "after"]
    if models.n_doubles() * 8 <= BROADCAST_LIMIT_BYTES:
        return label_moves_arrow(points, models, sizes, key).groupBy(*place).agg(F.sum("n_points").alias("n_points"))
    parts = [(g, [(sum(ks[:t]) + 1, k) for t, k in enumerate(ks)]) for g, ks in sizes.items()]
    table = points.sparkSession.createDataFrame(parts, f"{key} long, _sets array<struct<first: int, k: int>>")
    dist = attach(points, models, key).select(key, center_distance_array(F.col("features"), F.col("_centers")).alias("_dist"))
    labels = dist.join(F.broadcast(table), key).select(
        key, F.transform("_sets", lambda s: nearest_index(F.slice("_dist", s["first"], s["k"]))).alias("_labels")
    )
    after = labels.select(key, "_labels", F.posexplode("_labels").alias("set", "after")).where("set > 0")
    return after.withColumn("before", F.get("_labels", F.col("set") - 1)).groupBy(*place).agg(F.count(F.lit(1)).alias("n_points"))
