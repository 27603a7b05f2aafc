"""Center computations: weighted sums, candidate centers, updates and seeding.

One fuzzy c-means pass is a single aggregation: each point's ``k`` weights
``u^m`` are exploded to ``(key, cluster_id, w)`` rows, and ``sum(w)`` and
``sum(w * x[f])`` are aggregated per ``(key, cluster_id)``.  Spark computes the
sums partially in every task before the shuffle, so each task sends at most
``groups * k`` rows, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.functions.vectors import (
    center_distance_array,
    element_sums,
    euclidean,
    membership_array,
    trimmed_vector,
)
from softcluster.operators.model import ModelSet, attach


def weighted_vector_sum(
    df: DataFrame, keys: list[str], vector_col: str, weight_col: str | None, width: int
) -> DataFrame:
    """Per group of ``keys``: ``vector_sum`` (element-wise ``sum(w * x)``), ``weight_sum`` and ``n_rows``.

    ``width`` is the largest vector width in ``df``; shorter vectors are summed
    over their own width.  Without ``weight_col`` every row weighs 1.
    """
    weight = F.col(weight_col) if weight_col else None
    sums = element_sums(F.col(vector_col), weight, width)
    agg = df.groupBy(*keys).agg(
        (F.sum(weight) if weight is not None else F.count(F.lit(1)).cast("double")).alias("weight_sum"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.size(vector_col)).alias("_width"),
        *[s.alias(f"_s{i}") for i, s in enumerate(sums)],
    )
    vector = trimmed_vector([F.col(f"_s{i}") for i in range(width)], F.col("_width"))
    return agg.select(*keys, vector.alias("vector_sum"), "weight_sum", "n_rows")


def fuzzy_weights(points: DataFrame, models: ModelSet, key: str | None, features: str) -> DataFrame:
    """Points with ``_w``: the array of ``u_j^m`` against their model's centers."""
    scored = attach(points, models, key)
    dist = center_distance_array(F.col(features), F.col("_centers"))
    u = membership_array(dist, F.col("_m"), F.col("_smoothing"))
    return scored.withColumn("_u", u).withColumn("_w", F.transform("_u", lambda v: F.pow(v, F.col("_m"))))


def fuzzy_sums(
    points: DataFrame, models: ModelSet, key: str = "run_id", features: str = "features"
) -> DataFrame:
    """First-pass sums per ``(key, cluster_id)``: ``weight_sum = sum_i u_ij^m`` and ``vector_sum = sum_i u_ij^m x_i``."""
    width = max((m.width for m in models.models.values()), default=0)
    weighted = fuzzy_weights(points, models, key, features)
    exploded = weighted.select(key, features, F.posexplode_outer("_w").alias("cluster_id", "_wj"))
    sums = weighted_vector_sum(exploded, [key, "cluster_id"], features, "_wj", width)
    return sums.select(key, F.col("cluster_id").cast("int").alias("cluster_id"), "vector_sum", "weight_sum")


def candidate_centers(
    sums: DataFrame, centers: DataFrame, tol: DataFrame | float, key: str = "run_id"
) -> DataFrame:
    """Candidates ``vector_sum / weight_sum`` with their ``shift`` from the current center.

    ``centers`` is the long form ``(key, cluster_id, center)``; ``tol`` is a
    number or a ``(key, tol)`` table.  A zero weight sum gives a null candidate
    and shift, and ``moved`` (``shift > tol``, strictly) is then false.
    """
    joined = sums.join(centers, [key, "cluster_id"], "inner")
    if isinstance(tol, DataFrame):
        joined = joined.join(F.broadcast(tol), [key], "inner")
        tol_col = F.col("tol")
    else:
        tol_col = F.lit(float(tol))
    candidate = F.when(
        F.col("weight_sum") > 0, F.transform("vector_sum", lambda v: v / F.col("weight_sum"))
    )
    out = joined.withColumn("candidate", candidate).withColumn(
        "shift", F.when(F.col("candidate").isNotNull(), euclidean(F.col("candidate"), F.col("center")))
    )
    return out.withColumn("moved", F.coalesce(F.col("shift") > tol_col, F.lit(False)))


def update_centers(candidates: DataFrame, key: str = "run_id") -> DataFrame:
    """Replace only centers whose candidate moved; ``any_moved`` flags the whole group."""
    any_moved = candidates.groupBy(key).agg(F.max(F.col("moved").cast("int")).cast("boolean").alias("any_moved"))
    updated = candidates.select(
        key,
        "cluster_id",
        F.when(F.col("moved"), F.col("candidate")).otherwise(F.col("center")).alias("center"),
        "moved",
    )
    return updated.join(any_moved, [key], "inner")


def sample_centers(
    points: DataFrame,
    k: DataFrame | int,
    seed: DataFrame | int,
    key: str = "run_id",
    id_col: str = "point_id",
    features: str = "features",
) -> DataFrame:
    """Draw ``k`` centers per group uniformly with replacement, reproducibly.

    Draw ``j`` of a group picks the point with the smallest
    ``xxhash64(seed, j, point_id)``, which is uniform and independent per draw,
    and depends neither on partitioning nor on file layout.  Only point ids
    travel through the aggregate (a hash aggregate with fixed-width buffers);
    the ``k`` picked ids per group are then joined back for their vectors.
    ``k`` and ``seed`` are numbers or ``(key, k)`` / ``(key, seed)`` tables.
    """
    base = points.select(key, id_col, features)
    if isinstance(k, DataFrame):
        with_k = base.join(F.broadcast(k.select(key, "k")), [key])
    else:
        with_k = base.withColumn("k", F.lit(int(k)))
    if isinstance(seed, DataFrame):
        with_k = with_k.join(F.broadcast(seed.select(key, "seed")), [key])
    else:
        with_k = with_k.withColumn("seed", F.lit(int(seed)))
    draws = with_k.select(
        key, id_col, "seed", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("cluster_id")
    ).withColumn("_h", F.xxhash64("seed", "cluster_id", id_col))
    picked = draws.groupBy(key, "cluster_id").agg(F.min_by(id_col, "_h").alias(id_col))
    vectors = base.join(F.broadcast(picked), [key, id_col], "inner")
    return vectors.select(key, F.col("cluster_id").cast("int").alias("cluster_id"), F.col(features).alias("center"))
