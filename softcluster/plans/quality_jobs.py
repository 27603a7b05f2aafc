"""Quality reports of fitted runs: sizes, validity indexes, margins and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from softcluster.functions.vectors import best_index
from softcluster.operators import metrics as M
from softcluster.operators.multiset import label_moves
from softcluster.operators.scoring import assign_clusters, memberships
from softcluster.plans import runs as R


def fitted_text_runs(spark: SparkSession, folder: str, select=R.text_runs):
    """Prepared runs and their fit result."""
    prepared = R.prepare(spark, folder, select)
    return prepared, R.fit_prepared(prepared)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Hard cluster sizes per run, empty clusters listed with zero."""
    p, res = fitted_text_runs(spark, folder)
    sizes = assign_clusters(p.ok_points(), res.final).groupBy("run_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points")
    )
    ids = res.final.centers_frame(spark).select("run_id", "cluster_id")
    return ids.join(sizes, ["run_id", "cluster_id"], "left").select(
        "run_id", "cluster_id", F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points")
    )


def soft_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of memberships per run and cluster."""
    p, res = fitted_text_runs(spark, folder)
    scored = memberships(p.ok_points(), res.final)
    long = scored.select("run_id", F.posexplode_outer("membership").alias("cluster_id", "u"))
    return long.groupBy("run_id", F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        F.sum("u").alias("soft_size")
    )


def _indexes(spark: SparkSession, folder: str) -> DataFrame:
    p, res = fitted_text_runs(spark, folder)
    return M.run_indexes(p.ok_points(), res.final)


def fcm_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy c-means objective of each run at its final centers."""
    return _indexes(spark, folder).select("run_id", "n_points", "objective")


def partition_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over points of the sum of squared memberships, per run."""
    return _indexes(spark, folder).select("run_id", "partition_coefficient")


def partition_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over points of the membership entropy, per run."""
    return _indexes(spark, folder).select("run_id", "partition_entropy")


def xie_beni_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compactness over the smallest squared center separation, per run."""
    p, res = fitted_text_runs(spark, folder)
    sep = M.min_center_separation(res.final)
    rows = M.run_indexes(p.ok_points(), res.final).select("run_id", "n_points", "objective").collect()
    out = [(int(r.run_id), M.xie_beni(r.objective, r.n_points, sep[int(r.run_id)])) for r in rows]
    return spark.createDataFrame(out, "run_id long, xie_beni double")


def membership_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Two best clusters of each point and the membership margin between them."""
    p, res = fitted_text_runs(spark, folder)
    scored = memberships(p.ok_points(), res.final)
    best = best_index(F.col("membership"))
    scored = scored.withColumn("best_cluster", best)
    others = F.transform(
        "membership", lambda u, i: F.when(i == F.col("best_cluster"), F.lit(-1.0)).otherwise(u)
    )
    scored = scored.withColumn("_others", others)
    has_second = F.size("membership") > 1
    second = F.when(has_second, best_index(F.col("_others")))
    return scored.select(
        "run_id",
        "point_id",
        "best_cluster",
        F.get("membership", F.col("best_cluster")).alias("best_membership"),
        second.alias("second_cluster"),
        F.when(has_second, F.array_max("_others")).alias("second_membership"),
    ).withColumn(
        "margin",
        F.when(F.col("second_membership").isNull(), F.lit(1.0)).otherwise(
            F.col("best_membership") - F.col("second_membership")
        ),
    )


def alpha_cut_memberships(spark: SparkSession, folder: str, alpha: float = 0.25) -> DataFrame:
    """Every (point, cluster) pair whose final membership reaches ``alpha``."""
    p, res = fitted_text_runs(spark, folder)
    scored = memberships(p.ok_points(), res.final)
    long = scored.select("run_id", "point_id", F.posexplode_outer("membership").alias("cluster_id", "membership"))
    return long.filter(F.col("membership") >= F.lit(alpha)).select(
        "run_id", "point_id", F.col("cluster_id").cast("int").alias("cluster_id"), "membership"
    )


def label_changes_between_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose nearest center changes from one accepted center set to the next."""
    p, res = fitted_text_runs(spark, folder)
    moves = label_moves(p.stored, {g: res.center_sets[g] for g in res.final.keys() if res.iterations[g] > 0}, p.shares)
    return moves.groupBy("run_id", F.col("set").alias("iteration")).agg(
        F.sum(F.when(F.col("before") != F.col("after"), F.col("n_points")).otherwise(0)).alias("n_changed"),
        F.sum("n_points").alias("n_points"),
    )


def initial_vs_final_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of points by nearest initial and nearest final center, per run."""
    p, res = fitted_text_runs(spark, folder)
    moves = label_moves(p.stored, {g: [res.initial.models[g].centers, m.centers] for g, m in res.final.models.items()}, p.shares)
    return moves.select("run_id", F.col("before").alias("initial_cluster"), F.col("after").alias("final_cluster"), "n_points")


def center_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between every pair of final centers of each run."""
    _, res = fitted_text_runs(spark, folder)
    rows = []
    for g, m in sorted(res.final.models.items()):
        for a in range(m.k):
            for b in range(a + 1, m.k):
                d = sum((x - y) ** 2 for x, y in zip(m.centers[a], m.centers[b])) ** 0.5
                rows.append((g, a, b, d))
    return spark.createDataFrame(rows, "run_id long, cluster_a int, cluster_b int, distance double")


def run_agreement_rand_index(spark: SparkSession, folder: str, first: int = 501, second: int = 502) -> DataFrame:
    """Rand and adjusted Rand index of the final hard labels of two runs over the same points."""
    p, res = fitted_text_runs(spark, folder, R.only(first, second))
    schema = "n_points long, rand_index double, adjusted_rand_index double"
    if first not in res.final.models or second not in res.final.models:
        return spark.createDataFrame([], schema)
    moves = label_moves(p.stored, {first: [res.final.models[first].centers, res.final.models[second].centers]}, p.shares)
    contingency = moves.select(F.col("before").alias("a"), F.col("after").alias("b"), F.col("n_points").alias("n"))
    n, rand, ari = M.pair_agreement(contingency)
    return spark.createDataFrame([(n, rand, ari)], schema)


def farthest_points_per_cluster(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` points farthest from their own final center, per run and cluster."""
    p, res = fitted_text_runs(spark, folder)
    assigned = assign_clusters(p.ok_points(), res.final)
    w = Window.partitionBy("run_id", "cluster_id").orderBy(F.col("distance").desc(), F.col("point_id").asc())
    ranked = assigned.select("run_id", "cluster_id", "point_id", "distance").withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "run_id", "cluster_id", F.col("rank").cast("int"), "point_id", "distance"
    )


def cluster_feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, cluster and coordinate: min, max and mean over the cluster's members."""
    p, res = fitted_text_runs(spark, folder)
    assigned = assign_clusters(p.ok_points(), res.final)
    long = assigned.select("run_id", "cluster_id", F.posexplode_outer("features").alias("position", "v"))
    return long.groupBy("run_id", "cluster_id", F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
    )


def distance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of member distances, per run and cluster."""
    p, res = fitted_text_runs(spark, folder)
    assigned = assign_clusters(p.ok_points(), res.final)
    q = F.percentile_approx("distance", [0.5, 0.9], 10000)
    agg = assigned.groupBy("run_id", "cluster_id").agg(F.count(F.lit(1)).alias("n_points"), q.alias("_q"))
    return agg.select(
        "run_id", "cluster_id", "n_points", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


