"""Fits and single steps over catalog tables: parts, order lines and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softcluster.functions.tokens import all_finite
from softcluster.functions.vectors import euclidean
from softcluster.operators.centers import fuzzy_sums, weighted_vector_sum
from softcluster.operators.fit import FitParams, fit_groups
from softcluster.operators.kernels import first_distinct_vectors, smallest_distinct_vectors
from softcluster.operators.model import Model, ModelSet
from softcluster.operators.scaling import standardize
from softcluster.operators.scoring import assign_clusters, memberships
from softcluster.plans.tables import table
from softcluster.sinks import write_once
from softcluster.storage import scratch_path, stage


def _single_group(points: DataFrame) -> DataFrame:
    return points.withColumn("run_id", F.lit(0).cast("long"))


def _fit_one(points: DataFrame, centers: list, params: FitParams):
    """Fit one model over ``points`` (``point_id``, ``features``) and label the points."""
    keyed = _single_group(points)
    model = Model(tuple(tuple(float(v) for v in c) for c in centers), params.fuzzifier, params.smoothing)
    result = fit_groups(keyed, ModelSet({0: model}), {0: params})
    labels = assign_clusters(keyed, result.final)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"))
    centers_df = result.final.centers_frame(points.sparkSession).drop("run_id")
    out = centers_df.join(sizes, ["cluster_id"], "left").withColumn(
        "n_points", F.coalesce(F.col("n_points"), F.lit(0)).cast("long")
    )
    return result, out


def part_points(spark: SparkSession, folder: str) -> DataFrame:
    """One point per part: ``(p_size, p_retailprice)`` as doubles, nulls as 0.0."""
    part = table(spark, folder, "part")
    features = F.array(
        F.coalesce(F.col("p_size").cast("double"), F.lit(0.0)),
        F.coalesce(F.col("p_retailprice").cast("double"), F.lit(0.0)),
    )
    return part.select(F.col("p_partkey").alias("point_id"), features.alias("features"))


def _part_segments(spark: SparkSession, folder: str, fuzzifier: float) -> tuple:
    points = part_points(spark, folder)
    seeds = points.orderBy("point_id").limit(5).collect()
    centers = [list(r.features) for r in seeds]
    params = FitParams(k=5, fuzzifier=fuzzifier, max_iter=5)
    if len(centers) < 5:
        return None, None
    return _fit_one(points, centers, params)


def part_soft_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five soft segments of the parts catalog by size and price (fuzzifier 2)."""
    result, out = _part_segments(spark, folder, 2.0)
    if out is None:
        return spark.createDataFrame([], "cluster_id int, center_size double, center_price double, n_points long")
    return out.select(
        "cluster_id",
        F.col("center")[0].alias("center_size"),
        F.col("center")[1].alias("center_price"),
        "n_points",
    )


def part_soft_segments_m10(spark: SparkSession, folder: str) -> DataFrame:
    """The five-segment parts fit with the default fuzzifier 10."""
    result, out = _part_segments(spark, folder, 10.0)
    schema = "cluster_id int, center_size double, center_price double, n_points long, iterations int, converged boolean"
    if out is None:
        return spark.createDataFrame([], schema)
    return out.select(
        "cluster_id",
        F.col("center")[0].alias("center_size"),
        F.col("center")[1].alias("center_price"),
        "n_points",
        F.lit(result.iterations[0]).cast("int").alias("iterations"),
        F.lit(result.converged[0]).alias("converged"),
    )


def lineitem_points(spark: SparkSession, folder: str) -> DataFrame:
    """One point per order line: quantity, extended price, discount and tax, nulls as 0.0."""
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    li = table(spark, folder, "lineitem")
    features = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return li.select(F.monotonically_increasing_id().alias("point_id"), features.alias("features"))


def lineitem_fit_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Five fuzzy clusters of order lines, seeded by the five smallest distinct vectors."""
    points = lineitem_points(spark, folder)
    seeds = smallest_distinct_vectors(points, "features", 5)
    schema = "cluster_id int, center array<double>, n_points long, iterations int, converged boolean"
    if len(seeds) < 5:
        return spark.createDataFrame([], schema)
    params = FitParams(k=5, fuzzifier=2.0, max_iter=5)
    result, out = _fit_one(points, seeds, params)
    return out.select(
        "cluster_id",
        "center",
        "n_points",
        F.lit(result.iterations[0]).cast("int").alias("iterations"),
        F.lit(result.converged[0]).alias("converged"),
    )


def embedding_points(spark: SparkSession, folder: str) -> DataFrame:
    """Usable embeddings as double vectors: not null or empty, finite, of the first row's width."""
    emb = table(spark, folder, "embeddings")
    vec = F.col("embedding").cast("array<double>")
    usable = emb.select("vec_id", "label", vec.alias("features")).filter(
        F.col("features").isNotNull()
        & (F.size("features") > 0)
        & F.forall("features", lambda v: v.isNotNull())
        & all_finite(F.col("features"))
    )
    first = emb.filter(F.col("embedding").isNotNull()).orderBy("vec_id").limit(1).collect()
    width = len(first[0].embedding) if first else -1
    return usable.filter(F.size("features") == F.lit(width))


def _lowest(points: DataFrame, n: int) -> list:
    return [list(r.features) for r in points.orderBy("vec_id").limit(n).collect()]


def embeddings_single_step(spark: SparkSession, folder: str) -> DataFrame:
    """One fuzzy c-means step (fuzzifier 2) from the five lowest-id embeddings."""
    points = embedding_points(spark, folder)
    centers = _lowest(points, 5)
    schema = "cluster_id int, weight_sum double, candidate array<double>, shift double"
    if not centers:
        return spark.createDataFrame([], schema)
    models = ModelSet({0: Model(tuple(tuple(c) for c in centers), 2.0, 0.001)})
    sums = fuzzy_sums(_single_group(points), models)
    centers_df = models.centers_frame(spark)
    joined = sums.join(centers_df, ["run_id", "cluster_id"])
    candidate = F.when(F.col("weight_sum") > 0, F.transform("vector_sum", lambda v: v / F.col("weight_sum")))
    out = joined.withColumn("candidate", candidate)
    return out.select(
        "cluster_id", "weight_sum", "candidate", euclidean(F.col("candidate"), F.col("center")).alias("shift")
    )


def embeddings_label_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: count, element-wise sum and mean of the embeddings."""
    points = embedding_points(spark, folder)
    width = 0
    first = points.orderBy("vec_id").limit(1).collect()
    if first:
        width = len(first[0].features)
    sums = weighted_vector_sum(points, ["label"], "features", None, width)
    return sums.select(
        "label",
        "n_rows",
        "vector_sum",
        F.transform("vector_sum", lambda v: v / F.col("n_rows")).alias("mean_vector"),
    )


def embedding_cluster_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of the ten lowest-id embeddings against the stored label."""
    points = embedding_points(spark, folder)
    centers = _lowest(points, 10)
    if not centers:
        return spark.createDataFrame([], "cluster_id int, label int, n_rows long")
    models = ModelSet({0: Model(tuple(tuple(c) for c in centers), 2.0, 0.001)})
    assigned = assign_clusters(points, models, key=None)
    return assigned.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n_rows"))




def customer_soft_segments(spark: SparkSession, folder: str, k: int = 5, root: str | None = None) -> DataFrame:
    """Soft segments of customers by recency, number and total price of their orders.

    The three measures are standardized over all customers, so that none of
    them rules the distances and currency does not matter.  Each segment's
    center, in days, orders and money, is written with its number of customers
    under ``root``.  Orders without customer, date or finite price are ignored.
    """
    price = F.col("o_totalprice")
    orders = table(spark, folder, "orders").where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    )
    day = F.col("o_orderdate").cast("date")
    customers = orders.groupBy(F.col("o_custkey").alias("custkey")).agg(
        F.max(day).alias("last_day"), F.count("*").alias("n_orders"), F.sum(price).alias("spend")
    )
    customers = stage(customers, "customers")
    latest = customers.agg(F.max("last_day")).first()[0]
    measured = customers.select("custkey", F.datediff(F.lit(latest).cast("date"), "last_day").alias("recency_days"), "n_orders", "spend")
    points, scale = standardize(measured, ["recency_days", "n_orders", "spend"])
    points = points.withColumn("run_id", F.lit(0).cast("long"))
    seeds = first_distinct_vectors(points.withColumnRenamed("custkey", "point_id"), k).get(0, [])
    if len(seeds) < k:
        return spark.createDataFrame([], "custkey long, recency_days int, n_orders long, spend double, label int, membership array<double>")
    params = FitParams(k=k, fuzzifier=2.0, max_iter=30, tol=0.001, smoothing=0.001)
    result = fit_groups(points, ModelSet({0: Model(tuple(seeds), params.fuzzifier, params.smoothing)}), {0: params})
    scored = memberships(points, result.final).select("custkey", "recency_days", "n_orders", "spend", "label", "membership")
    sizes = {r.label: r["count"] for r in scored.groupBy("label").count().collect()}
    segments = [(j, *scale.restore(c), sizes.get(j, 0)) for j, c in enumerate(result.final.models[0].centers)]
    schema = "cluster_id int, recency_days double, n_orders double, spend double, n_customers long"
    write_once(spark.createDataFrame(segments, schema).coalesce(1), f"{root or scratch_path(spark, 'customer-segments')}/segments", "parquet")
    return scored
