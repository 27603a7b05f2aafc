"""Jobs over meter readings: points, and operating profiles under a fitted run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from softcluster.functions.times import hour_of_day, week_number, week_start
from softcluster.functions.vectors import element_sums
from softcluster.operators.fit import FitParams, fit
from softcluster.operators.imputation import impute_missing
from softcluster.operators.kernels import first_distinct_vectors
from softcluster.operators.model import single
from softcluster.operators.scoring import assign_clusters, memberships
from softcluster.plans import runs as R
from softcluster.plans.tables import table
from softcluster.sinks import write_models, write_once
from softcluster.sources import meters
from softcluster.storage import scratch_path, stage


def assemble_meter_points(spark: SparkSession, folder: str) -> DataFrame:
    """One point of the five measures per distinct reading, nulls as 0.0."""
    pts = meters.meter_points(table(spark, folder, "meter_readings"))
    return pts.select("reading_id", "device_id", "read_at", "features")


def _scored_readings(spark: SparkSession, folder: str, run_id: int) -> tuple[DataFrame, int]:
    """Distinct readings of a meter run scored against its final centers."""
    prepared = R.prepare(spark, folder, R.only(run_id))
    if run_id not in prepared.ok():
        raise ValueError(f"run {run_id} cannot be fit: {prepared.reasons.get(run_id)}")
    result = R.fit_prepared(prepared)
    run = prepared.runs[run_id]
    readings = meters.meter_points(table(spark, folder, "meter_readings"), list(run.feature_cols))
    keyed = readings.withColumn("run_id", F.lit(run_id).cast("long"))
    scored = memberships(keyed, result.final, keep_distances=True)
    return scored, run.params.k


def device_dominant_cluster(spark: SparkSession, folder: str, run_id: int = 509) -> DataFrame:
    """Each device's cluster holding most of its readings (lowest id on ties)."""
    scored, _ = _scored_readings(spark, folder, run_id)
    per = scored.groupBy("device_id", "label").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("device_id").agg(
        F.sum("n").alias("n_readings"),
        F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg"))).alias("_best"),
    )
    return best.select(
        "device_id",
        "n_readings",
        (-F.col("_best.neg")).cast("int").alias("dominant_cluster"),
        F.col("_best.n").alias("n_dominant"),
    )


def site_cluster_profile(spark: SparkSession, folder: str, run_id: int = 509) -> DataFrame:
    """Per site and cluster: hard counts and mean membership of the site's readings."""
    scored, k = _scored_readings(spark, folder, run_id)
    site = meters.normalized_site(F.col("site"))
    counts = [F.count_if(F.col("label") == j).alias(f"_n{j}") for j in range(k)]
    shares = [s.alias(f"_u{j}") for j, s in enumerate(element_sums(F.col("membership"), None, k))]
    agg = scored.withColumn("site", site).groupBy("site").agg(F.count(F.lit(1)).alias("_total"), *counts, *shares)
    per_cluster = F.array(
        *[
            F.struct(
                F.lit(j).alias("cluster_id"),
                F.col(f"_n{j}").cast("long").alias("n_readings"),
                (F.col(f"_u{j}") / F.col("_total")).alias("soft_share"),
            )
            for j in range(k)
        ]
    )
    return agg.select("site", F.inline(per_cluster))


def reading_outlier_scores(spark: SparkSession, folder: str, run_id: int = 509, top: int = 100) -> DataFrame:
    """The ``top`` readings farthest from their nearest fitted center."""
    scored, _ = _scored_readings(spark, folder, run_id)
    ranked = scored.select(
        "reading_id", "device_id", F.col("label").alias("cluster_id"), F.array_min("distances").alias("score")
    ).orderBy(F.col("score").desc(), F.col("reading_id").asc()).limit(top)
    w = Window.orderBy(F.col("score").desc(), F.col("reading_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "reading_id", "device_id", "cluster_id", "score")


def _feature_columns(spark: SparkSession, folder: str, run_id: int) -> list[str]:
    return list(next(r.feature_cols for r in R.load_runs(spark, folder) if r.run_id == run_id))


def impute_missing_measures(spark: SparkSession, folder: str, run_id: int = 509) -> DataFrame:
    """Distinct readings with their missing measures filled from the clusters of the complete ones.

    Null, NaN and infinite measures are missing.  Without complete readings,
    or any known measure, they come out null.
    """
    columns = _feature_columns(spark, folder, run_id)
    finite = [F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c)) for c in columns]
    firsts = meters.first_deliveries(table(spark, folder, "meter_readings"), columns)
    readings = stage(firsts.select("reading_id", F.array(*finite).alias("features")), "readings")
    fitted = R.fit_over(readings.where(~F.exists("features", lambda v: v.isNull())), folder, run_id)
    filled = impute_missing(readings, fitted.final.models[0]) if fitted else readings.withColumn("n_imputed", F.lit(0))
    return filled.select("reading_id", *[F.col("features")[i].alias(c) for i, c in enumerate(columns)], "n_imputed")


def _chosen(readings: DataFrame, *order: str) -> DataFrame:
    """One row per ``reading_id``: that of the smallest values of the columns in ``order``, nulls first."""
    return readings.groupBy("reading_id").agg(F.min(F.struct(*order)).alias("first")).select("reading_id", "first.*")


def meter_model_drift(
    spark: SparkSession, folder: str, run_id: int = 509, until: str = "2026-10-05 00:00:00+00:00", root: str | None = None
) -> DataFrame:
    """How later readings spread over the clusters of those before ``until``, week by week.

    Per week (Monday, UTC) and cluster: number and share of readings and their
    mean distance to the center, beside the same for the baseline.  Rising
    distances or shifted shares say that the model should be fitted anew.  The
    baseline model is saved under ``root``.
    """
    schema = (
        "week_start timestamp, cluster_id int, n_readings long, share double, mean_distance double, "
        "baseline_share double, baseline_distance double"
    )
    columns = _feature_columns(spark, folder, run_id)
    chosen = _chosen(table(spark, folder, "meter_readings"), "received_at", *columns, "read_at")
    early = (F.col("read_at") < F.to_timestamp(F.lit(until))).alias("early")
    readings = stage(chosen.select("read_at", early, meters.coordinates(columns).alias("features")), "readings")
    fitted = R.fit_over(readings.where("early"), folder, run_id)
    if fitted is None:
        return spark.createDataFrame([], schema)
    model = fitted.final.models[0]
    write_models(single(model, run_id), spark, f"{root or scratch_path(spark, 'meter-baseline')}/model")
    week = F.when(~F.col("early"), week_start(week_number(F.col("read_at")))).alias("week_start")
    sizes = (
        assign_clusters(readings, single(model), key=None)
        .groupBy(week, "cluster_id")
        .agg(F.count("*").alias("n_readings"), F.avg("distance").alias("mean_distance"))
    )
    clusters = F.explode(F.sequence(F.lit(0), F.lit(model.k - 1))).alias("cluster_id")
    weeks = sizes.groupBy("week_start").agg(F.sum("n_readings").alias("total")).select("week_start", "total", clusters)
    same = weeks["week_start"].eqNullSafe(sizes["week_start"]) & (weeks["cluster_id"] == sizes["cluster_id"])
    n = F.coalesce("n_readings", F.lit(0)).alias("n_readings")
    shares = weeks.join(sizes, same, "left").select(weeks["week_start"], weeks["cluster_id"], n, (n / F.col("total")).alias("share"), "mean_distance")
    baseline = shares.where("week_start is null").select(
        "cluster_id", F.col("share").alias("baseline_share"), F.col("mean_distance").alias("baseline_distance")
    )
    return shares.where("week_start is not null").join(baseline, "cluster_id").select("week_start", "cluster_id", n, "share", "mean_distance", "baseline_share", "baseline_distance")


def _runs_of(rows: DataFrame, group: list[str]) -> DataFrame:
    """Neighbouring ``rows`` of the same cluster within each ``group`` joined to one: its start, first reading and size."""
    order = Window.partitionBy(*group).orderBy("started_at", "first_reading_id")
    new = ~F.col("cluster_id").eqNullSafe(F.lag("cluster_id").over(order))
    numbered = rows.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(order))
    first = F.min(F.struct("started_at", "first_reading_id")).alias("first")
    joined = numbered.groupBy(*group, "_run", "cluster_id").agg(first, F.sum("n_readings").alias("n_readings"))
    return joined.select(*group, "cluster_id", "first.*", "n_readings")


def meter_state_episodes(spark: SparkSession, folder: str, run_id: int = 509) -> DataFrame:
    """When each meter was in which operating state: its unbroken series of readings in one cluster.

    Readings are dealt out by device and time, so a device with very many of
    them spans several tasks.  Each task joins neighbours first; only the
    episodes of a device then meet in one place.
    """
    columns = _feature_columns(spark, folder, run_id)
    chosen = _chosen(table(spark, folder, "meter_readings"), "received_at", *columns, "device_id", "read_at")
    readings = stage(chosen.select("reading_id", "device_id", "read_at", meters.coordinates(columns).alias("features")), "readings")
    fitted = R.fit_over(readings, folder, run_id)
    if fitted is None:
        raise ValueError(f"run {run_id} cannot be fit")
    placed = assign_clusters(readings, single(fitted.final.models[0]), key=None)
    dealt = placed.repartitionByRange("device_id", "read_at", "reading_id").select(
        "device_id", "cluster_id", F.col("read_at").alias("started_at"), F.col("reading_id").alias("first_reading_id"),
        F.lit(1).cast("long").alias("n_readings"), F.spark_partition_id().alias("lot"),
    )
    pieces = _runs_of(stage(dealt, "placed-readings"), ["device_id", "lot"]).drop("lot")
    episodes = _runs_of(pieces, ["device_id"])
    ended = F.lead("started_at").over(Window.partitionBy("device_id").orderBy("started_at", "first_reading_id"))
    return episodes.select("device_id", "first_reading_id", "cluster_id", "started_at", ended.alias("ended_at"), "n_readings")


def meter_load_shapes(spark: SparkSession, folder: str, k: int = 5, root: str | None = None) -> DataFrame:
    """Meters grouped by the shape of their typical day, whatever their size.

    A meter's curve is its mean power in each hour of the day (UTC) by the mean
    of these means, and 1.0 in hours without readings.  The groups' curves are
    written with their number of meters under ``root``.
    """
    chosen = _chosen(table(spark, folder, "meter_readings"), "received_at", "read_at", "device_id", "power_kw")
    power = F.col("power_kw")
    usable = chosen.where(power.isNotNull() & ~F.isnan(power) & (F.abs(power) != float("inf")))
    hourly = usable.groupBy("device_id", hour_of_day(F.col("read_at")).alias("hour")).agg(F.avg(power).alias("mean"), F.count("*").alias("n"))
    hours = [F.max(F.when(F.col("hour") == h, F.col("mean"))).alias(f"h{h}") for h in range(24)]
    by_device = hourly.groupBy("device_id").agg(F.sum("n").alias("n_readings"), F.avg("mean").alias("level"), *hours).where("level > 0")
    curve = F.array(*[F.coalesce(F.col(f"h{h}") / F.col("level"), F.lit(1.0)) for h in range(24)])
    devices = stage(by_device.select(F.col("device_id").alias("point_id"), "n_readings", curve.alias("features")), "load-curves")
    seeds = first_distinct_vectors(devices, k).get(0, [])
    if len(seeds) < k:
        return spark.createDataFrame([], "device_id long, n_readings long, curve array<double>, label int, membership array<double>")
    final = fit(devices, seeds, FitParams(k=k, fuzzifier=1.5, max_iter=30, tol=0.001, smoothing=0.001)).final
    scored = memberships(devices, final, key=None)
    sizes = {r.label: r["count"] for r in scored.groupBy("label").count().collect()}
    groups = [(j, list(c), sizes.get(j, 0)) for j, c in enumerate(final.models[0].centers)]
    table_of_groups = spark.createDataFrame(groups, "cluster_id int, curve array<double>, n_devices long").coalesce(1)
    write_once(table_of_groups, f"{root or scratch_path(spark, 'load-shapes')}/shapes", "parquet")
    return scored.select(F.col("point_id").alias("device_id"), "n_readings", F.col("features").alias("curve"), "label", "membership")
