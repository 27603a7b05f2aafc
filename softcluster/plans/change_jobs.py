"""Jobs over the point change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from softcluster.functions.times import week_number, week_start
from softcluster.operators.scoring import assign_clusters, memberships
from softcluster.plans import runs as R
from softcluster.plans.tables import table
from softcluster.sources import changes


def apply_point_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current points after applying every valid change in source order."""
    return changes.current_points(table(spark, folder, "point_changes"))


def maintain_memberships_from_changes(spark: SparkSession, folder: str, run_id: int = 510) -> DataFrame:
    """Memberships of the current points of a change-feed run against its initial centers."""
    prepared = R.prepare(spark, folder, R.only(run_id), stage_points=False)
    if run_id not in prepared.ok():
        return spark.createDataFrame([], "point_id long, label int, membership array<double>")
    scored = memberships(prepared.ok_points(), prepared.models([run_id]))
    return scored.select("point_id", "label", "membership")


def point_cluster_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How points move between the clusters of each change-feed run, appear and vanish, week by week.

    Only a point's last valid change of a week counts for its clusters at the
    week's end.  A point that stays is counted for all weeks until its next
    change without being looked up again.
    """
    prepared = R.prepare(spark, folder, R.change_runs)
    runs = prepared.ok()
    if not runs:
        return spark.createDataFrame([], "run_id long, week_start timestamp, from_cluster int, to_cluster int, n_points long")
    final = R.fit_prepared(prepared).final
    feed = table(spark, folder, "point_changes").withColumn("week", week_number(F.col("changed_at")))
    of = {r: prepared.runs[r].dataset_id for r in runs}
    last = {r.dataset_id: r.last for r in feed.groupBy("dataset_id").agg(F.max("week").alias("last")).where(F.col("dataset_id").isin(list(of.values()))).collect()}
    fields = {"run_id": of.keys(), "of_dataset": of.values(), "width": [prepared.widths[r] for r in runs], "last": [last[d] for d in of.values()]}
    listed = F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(fields, values)]) for values in zip(*fields.values())])

    change = F.struct("changed_at", "change_id", "op", "dataset_id", "features")
    ends = feed.where(changes.valid_change(F.col("op"), F.col("features"))).groupBy("point_id", "week").agg(F.max(change).alias("change"))
    # Every run looks at every point: one that goes to another dataset vanishes from its runs.
    states = ends.select("point_id", "week", "change.*", F.inline(listed))
    there = (F.col("op") == "upsert") & (F.col("dataset_id") == F.col("of_dataset")) & (F.size("features") == F.col("width"))
    columns = ["run_id", "point_id", "week", "last", "cluster_id"]
    present = assign_clusters(states.where(there), final).select(*columns)
    absent = states.where(~F.coalesce(there, F.lit(False))).withColumn("cluster_id", F.lit(None).cast("int")).select(*columns)
    by_point = Window.partitionBy("run_id", "point_id").orderBy("week")
    turns = present.unionByName(absent).select(
        "run_id", "week", F.lag("cluster_id").over(by_point).alias("from_cluster"), F.col("cluster_id").alias("to_cluster"),
        F.least(F.lead("week").over(by_point) - 1, "last").alias("until"), "last",
    )
    stays = turns.where("to_cluster is not null and until > week").select(
        "run_id", F.explode(F.sequence(F.col("week") + 1, "until")).alias("week"), F.col("to_cluster").alias("from_cluster"), "to_cluster"
    )
    moves = turns.where("week <= last and (from_cluster is not null or to_cluster is not null)").select(*stays.columns)
    counted = moves.unionByName(stays).groupBy("run_id", "week", "from_cluster", "to_cluster").agg(F.count("*").alias("n_points"))
    return counted.select("run_id", week_start(F.col("week")).alias("week_start"), "from_cluster", "to_cluster", "n_points")
