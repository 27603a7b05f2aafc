"""Streaming merge of the point change feed into the current points table.

Per micro-batch: changes whose ``change_id`` was seen before are dropped
(redeliveries), the batch's valid changes are compared per point with the
stored last change, and the winner (latest ``changed_at``, then
``change_id``) is written as the point's new state together with its grown
change count.  A late change that is older than the stored one leaves the
state as it is, apart from the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.operators.scoring import memberships
from softcluster.sources.changes import valid_change
from softcluster.streaming.tables import BatchTable, latest_per_key

STATE_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("n_changes", T.LongType()),
        T.StructField(
            "last",
            T.StructType(
                [
                    T.StructField("changed_at", T.TimestampType()),
                    T.StructField("change_id", T.LongType()),
                    T.StructField("op", T.StringType()),
                    T.StructField("dataset_id", T.LongType()),
                    T.StructField("features", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)
IDS_SCHEMA = T.StructType([T.StructField("change_id", T.LongType()), T.StructField("point_id", T.LongType())])


class ChangeFeedState:
    """Current points kept from a change feed, under ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.state = BatchTable(spark, f"{out}/state", STATE_SCHEMA)
        self.ids = BatchTable(spark, f"{out}/change_ids", IDS_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.ids.has(batch_id):
            return
        distinct = batch.dropDuplicates(["change_id"])
        seen = self.ids.read(before=batch_id).select("change_id")
        new = distinct.join(seen, ["change_id"], "left_anti").persist()
        try:
            tagged = new.withColumn("_valid", valid_change(F.col("op"), F.col("features")))
            last = F.max(F.when(F.col("_valid"), F.struct("changed_at", "change_id", "op", "dataset_id", "features")))
            per_point = tagged.groupBy("point_id").agg(F.count(F.lit(1)).alias("added"), last.alias("batch_last"))
            stored = latest_per_key(self.state.read(before=batch_id), ["point_id"]).join(
                per_point.select("point_id"), ["point_id"], "left_semi"
            )
            merged = per_point.join(stored, ["point_id"], "left").select(
                "point_id",
                (F.coalesce(F.col("n_changes"), F.lit(0)) + F.col("added")).alias("n_changes"),
                F.when(F.col("last").isNull(), F.col("batch_last"))
                .when(F.col("batch_last").isNull(), F.col("last"))
                .otherwise(F.greatest(F.col("last"), F.col("batch_last")))
                .alias("last"),
            )
            self.state.write(merged, batch_id)
            self.ids.write(new.select("change_id", "point_id"), batch_id)
        finally:
            new.unpersist()

    def current_points(self) -> DataFrame:
        latest = latest_per_key(self.state.read(), ["point_id"])
        return latest.filter(F.col("last.op") == "upsert").select(
            "point_id",
            F.col("last.dataset_id").alias("dataset_id"),
            F.col("last.features").alias("features"),
            F.col("last.changed_at").alias("changed_at"),
            "n_changes",
        )


def start_change_feed(
    spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str, files_per_batch: int = 1
):
    """Start merging change files arriving in ``source``; returns ``(query, tables)``."""
    tables = ChangeFeedState(spark, out)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(tables.handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, tables


SCORED_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("membership", T.ArrayType(T.DoubleType())),
    ]
)


class MembershipMaintainer(ChangeFeedState):
    """Change-feed state plus memberships of one dataset's points, kept current per batch.

    Every point whose state changed in a batch gets a new scored row, or a
    tombstone when it was deleted, left the dataset or has the wrong width.
    The current table is the latest row per point without a tombstone.
    """

    def __init__(self, spark: SparkSession, out: str, model, dataset_id: int, width: int):
        super().__init__(spark, out)
        self.model = model
        self.dataset_id = int(dataset_id)
        self.width = int(width)
        self.scored = BatchTable(spark, f"{out}/scored", SCORED_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.scored.has(batch_id):
            return
        super().handle(batch, batch_id)
        changed = self.state.read().filter(F.col("batch_id") == F.lit(int(batch_id)))
        alive = (
            (F.col("last.op") == "upsert")
            & (F.col("last.dataset_id") == F.lit(self.dataset_id))
            & (F.size("last.features") == F.lit(self.width))
        )
        live = changed.filter(F.coalesce(alive, F.lit(False))).select("point_id", F.col("last.features").alias("features"))
        scored = memberships(live, self.model, key=None).select(
            "point_id", F.lit(False).alias("deleted"), "label", "membership"
        )
        gone = changed.filter(~F.coalesce(alive, F.lit(False))).select(
            "point_id",
            F.lit(True).alias("deleted"),
            F.lit(None).cast("int").alias("label"),
            F.lit(None).cast("array<double>").alias("membership"),
        )
        self.scored.write(scored.unionByName(gone), batch_id)

    def current_memberships(self) -> DataFrame:
        latest = latest_per_key(self.scored.read(), ["point_id"])
        return latest.filter(~F.col("deleted")).select("point_id", "label", "membership")


def start_membership_maintainer(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    model,
    dataset_id: int,
    width: int,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
):
    """Start keeping memberships current from change files arriving in ``source``."""
    tables = MembershipMaintainer(spark, out, model, dataset_id, width)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(tables.handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, tables
