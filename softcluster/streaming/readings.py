"""Streaming scoring of meter readings, with hourly and per-device cluster counts.

Each micro-batch keeps, per ``reading_id``, the row that wins the delivery
rule (earliest ``received_at``, ties by the smallest coordinates, nulls
first).  A batch row that beats the stored winner, or a new reading, is
scored against a fixed model and written as an update; the counts tables get
``+1`` for the new winner's (hour, cluster) and (device, cluster) and ``-1``
for the row it replaces.  Counts are therefore exact however late a
delivery arrives, and the sum of a table's deltas is the current count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.operators.model import ModelSet
from softcluster.operators.scoring import memberships
from softcluster.sources import meters
from softcluster.streaming.tables import BatchTable, latest_per_key

SCORED_FIELDS = [
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
]
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("delta", T.LongType()),
    ]
)
DEVICE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("delta", T.LongType()),
    ]
)


class ReadingStream:
    """Tables of the reading stream under ``out``, scored with ``model`` over ``feature_cols``."""

    def __init__(self, spark: SparkSession, out: str, model: ModelSet, feature_cols: list[str]):
        self.model = model
        self.feature_cols = list(feature_cols)
        measure_fields = [T.StructField(c, T.DoubleType()) for c in meters.MEASURES]
        scored = T.StructType(
            SCORED_FIELDS
            + measure_fields
            + [
                T.StructField("label", T.IntegerType()),
                T.StructField("membership", T.ArrayType(T.DoubleType())),
            ]
        )
        self.scored = BatchTable(spark, f"{out}/scored", scored)
        self.hourly = BatchTable(spark, f"{out}/hourly", HOURLY_SCHEMA)
        self.devices = BatchTable(spark, f"{out}/devices", DEVICE_SCHEMA)

    def _order(self) -> list[Column]:
        rest = [c for c in meters.MEASURES if c not in self.feature_cols]
        order = [F.col("received_at").asc()]
        order += [F.col(c).asc_nulls_first() for c in self.feature_cols]
        order += [F.col(c).asc_nulls_first() for c in rest + ["device_id", "site", "read_at"]]
        return order + [F.col("_old").desc()]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.scored.has(batch_id):
            return
        cols = ["reading_id", "device_id", "site", "read_at", "received_at"] + meters.MEASURES
        fresh = batch.select(*cols, F.lit(False).alias("_old"))
        ids = fresh.select("reading_id").distinct()
        stored = latest_per_key(self.scored.read(before=batch_id), ["reading_id"]).join(ids, ["reading_id"], "left_semi")
        old = stored.select(*cols, F.lit(True).alias("_old"), "label")
        both = fresh.withColumn("label", F.lit(None).cast("int")).unionByName(old)
        w = Window.partitionBy("reading_id").orderBy(*self._order())
        ranked = both.withColumn("_r", F.row_number().over(w))
        winners = ranked.filter((F.col("_r") == 1) & ~F.col("_old")).drop("_r", "_old", "label")
        replaced = ranked.filter(F.col("_old")).join(
            winners.select("reading_id"), ["reading_id"], "left_semi"
        )
        scored = memberships(
            winners.withColumn("features", meters.coordinates(self.feature_cols)), self.model, key=None
        ).drop("features").persist()
        old_rows = replaced.select("device_id", "read_at", "label").persist()
        try:
            hour = F.date_trunc("hour", F.col("read_at"))
            plus_h = scored.select(hour.alias("window_start"), F.col("label").alias("cluster_id"), F.lit(1).alias("d"))
            minus_h = old_rows.select(hour.alias("window_start"), F.col("label").alias("cluster_id"), F.lit(-1).alias("d"))
            self.hourly.write(
                plus_h.unionByName(minus_h)
                .groupBy("window_start", "cluster_id")
                .agg(F.sum("d").cast("long").alias("delta")),
                batch_id,
            )
            plus_d = scored.select("device_id", F.col("label").alias("cluster_id"), F.lit(1).alias("d"))
            minus_d = old_rows.select("device_id", F.col("label").alias("cluster_id"), F.lit(-1).alias("d"))
            self.devices.write(
                plus_d.unionByName(minus_d).groupBy("device_id", "cluster_id").agg(F.sum("d").cast("long").alias("delta")),
                batch_id,
            )
            self.scored.write(scored.select(*[f.name for f in self.scored.schema.fields]), batch_id)
        finally:
            scored.unpersist()
            old_rows.unpersist()

    def scored_readings(self) -> DataFrame:
        latest = latest_per_key(self.scored.read(), ["reading_id"])
        return latest.select("reading_id", "device_id", "read_at", "label", "membership")

    def hourly_counts(self) -> DataFrame:
        agg = self.hourly.read().groupBy("window_start", "cluster_id").agg(F.sum("delta").alias("n_readings"))
        return agg.filter(F.col("n_readings") > 0).select("window_start", "cluster_id", F.col("n_readings").cast("long"))

    def device_shares(self) -> DataFrame:
        agg = self.devices.read().groupBy("device_id", "cluster_id").agg(F.sum("delta").alias("n_readings"))
        agg = agg.filter(F.col("n_readings") > 0)
        total = Window.partitionBy("device_id")
        return agg.select(
            "device_id",
            "cluster_id",
            F.col("n_readings").cast("long"),
            (F.col("n_readings") / F.sum("n_readings").over(total)).alias("share"),
        )


def start_reading_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    model: ModelSet,
    feature_cols: list[str],
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
):
    """Start scoring readings arriving as Parquet files in ``source``; returns ``(query, tables)``."""
    tables = ReadingStream(spark, out, model, feature_cols)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(tables.handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, tables


def start_watermarked_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    model: ModelSet,
    feature_cols: list[str],
    out: str,
    checkpoint: str,
    lateness: str = "6 hours",
    files_per_batch: int = 1,
):
    """Hourly cluster counts with an event-time watermark on ``read_at``.

    Readings more than ``lateness`` behind the newest event time seen are
    dropped, duplicates are removed within the watermark, and each hour is
    emitted once, when the watermark passes its end.  State stays bounded by
    the watermark, and the Parquet file sink with its checkpoint writes every
    window exactly once.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    deduped = stream.withWatermark("read_at", lateness).dropDuplicatesWithinWatermark(["reading_id"])
    scored = memberships(deduped.withColumn("features", meters.coordinates(feature_cols)), model, key=None)
    counts = scored.groupBy(F.window("read_at", "1 hour").alias("w"), F.col("label").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    flat = counts.select(F.col("w.start").alias("window_start"), "cluster_id", "n_readings")
    query = (
        flat.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    return query
