"""Streaming ingestion of point lines into the points and quarantine tables.

Each micro-batch applies the same rules as the batch ingestion: header lines
are skipped, a ``(file_path, line_no)`` counts once as its smallest
``line_id`` (within the batch by a window, across batches by an anti-join
with the keys of earlier batches), and lines are validated and split into
points and quarantine.  The keys table is written last, so a batch whose keys
are missing is replayed in full after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.sources import lines
from softcluster.streaming.tables import BatchTable

POINT_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
KEY_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())])


class LineIngest:
    """Tables written by the line ingestion stream under ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.points = BatchTable(spark, f"{out}/points", POINT_SCHEMA)
        self.quarantine = BatchTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
        self.keys = BatchTable(spark, f"{out}/keys", KEY_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int, datasets: DataFrame) -> None:
        if self.keys.has(batch_id):
            return
        joined = lines.with_dataset(batch, datasets)
        body = joined.filter(~(F.col("has_header") & (F.col("line_no") == 1)))
        first = Window.partitionBy("file_path", "line_no").orderBy("line_id")
        firsts = body.withColumn("_c", F.row_number().over(first)).filter(F.col("_c") == 1).drop("_c")
        seen = self.keys.read(before=batch_id).select("file_path", "line_no")
        new = firsts.join(seen, ["file_path", "line_no"], "left_anti")
        classified = lines.classify(new).persist()
        try:
            self.points.write(
                classified.filter(F.col("reason").isNull()).select(
                    F.col("line_id").alias("point_id"), "dataset_id", "features"
                ),
                batch_id,
            )
            self.quarantine.write(
                classified.filter(F.col("reason").isNotNull()).select(
                    "line_id", "dataset_id", "file_path", "line_no", "n_fields", "reason"
                ),
                batch_id,
            )
            self.keys.write(classified.select("file_path", "line_no"), batch_id)
        finally:
            classified.unpersist()

    def result(self) -> DataFrame:
        return self.points.read().select("point_id", "dataset_id", "features")


def start_line_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    datasets: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
):
    """Start the stream over the Parquet files arriving in ``source``; returns ``(query, tables)``."""
    tables = LineIngest(spark, out)
    ds = F.broadcast(datasets.select(*lines.DATASET_COLUMNS)).persist()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, i: tables.handle(df, i, ds))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, tables
