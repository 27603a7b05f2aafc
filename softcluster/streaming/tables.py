"""Append-only tables of micro-batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from softcluster.sinks import path_exists, write_once


class BatchTable:
    """A table made of one folder per micro-batch: ``<root>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType([f for f in schema.fields if f.name != "batch_id"])

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write the batch's rows once; a replayed batch leaves the earlier copy in place."""
        return write_once(df, f"{self.root}/batch_id={int(batch_id)}", "parquet", None, resume=True)

    def has(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.root}/batch_id={int(batch_id)}")

    def read(self, before: int | None = None) -> DataFrame:
        """All committed batches, or those with a smaller batch id."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType(), True)])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        if before is not None:
            df = df.filter(F.col("batch_id") < F.lit(int(before)))
        return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key (a merge-on-read of upserts)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
