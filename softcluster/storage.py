"""Staging intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs read their input many times.  Writing the prepared input once
as Parquet under ``spark.checkpoint.dir`` cuts its lineage: a lost executor
then re-reads a few files instead of re-running the whole preparation
(de-duplication shuffles included).  The folder is read from the session; it
must be set (tests set their own when it is missing).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/softcluster/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's default parallelism when it has fewer partitions.

    Small inputs often arrive as a handful of file splits; an iterative job
    that rescans them would then leave most cores idle on every pass.  Large
    inputs already have more splits than cores and pass through unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
