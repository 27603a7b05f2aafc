"""Random point tables for trials and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_points(
    spark: SparkSession, n: int, dim: int, low: float = 0.0, high: float = 1.0, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """``n`` points of ``dim`` coordinates, uniform on ``[low, high)``.

    Coordinate ``f`` of point ``id`` comes from a hash of ``(seed, id, f)``: the
    first 13 hex digits of its MD5, divided by ``2^52``, so the same seed gives
    the same table under any partitioning.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    span = float(high) - float(low)

    def coordinate(f):
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), f.cast("string")))
        unit = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2**52))
        return F.lit(float(low)) + F.lit(span) * unit

    features = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), coordinate)
    return ids.select(F.col("id").alias("point_id"), features.alias("features"))
