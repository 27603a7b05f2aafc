"""Meter readings as points.

A reading can be delivered more than once (same ``reading_id``, later
``received_at``) or copied exactly.  Each distinct reading is taken from its
earliest delivery; equal arrival times are decided by the smallest measured
values (nulls first) in the order of the requested coordinates.  The choice is
a per-``reading_id`` window, a shuffle keyed by reading, so a chatty device
does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["voltage", "current_a", "power_kw", "temp_c", "vibration_mm_s"]
CONTEXT = ["device_id", "site", "read_at", "firmware"]


def first_deliveries(readings: DataFrame, feature_cols: list[str]) -> DataFrame:
    """One row per ``reading_id``: the earliest delivery, ties by the coordinates, nulls first."""
    rest = [c for c in MEASURES if c not in feature_cols]
    order: list[Column] = [F.col("received_at").asc()]
    order += [F.col(c).asc_nulls_first() for c in feature_cols]
    order += [F.col(c).asc_nulls_first() for c in rest + CONTEXT]
    first = Window.partitionBy("reading_id").orderBy(*order)
    return readings.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")


def coordinates(feature_cols: list[str]) -> Column:
    """The coordinate vector of the named columns, a null becoming 0.0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feature_cols])


def meter_points(readings: DataFrame, feature_cols: list[str] = MEASURES) -> DataFrame:
    """``(reading_id, device_id, read_at, site, features)`` per distinct reading."""
    firsts = first_deliveries(readings, feature_cols)
    return firsts.select("reading_id", "device_id", "read_at", "site", coordinates(feature_cols).alias("features"))


def normalized_site(site: Column) -> Column:
    """Site name compared without case or surrounding white space."""
    return F.lower(F.regexp_replace(site, r"^\s+|\s+$", ""))
