"""Checking a points table before fitting, in one aggregate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.functions.tokens import all_finite


@dataclass(frozen=True)
class PointsProfile:
    n_rows: int
    n_null: int
    n_empty: int
    n_nonfinite: int
    min_width: int | None
    max_width: int | None

    @property
    def width(self) -> int | None:
        return self.min_width if self.min_width == self.max_width else None


def profile_points(points: DataFrame, features: str = "features") -> PointsProfile:
    """Counts of rows, null, empty and non-finite vectors, and the width range."""
    vec = F.col(features)
    row = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(vec.isNull()).alias("nulls"),
        F.count_if(F.size(vec) == 0).alias("empty"),
        F.count_if(vec.isNotNull() & ~all_finite(vec)).alias("nonfinite"),
        F.min(F.size(vec)).alias("lo"),
        F.max(F.size(vec)).alias("hi"),
    ).first()
    return PointsProfile(int(row.n), int(row.nulls), int(row.empty), int(row.nonfinite), row.lo, row.hi)


def require_fit_ready(profile: PointsProfile) -> int:
    """The common width, or a clear error for an empty table, empty, null, mixed-width or non-finite vectors."""
    if profile.n_rows == 0:
        raise ValueError("no points to fit")
    if profile.n_null or profile.n_empty:
        raise ValueError(f"{profile.n_null} null and {profile.n_empty} empty vectors")
    if profile.width is None:
        raise ValueError(f"vectors of mixed widths {profile.min_width}..{profile.max_width}")
    if profile.n_nonfinite:
        raise ValueError(f"{profile.n_nonfinite} vectors with NaN or infinite values")
    return int(profile.width)
