"""Bringing measures of different units to one scale, and centers back to their units."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scale:
    """Mean and population standard deviation of each coordinate."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def restore(self, center) -> list[float]:
        """``center`` in the original units."""
        return [c * d + m for c, m, d in zip(center, self.means, self.deviations)]


def standardize(df: DataFrame, columns: list[str]) -> tuple[DataFrame, Scale]:
    """Adds ``features``: each of ``columns`` minus its mean, by its standard deviation; 0 where that is zero."""
    found = df.agg(*[f(c) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    values = [0.0 if v is None else float(v) for v in found]
    scale = Scale(tuple(values[::2]), tuple(values[1::2]))
    scaled = [(F.col(c) - m) / d if d else F.lit(0.0) for c, m, d in zip(columns, scale.means, scale.deviations)]
    return df.withColumn("features", F.array(*scaled)), scale
