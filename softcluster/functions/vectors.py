"""Vector expressions over ``array<double>`` columns.

Points and centers are plain double arrays, so every formula here is a
built-in Spark expression that Catalyst can see and the Parquet reader can feed
without conversion.  ``centers`` is always an ``array<array<double>>`` holding
the ``k`` centers of one model in cluster order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from softcluster.functions.binding import let


def squared_distance(x: Column, c: Column) -> Column:
    """Sum of squared coordinate differences of two equal-width arrays."""
    return F.aggregate(
        F.zip_with(x, c, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def euclidean(x: Column, c: Column) -> Column:
    """Euclidean distance of two equal-width arrays; a width mismatch raises."""
    return F.when(F.size(x) == F.size(c), F.sqrt(squared_distance(x, c))).otherwise(
        F.raise_error(F.lit("point and center widths differ")).cast("double")
    )


def center_distance_array(x: Column, centers: Column) -> Column:
    """Array of the ``k`` Euclidean distances from ``x`` to each center."""
    return F.transform(centers, lambda c: euclidean(x, c))


def nearest_index(distances: Column) -> Column:
    """0-based index of the smallest distance; the lowest index wins ties."""
    return let(distances, lambda d: (F.array_position(d, F.array_min(d)) - 1).cast("int"))


def membership_array(distances: Column, m: Column, smoothing: Column) -> Column:
    """Fuzzy memberships ``u_j = d_j^(-2/(m-1)) / sum_l d_l^(-2/(m-1))``.

    ``d_j`` is the distance plus ``smoothing``.  The ratio is evaluated as
    ``(d_min / d_j)^(2/(m-1))`` normalised over clusters, which is the same value
    but cannot overflow when ``m`` is close to 1 (the exponent is 200 at
    ``m = 1.01``).
    """
    exponent = F.lit(2.0) / (m - F.lit(1.0))

    def normalised(ratios: Column) -> Column:
        return let(F.aggregate(ratios, F.lit(0.0), lambda acc, v: acc + v), lambda total: F.transform(ratios, lambda r: r / total))

    def from_shifted(shifted: Column) -> Column:
        return let(
            F.array_min(shifted),
            lambda d_min: let(F.transform(shifted, lambda d: F.pow(d_min / d, exponent)), normalised),
        )

    return let(F.transform(distances, lambda d: d + smoothing), from_shifted)


def best_index(values: Column) -> Column:
    """0-based index of the largest value; the lowest index wins ties."""
    return let(values, lambda v: (F.array_position(v, F.array_max(v)) - 1).cast("int"))


def element_sums(vector: Column, weight: Column | None, width: int) -> list[Column]:
    """Aggregate expressions ``sum(weight * vector[f])`` for ``f < width``.

    ``F.get`` returns null past the end of a shorter vector and ``sum`` skips
    nulls, so one expression list serves vectors of several widths.
    """
    out = []
    for f in range(width):
        term = F.get(vector, f)
        if weight is not None:
            term = weight * term
        out.append(F.sum(term))
    return out


def trimmed_vector(sums: list[Column], width: Column) -> Column:
    """Array of aggregated element sums, cut to ``width`` entries."""
    return F.slice(F.array(*sums), 1, width)


def normalize_zero(vector: Column) -> Column:
    """Turn -0.0 into 0.0 so that equal vectors hash and compare equal."""
    return F.transform(vector, lambda v: v + F.lit(0.0))
