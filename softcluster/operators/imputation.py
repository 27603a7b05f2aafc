"""Filling missing coordinates from the fuzzy clusters that a point belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softcluster.functions.binding import let
from softcluster.functions.vectors import membership_array
from softcluster.operators.model import MODEL_COLUMNS, Model, attach, single


def _known_distance(x: Column, center: Column) -> Column:
    """Distance over the known coordinates of ``x``, scaled up to all of them."""
    squares = F.zip_with(x, center, lambda a, b: (a - b) * (a - b))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    return F.sqrt(total * F.size(x) / F.size(F.filter(x, lambda v: v.isNotNull())))


def impute_missing(points: DataFrame, model: Model, features: str = "features") -> DataFrame:
    """Fills null coordinates of ``features`` and adds ``n_imputed``, the number of filled ones.

    Memberships come from the known coordinates alone.  A missing one becomes
    the mean of the centers, weighted by membership to the power of the
    fuzzifier, and so lies between the smallest and the largest of them.
    Known values stay; a point without any known coordinate stays as it is.
    """
    x = F.col(features)
    scored = attach(points, single(model), key=None)
    distances = F.transform("_centers", lambda c: _known_distance(x, c))
    weights = F.transform(membership_array(distances, F.col("_m"), F.col("_smoothing")), lambda u: F.pow(u, F.col("_m")))
    total = let(weights, lambda w: F.aggregate(w, F.lit(0.0), lambda a, v: a + v))
    scored = scored.withColumn("_weights", weights).withColumn("_total", total)

    def filled(value: Column, f: Column) -> Column:
        values = F.transform("_centers", lambda c: F.get(c, f))
        mean = F.aggregate(F.zip_with("_weights", values, lambda w, c: w * c), F.lit(0.0), lambda a, v: a + v) / F.col("_total")
        # Rounding may carry the mean of equal values past them.
        return F.coalesce(value, F.greatest(F.array_min(values), F.least(F.array_max(values), mean)))

    n_missing = F.size(F.filter(x, lambda v: v.isNull()))
    some = F.size(F.filter(x, lambda v: v.isNotNull())) > 0
    out = scored.withColumn("n_imputed", F.when(some, n_missing).otherwise(0))
    return out.withColumn(features, F.when(some, F.transform(x, filled)).otherwise(x)).drop("_weights", "_total", *MODEL_COLUMNS)
