"""softcluster: fuzzy c-means clustering of large numeric tables on Spark.

The package turns delimited text lines, change feeds or numeric columns into
points (``point_id``, ``features array<double>``), fits fuzzy c-means centers
with distributed weighted aggregations, scores every point with a degree of
membership in each cluster, and writes per-pass outputs.  Everything is a
DataFrame-in, DataFrame-out function; only model-sized data (``k`` centers per
run and pass) ever reaches the Spark driver.
"""

from softcluster.operators.fit import FitParams, FitResult, fit_groups
from softcluster.operators.scoring import (
    assign_clusters,
    center_distances,
    memberships,
    memberships_long,
)

__all__ = [
    "FitParams",
    "FitResult",
    "assign_clusters",
    "center_distances",
    "fit_groups",
    "memberships",
    "memberships_long",
]
