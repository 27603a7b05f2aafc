"""Spark ML estimator and model for fuzzy c-means."""

from softcluster.ml.estimator import FuzzyCMeans, FuzzyCMeansModel

__all__ = ["FuzzyCMeans", "FuzzyCMeansModel"]
