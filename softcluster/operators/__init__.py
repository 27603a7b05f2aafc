"""DataFrame operators of fuzzy c-means: scoring, center updates, fitting, metrics."""
