"""Deterministic k-means over Spark DataFrames.

The package clusters one numeric column (absolute distance) or whole rows
(Euclidean distance) with rank-based starting centroids and Lloyd rounds that
run until no centroid moves.  Every step is a DataFrame operator built from
Spark's own expressions, so points stay distributed and only per-cluster
summaries reach the driver.
"""

from rankmeans.operators.lloyd import FitResult, fit_points, fit_scalar, fit_vectors

__all__ = ["FitResult", "fit_points", "fit_scalar", "fit_vectors"]
