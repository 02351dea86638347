"""Convergence tests on centroid tables and relabelling of cluster tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.operators.lloyd import label


def match_centroids_scalar(new: DataFrame, old: DataFrame) -> DataFrame:
    """Compare two scalar centroid sets regardless of order.

    ``new`` and ``old`` have a ``centroid`` column.  Equal pairs are counted per
    distinct value as ``old copies * new copies`` after one grouping of the two
    tables stacked together, so no pairs are ever formed.  Converged when the
    number of matching pairs equals the number of old centroids.
    """
    tagged = old.select(F.lit(True).alias("_old"), "centroid").unionByName(new.select(F.lit(False).alias("_old"), "centroid"))
    per_value = tagged.groupBy("centroid").agg(
        F.count_if(F.col("_old")).alias("_o"), F.count_if(~F.col("_old")).alias("_n")
    )
    return per_value.agg(
        F.sum("_o").cast("long").alias("n_old"),
        F.sum("_n").cast("long").alias("n_new"),
        F.sum(F.col("_o") * F.col("_n")).cast("long").alias("n_matched"),
    ).withColumn("converged", F.col("n_matched") == F.col("n_old"))


def match_centroids_vector(new: DataFrame, old: DataFrame) -> DataFrame:
    """Compare two vector centroid sets cluster by cluster (``cluster_id``, ``centroid`` array)."""
    o = old.select("cluster_id", F.col("centroid").alias("_o"))
    n = new.select("cluster_id", F.col("centroid").alias("_n"))
    both = o.join(n, "cluster_id", "full_outer")
    diffs = F.zip_with("_o", "_n", lambda a, b: F.abs(a - b))
    present = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    return both.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("_o").isNotNull().alias("in_old"),
        F.col("_n").isNotNull().alias("in_new"),
        F.when(present, (F.size("_o") == F.size("_n")) & F.forall(diffs, lambda d: d == 0)).otherwise(F.lit(False)).alias("equal"),
        F.when(present, F.array_max(diffs)).alias("max_abs_diff"),
    )


def explode_members(clusters: DataFrame, members: str = "members") -> DataFrame:
    """Flatten a cluster table ``(cluster_id, ..., members array)`` to one row per member."""
    return clusters.select(F.col("cluster_id").alias("old_cluster_id"), F.explode(members).alias("x"))


def reassign_members(
    members: DataFrame, cols: Sequence[str], centroids: Sequence[tuple[int, Sequence[float]]]
) -> DataFrame:
    """Relabel each member (``old_cluster_id`` plus coordinates) against ``centroids``."""
    return label(members, cols, centroids).withColumnRenamed("cluster_id", "new_cluster_id").drop("distance")
