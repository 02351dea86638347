"""Fit quality measures computed without forming pairs of points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.operators.lloyd import FitResult
from rankmeans.operators.ranks import running_totals
from rankmeans.session import keep


def mean_silhouette_1d(points: DataFrame, col: str, res: FitResult) -> tuple[int, float]:
    """Exact mean silhouette of a one-column fit over every point of ``points[col]``.

    For absolute distance the summed distance from ``v`` to a cluster is
    ``v * below - sum_below + sum_above - v * above``, so prefix sums over each
    cluster's distinct values (bucketed running totals) replace the all-pairs
    computation.  ``a`` averages over the other members of the point's own
    cluster (0 when it has none); equal values are separate points.
    """
    counts = keep(points.groupBy(F.col(col).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("w")))
    try:
        labelled = res.label(counts, ["x"]).select("x", "w", "cluster_id")
        ids = [c.cluster_id for c in res.clusters]
        n_of = F.create_map(*[e for c in res.clusters for e in (F.lit(c.cluster_id), F.lit(c.n_members))])
        s_of = F.create_map(*[e for c in res.clusters for e in (F.lit(c.cluster_id), F.lit(c.centroid[0] * c.n_members))])
        members = labelled.select(
            F.col("cluster_id").alias("c"), F.col("x").alias("value"), F.lit(0).alias("q"),
            F.col("w").cast("double").alias("mw"), (F.col("x") * F.col("w")).alias("mwy"),
            F.lit(None).cast("int").alias("own"), F.lit(0).cast("long").alias("qw"),
        )
        queries = labelled.select(
            F.explode(F.array(*[F.lit(i) for i in ids])).alias("c"), F.col("x").alias("value"), F.lit(1).alias("q"),
            F.lit(0.0).alias("mw"), F.lit(0.0).alias("mwy"), F.col("cluster_id").alias("own"), F.col("w").alias("qw"),
        )
        cum = running_totals(members.unionByName(queries), ["c"], ["value", "q"], "value", ["mw", "mwy"])
        v, bw, bs = F.col("value"), F.col("cum_mw"), F.col("cum_mwy")
        total_n, total_s = n_of[F.col("c")].cast("double"), s_of[F.col("c")]
        dist = v * bw - bs + (total_s - bs) - v * (total_n - bw)
        q = cum.where(F.col("q") == 1).select("value", "own", "qw", "c", dist.alias("sd"), total_n.alias("nc"))
        own = F.col("c") == F.col("own")
        per = q.groupBy("value", "own", "qw").agg(
            F.max(F.when(own, F.when(F.col("nc") > 1, F.col("sd") / (F.col("nc") - 1)).otherwise(0.0))).alias("a"),
            F.min(F.when(~own, F.col("sd") / F.col("nc"))).alias("b"),
        )
        top = F.greatest("a", "b")
        sil = F.when(F.col("b").isNull() | (top == 0), F.lit(0.0)).otherwise((F.col("b") - F.col("a")) / top)
        row = per.agg(F.sum("qw").alias("n"), (F.sum(sil * F.col("qw")) / F.sum("qw")).alias("m")).first()
    finally:
        counts.unpersist()
    return int(row["n"]), float(row["m"])
