"""The clustering jobs over uploaded lines, and reports on their fits."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.operators.batch_sketches import BatchSketches
from rankmeans.operators.lloyd import FitResult, fit_points, iterate_many, label, prepare_points, squared_error_many
from rankmeans.operators.seeding import seed_ranks
from rankmeans.plans.common import DEFAULT_COLUMN, DEFAULT_K, NINE, deduped_lines, run_dir, stored_rows, table_path
from rankmeans.session import keep
from rankmeans.sources import lines as L
from rankmeans.sources.saved_clusters import SEPARATORS, load_clusters
from rankmeans.sources.text import export_scalar, export_vector

TOP_K = 10
#: Lines that first arrive from here on are new to the saved centroids.
SECOND_HALF = datetime.datetime(2026, 7, 1, tzinfo=datetime.timezone.utc)


def run_one_column(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str | None,
    index: int = DEFAULT_COLUMN,
    k: int = DEFAULT_K,
    rule: str = "one_column",
    max_iter: int | None = None,
) -> FitResult:
    """The scalar job: cluster field ``index`` of de-duplicated lines.

    With ``out_dir`` it also writes the lines that field ``index`` cannot be
    read from (``rejects``, with a reason) and the one-line-per-cluster text
    export (``export``); both folders must not exist yet.  Equal values are
    collapsed once and reused by the seeds, every round and the export.
    """
    shared = lines.is_cached
    lines = keep(lines)
    counts = keep(L.column_points(lines, index).groupBy("x").agg(F.count(F.lit(1)).alias("cnt")))
    try:
        res = fit_points(counts, ["x"], k, rule, weight="cnt", max_iter=max_iter, collapse=False)
        if out_dir is not None:
            L.column_rejects(lines, index).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
            labelled = res.label(counts, ["x"])
            export_scalar(labelled, [(c.cluster_id, c.centroid[0]) for c in res.clusters], f"{out_dir}/export", weight="cnt")
    finally:
        counts.unpersist()
        if not shared:
            lines.unpersist()
    return res


def run_all_columns(
    spark: SparkSession, lines: DataFrame, out_dir: str | None, k: int = DEFAULT_K, max_iter: int | None = None
) -> FitResult:
    """The vector job: cluster whole nine-number lines; optionally write rejects and the export."""
    if out_dir is None:
        return fit_points(L.row_points(lines), NINE, k, "all_columns", max_iter=max_iter)
    lines = keep(lines.select("batch_id", "line_no", "value"))
    try:
        pts = L.row_points(lines)
        res = fit_points(pts, NINE, k, "all_columns", max_iter=max_iter)
        L.quarantine(lines).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
        export_vector(res.label(pts, NINE), NINE, res.centroids(), f"{out_dir}/export")
    finally:
        lines.unpersist()
    return res


def cluster_one_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    res = run_one_column(spark, deduped_lines(spark, data_dir), run_dir(spark, "cluster_one_column_job"))
    return res.scalar_frame(spark)


def cluster_all_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    res = run_all_columns(spark, deduped_lines(spark, data_dir), run_dir(spark, "cluster_all_columns_job"))
    return res.vector_frame(spark)


def cluster_launcher_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalar job on field 1, then the vector job, each reading the lines afresh."""
    out = run_dir(spark, "cluster_launcher_run")
    one = run_one_column(spark, deduped_lines(spark, data_dir), f"{out}/one_column")
    every = run_all_columns(spark, deduped_lines(spark, data_dir), f"{out}/all_columns")
    rows = [("one_column", c.cluster_id, c.centroid, c.n_members) for c in one.clusters]
    rows += [("all_columns", c.cluster_id, c.centroid, c.n_members) for c in every.clusters]
    return spark.createDataFrame(rows, "job string, cluster_id int, centroid array<double>, n_members bigint")


def load_saved_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports of both jobs into one typed table, so that saved clusters can be joined and compared.

    One row per job, cluster and distinct member, read from the written text alone.
    """
    out = run_dir(spark, "load_saved_clusters_job")
    run_one_column(spark, deduped_lines(spark, data_dir), f"{out}/one_column")
    run_all_columns(spark, deduped_lines(spark, data_dir), f"{out}/all_columns")
    for job in SEPARATORS:
        load_clusters(spark, f"{out}/{job}/export", job).withColumn("job", F.lit(job)).write.mode("append").parquet(f"{out}/clusters")
    loaded = spark.read.parquet(f"{out}/clusters")
    return loaded.select("job", "cluster_no", "centroid", "member", "n_copies")


def kmeans_exact_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly k seeds at ranks ``j * s + s div 2``, then the usual rounds."""
    res = run_one_column(spark, deduped_lines(spark, data_dir), None, rule="exact")
    return res.scalar_frame(spark)


def kmeans_capped_rounds(spark: SparkSession, data_dir: str, max_rounds: int = 5) -> DataFrame:
    res = run_one_column(spark, deduped_lines(spark, data_dir), None, max_iter=max_rounds)
    rows = [(c.cluster_id, c.centroid[0], c.n_members, res.rounds, res.converged) for c in res.clusters]
    return spark.createDataFrame(rows, "cluster_id int, centroid double, n_members bigint, rounds int, converged boolean")


def trace_rows(res: FitResult) -> list[tuple]:
    """``(round, cluster_id, centroid, n_members, moved)`` for every round of a scalar fit."""
    prev = {cid: c[0] for cid, c in res.seeds}
    rows = []
    for rnd, clusters in enumerate(res.history, start=1):
        for c in clusters:
            rows.append((rnd, c.cluster_id, c.centroid[0], c.n_members, abs(c.centroid[0] - prev[c.cluster_id])))
        prev = {c.cluster_id: c.centroid[0] for c in clusters}
    return rows


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    res = run_one_column(spark, deduped_lines(spark, data_dir), None)
    return spark.createDataFrame(
        trace_rows(res), "round int, cluster_id int, centroid double, n_members bigint, moved double"
    )


def label_lines(
    spark: SparkSession, lines: DataFrame, out_path: str, partition_by: Sequence[str] = ("cluster_id",), index: int = DEFAULT_COLUMN
) -> DataFrame:
    """Fit the scalar job, then write every usable line with its final cluster, partitioned as asked."""
    lines = keep(lines)
    try:
        res = run_one_column(spark, lines, None, index=index)
        pts = L.column_points(lines, index)
        labelled = res.label(pts, ["x"]).select("batch_id", "line_no", "unit_id", "x", "cluster_id", "distance")
        labelled.write.mode("errorifexists").partitionBy(*partition_by).parquet(out_path)
    finally:
        lines.unpersist()
    return spark.read.parquet(out_path).select("batch_id", "line_no", "unit_id", "x", "cluster_id", "distance")


def label_lines_one_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_lines(spark, deduped_lines(spark, data_dir), f"{run_dir(spark, 'label_lines_one_column')}/labels")


def _vector_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    points = stored_rows(spark, data_dir)
    return fit_points(points, NINE, DEFAULT_K, "all_columns").label(points, NINE)


def farthest_members_topk(spark: SparkSession, data_dir: str, top: int = TOP_K) -> DataFrame:
    """The ``top`` members farthest from their final centroid, per cluster.

    ``row_number() <= top`` over a per-cluster window lets Spark keep only the
    first ``top`` rows of every task before the shuffle, so a large cluster
    never reaches one task whole.
    """
    labelled = _vector_labels(spark, data_dir)
    w = Window.partitionBy("cluster_id").orderBy(F.col("distance").desc(), "batch_id", "line_no")
    return (
        labelled.select("cluster_id", "batch_id", "line_no", "distance")
        .withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= top)
        .select("cluster_id", F.col("pos").cast("int"), "batch_id", "line_no", "distance")
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _vector_labels(spark, data_dir)
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


QUARTILES = (0.25, 0.5, 0.75)


def approx_cluster_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per final scalar cluster from merged per-task sketches.

    Each cluster's percentages are set from its own size so the sketch aims at
    rank ``floor(q * (n - 1))``; all clusters share one aggregation pass.
    """
    lines = keep(deduped_lines(spark, data_dir))
    try:
        res = run_one_column(spark, lines, None)
        labelled = res.label(L.column_points(lines, DEFAULT_COLUMN), ["x"])
        aggs = []
        for c in res.clusters:
            n = c.n_members
            probs = [min(1.0, (math.floor(q * (n - 1)) + 0.5) / n) for q in QUARTILES]
            mine = F.when(F.col("cluster_id") == c.cluster_id, F.col("x"))
            aggs.append(F.percentile_approx(mine, probs, accuracy).alias(f"q{c.cluster_id}"))
        row = labelled.agg(*aggs).first()
    finally:
        lines.unpersist()
    rows = [(c.cluster_id, c.n_members, *row[f"q{c.cluster_id}"]) for c in res.clusters]
    return spark.createDataFrame(rows, "cluster_id int, n_members bigint, q25 double, q50 double, q75 double")


RESTARTS = 5
RESTART_SEED = 101


def random_starts(table: DataFrame, dims: int, k: int, seed: int) -> list[tuple[int, list[float]]]:
    """``k`` points drawn by a hash order of the points; a top-k, never a full sort."""
    fcols = [f"f{i}" for i in range(dims)]
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in fcols])
    rows = table.orderBy(key, *fcols).limit(k).collect()
    return [(j, [float(r[c]) for c in fcols]) for j, r in enumerate(rows)]


def kmeans_random_restarts(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, restarts: int = RESTARTS) -> DataFrame:
    """Several fits of the nine-number lines from random starting points, run together; keep the lowest error."""
    pts = L.row_points(deduped_lines(spark, data_dir))
    table, _, _ = prepare_points(pts, NINE)
    try:
        starts = {r: random_starts(table.frame, 9, k, RESTART_SEED + r) for r in range(restarts)}
        fits = iterate_many(table, 9, starts)
        sse = squared_error_many(table, 9, {r: [(c.cluster_id, c.centroid) for c in fits[r][0]] for r in fits})
    finally:
        table.unpersist()
    best = min(sse, key=lambda r: (sse[r], r))
    rows = [(best, c.cluster_id, c.centroid, c.n_members, sse[best], fits[best][1]) for c in fits[best][0]]
    return spark.createDataFrame(
        rows, "restart int, cluster_id int, centroid array<double>, n_members bigint, inertia double, rounds int"
    )



def growing_seeds_job(
    spark: SparkSession, data_dir: str, arrivals: tuple[datetime.datetime, ...] = (SECOND_HALF,), k: int = DEFAULT_K
) -> DataFrame:
    """Starting centroids of the vector job, kept current while lines arrive in several deliveries.

    ``arrivals`` parts the deliveries.  Each brings the summaries of its own batches
    up to date; the seeds come from the stored summaries alone.  Ranks are exact,
    and coordinates miss them by less than a thousandth of the points.
    """
    lines = L.read_lines(spark, table_path(data_dir, "hr_lines"))
    sketches = BatchSketches(spark, f"{run_dir(spark, 'growing_seeds_job')}/sketches", NINE)
    for no, (since, until) in enumerate(zip((None, *arrivals), (*arrivals, None), strict=True)):
        known = lines if until is None else lines.where(F.col("arrived_at") < F.lit(until))
        touched = (known if since is None else known.where(F.col("arrived_at") >= F.lit(since))).select("batch_id").distinct()
        own = known if since is None else known.join(touched, "batch_id", "left_semi")
        sketches.refresh(no, L.row_points(L.dedupe_lines(own)), touched)
    ranks = seed_ranks(sketches.count(), k, "all_columns")
    seeds = [(j, r, list(c)) for j, (r, *c) in enumerate(zip(ranks, *sketches.values_at_ranks(ranks), strict=True))]
    return spark.createDataFrame(seeds, "seed_no int, rank bigint, centroid array<double>")


def score_new_lines_job(spark: SparkSession, data_dir: str, since: datetime.datetime = SECOND_HALF) -> DataFrame:
    """Fit whole rows on the lines that first arrived before ``since``; label all later ones without refitting.

    The centroids are saved as a table, and the new lines are labelled from it.
    """
    out = run_dir(spark, "score_new_lines_job")
    new = F.col("first_arrived_at") >= F.lit(since)
    points = L.row_points(deduped_lines(spark, data_dir)).select("batch_id", "line_no", *NINE, new.alias("is_new"))
    points.write.parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    fit_points(points.where(~F.col("is_new")), NINE, DEFAULT_K, "all_columns").vector_frame(spark).write.parquet(f"{out}/centroids")
    saved = [(r["cluster_id"], r["centroid"]) for r in spark.read.parquet(f"{out}/centroids").collect()]
    return label(points.where("is_new"), NINE, sorted(saved)).select("batch_id", "line_no", "cluster_id", "distance")
