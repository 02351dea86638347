"""Jobs over typed review records: current-table merges and fits of current records."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.functions.nearest import nearest
from rankmeans.operators import lloyd
from rankmeans.operators.quality import mean_silhouette_1d
from rankmeans.plans.common import DEFAULT_K, current_records, read_table, run_dir, table_path
from rankmeans.sources import records as R
from rankmeans.sources.current_table import CurrentTable

# First increment of the incremental merge: versions written before this UTC instant.
INCREMENT_CUTOFF = datetime.datetime(2026, 7, 1, tzinfo=datetime.timezone.utc)
SWEEP_KS = range(1, 9)
PLUSPLUS_SEED = 17


def upsert_latest_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all record versions into a current table (update newer, insert new) and read it back."""
    table = CurrentTable(spark, target or f"{run_dir(spark, 'upsert_latest_records')}/current")
    table.merge(R.read_records(spark, table_path(data_dir, "hr_records")))
    return table.read()


def upsert_records_incremental(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Two increments split at ``INCREMENT_CUTOFF``, each merged once; replays are skipped."""
    table = CurrentTable(spark, target or f"{run_dir(spark, 'upsert_records_incremental')}/current")
    rows = R.read_records(spark, table_path(data_dir, "hr_records"))
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    cut = F.timestamp_micros(F.lit((INCREMENT_CUTOFF - epoch) // datetime.timedelta(microseconds=1)))
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    table.merge(rows.where(F.col("updated_at") < cut), tag=f"{tag}-before")
    table.merge(rows.where(~(F.col("updated_at") < cut)), tag=f"{tag}-after")
    return table.read()


EVAL_COLUMNS = ["unit_id", "eval_score", "left_flag"]
FEATURE_COLUMNS = ["unit_id", *R.RECORD_FEATURES]


def _eval_fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, lloyd.FitResult]:
    pts = R.eval_points(current_records(spark, data_dir, EVAL_COLUMNS))
    return pts, lloyd.fit_points(pts, ["x"], DEFAULT_K, "one_column")


def _feature_fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, lloyd.FitResult]:
    pts = R.feature_points(current_records(spark, data_dir, FEATURE_COLUMNS))
    return pts, lloyd.fit_points(pts, [f"f{i}" for i in range(len(R.RECORD_FEATURES))], DEFAULT_K, "all_columns")


def records_one_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _eval_fit(spark, data_dir)[1].scalar_frame(spark)


def records_all_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_fit(spark, data_dir)[1].vector_frame(spark)


def assign_records_to_clusters(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every fitted current record with its nearest final centroid to a table."""
    pts, res = _feature_fit(spark, data_dir)
    path = out_path or f"{run_dir(spark, 'assign_records_to_clusters')}/labels"
    labelled = res.label(pts, [f"f{i}" for i in range(len(R.RECORD_FEATURES))])
    labelled.select("record_id", "unit_id", "cluster_id", "distance").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, res = _feature_fit(spark, data_dir)
    labelled = res.label(pts, [f"f{i}" for i in range(len(R.RECORD_FEATURES))])
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"f{i}").alias("v")) for i, name in enumerate(R.RECORD_FEATURES)])
    long = labelled.select("cluster_id", F.explode(pairs).alias("_p")).select("cluster_id", "_p.feature", "_p.v")
    return long.groupBy("cluster_id", "feature").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.avg("v").alias("mean"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )


def left_rate_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, res = _eval_fit(spark, data_dir)
    cents = F.create_map(*[e for c in res.clusters for e in (F.lit(c.cluster_id), F.lit(c.centroid[0]))])
    return (
        res.label(pts, ["x"])
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n_members"), F.count_if(F.col("left_flag") == 1).alias("n_left"))
        .select("cluster_id", cents[F.col("cluster_id")].alias("centroid"), "n_members", "n_left",
                (F.col("n_left") / F.col("n_members")).alias("left_rate"))
    )


def unit_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each unit's current records over the evaluation-score clusters."""
    pts, res = _eval_fit(spark, data_dir)
    counts = res.label(pts, ["x"]).groupBy("unit_id", "cluster_id").agg(F.count(F.lit(1)).alias("n_members"))
    units = read_table(spark, data_dir, "units").select(
        "unit_id", F.regexp_replace("unit_name", r"^\s+|\s+\z", "").alias("unit_name")
    )
    unit_total = F.sum("n_members").over(Window.partitionBy("unit_id"))
    return counts.join(units, "unit_id", "left").select(
        "unit_id", "unit_name", "cluster_id", "n_members", (F.col("n_members") / unit_total).alias("share")
    )


def unit_site_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each site's current records over the evaluation-score clusters; no known site is a group of its own."""
    pts, res = _eval_fit(spark, data_dir)
    counts = res.label(pts, ["x"]).groupBy("unit_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    sites = read_table(spark, data_dir, "units").select("unit_id", "site")
    mix = counts.join(sites, "unit_id", "left").groupBy("site", "cluster_id").agg(F.sum("n").alias("n_members"))
    return mix.withColumn("share", F.col("n_members") / F.sum("n_members").over(Window.partitionBy("site")))


def evaluation_band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How corrections move records between evaluation bands, from their first version to the current one."""
    _, res = _eval_fit(spark, data_dir)
    versions = R.read_records(spark, table_path(data_dir, "hr_records")).groupBy("record_id").agg(
        F.min(F.struct("version", "eval_score")).alias("first"), F.max(F.struct("version", "eval_score")).alias("last")
    )
    scored = lambda c: F.col(f"{c}.eval_score").isNotNull() & ~F.isnan(f"{c}.eval_score")
    moved = versions.where((F.col("first.version") < F.col("last.version")) & scored("first") & scored("last"))
    for end, name in (("first", "from_cluster_id"), ("last", "to_cluster_id")):
        moved = res.label(moved, [F.col(f"{end}.eval_score").cast("double")]).withColumnRenamed("cluster_id", name).drop("distance")
    moves = moved.groupBy("from_cluster_id", "to_cluster_id").agg(F.count(F.lit(1)).alias("n_records"))
    return moves.withColumn("share", F.col("n_records") / F.sum("n_records").over(Window.partitionBy("from_cluster_id")))


def unit_attrition_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in bands by the share of their current staff who left."""
    staff = current_records(spark, data_dir, ["unit_id", "left_flag"]).dropna(subset=["unit_id", "left_flag"])
    rates = staff.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_records"), (F.count_if(F.col("left_flag") == 1) / F.count(F.lit(1))).alias("left_rate")
    )
    bands = lloyd.fit_points(rates, ["left_rate"], DEFAULT_K, "one_column").label(rates, ["left_rate"])
    name = F.regexp_replace("unit_name", r"^\s+|\s+\z", "").alias("unit_name")
    units = read_table(spark, data_dir, "units").select("unit_id", name)
    return bands.join(units, "unit_id", "left").select("unit_id", "unit_name", "n_records", "left_rate", "cluster_id")


SEGMENT_FEATURES = [c for c in R.RECORD_FEATURES if c != "left_flag"]


def staff_segments_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Segments of current staff with every feature weighing the same, and the share of each who left.

    Features are divided by their standard deviation, so hours do not decide
    alone; one without spread is left out of distances.  Each record's segment
    is written to a table, from which the profiles are taken.
    """
    whole = F.lit(True)
    for c in SEGMENT_FEATURES:
        whole = whole & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    out = run_dir(spark, "staff_segments_job")
    staff = current_records(spark, data_dir, [*SEGMENT_FEATURES, "left_flag"]).where(whole)
    staff.select("record_id", "left_flag", *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES]).write.parquet(f"{out}/staff")
    staff = spark.read.parquet(f"{out}/staff")
    spread = staff.agg(*[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in SEGMENT_FEATURES]).first()
    scaled = [F.col(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0) for c in SEGMENT_FEATURES]
    path = out_path or f"{out}/segments"
    segments = lloyd.fit_points(staff, scaled, DEFAULT_K, "all_columns").label(staff, scaled)
    segments.drop("distance").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.array(*[F.avg(c) for c in SEGMENT_FEATURES]).alias("centroid"),
        F.avg(F.when(F.col("left_flag").isNotNull(), (F.col("left_flag") == 1).cast("int"))).alias("left_rate"),
    )


def silhouette_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the evaluation-score clustering of current records."""
    pts, res = _eval_fit(spark, data_dir)
    n, mean = mean_silhouette_1d(pts, "x", res)
    return spark.createDataFrame([(n, mean)], "n_points bigint, mean_silhouette double")


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elbow table: one fit per k = 1..8 over the same cached evaluation scores, all run together."""
    pts = R.eval_points(current_records(spark, data_dir, ["eval_score"]))
    table, n, _ = lloyd.prepare_points(pts, ["x"])
    try:
        seeds = lloyd.rank_seeds_many(table, 1, n, {k: (k, "one_column") for k in SWEEP_KS})
        fits = lloyd.iterate_many(table, 1, seeds)
        sse = lloyd.squared_error_many(table, 1, {k: [(c.cluster_id, c.centroid) for c in fits[k][0]] for k in fits})
    finally:
        table.unpersist()
    rows = [(k, len(fits[k][0]), sse[k], max(c.n_members for c in fits[k][0]) / n) for k in sorted(fits)]
    return spark.createDataFrame(rows, "k int, n_clusters int, inertia double, max_cluster_share double")


def _uniform(seed: int, cols: list[str]) -> F.Column:
    """A uniform number in (0, 1] from a hash of the point, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)) + 1) / float(1 << 53)


def plusplus_seeds(table: DataFrame, dims: int, k: int, seed: int) -> list[tuple[int, list[float]]]:
    """k-means++ starting centroids by D-squared sampling, one distributed pass per centroid.

    Each pass gives every point an exponential clock ``-ln(u) / (w * D^2)``;
    the point with the smallest clock is drawn with probability proportional
    to ``w * D^2``, and ``min_by`` finds it with a partial aggregate.
    """
    fcols = [f"f{i}" for i in range(dims)]
    chosen: list[tuple[int, list[float]]] = []
    for j in range(k):
        u = _uniform(seed + j, fcols)
        if chosen:
            d = nearest([F.col(c) for c in fcols], chosen)["d"]
            rate = F.col("w") * d * d
        else:
            rate = F.col("w").cast("double")
        clock = F.when(rate > 0, -F.log(u) / rate)
        row = table.where(clock.isNotNull()).agg(F.min_by(F.array(*fcols), clock).alias("p")).first()
        if row["p"] is None:
            break
        chosen.append((j, [float(v) for v in row["p"]]))
    return chosen


def kmeans_plusplus_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = PLUSPLUS_SEED) -> DataFrame:
    """Current records on their eight features, from k-means++ seeds instead of rank seeds."""
    pts = R.feature_points(current_records(spark, data_dir, R.RECORD_FEATURES))
    dims = len(R.RECORD_FEATURES)
    table, n, _ = lloyd.prepare_points(pts, [f"f{i}" for i in range(dims)])
    try:
        seeds = plusplus_seeds(table.frame, dims, k, seed)
        clusters, rounds, converged, _ = lloyd.iterate(table, dims, seeds)
        sse = lloyd.squared_error_many(table, dims, {0: [(c.cluster_id, c.centroid) for c in clusters]})[0]
    finally:
        table.unpersist()
    rows = [(c.cluster_id, c.centroid, c.n_members, rounds, converged, sse) for c in clusters]
    return spark.createDataFrame(
        rows, "cluster_id int, centroid array<double>, n_members bigint, rounds int, converged boolean, inertia double"
    )
