"""Many fits at once: per batch, per month, per unit, per stored seed set, per fit request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.functions import parsing as P
from rankmeans.operators import lloyd
from rankmeans.operators.grouped import group_sizes, grouped_fit, grouped_points, grouped_rank_seeds
from rankmeans.plans.common import DEFAULT_COLUMN, DEFAULT_K, NINE, current_records, deduped_lines, read_table
from rankmeans.session import keep
from rankmeans.sources import lines as L
from rankmeans.sources import records as R

MODES = ("one_column", "all_columns")


def fit_groups(points: DataFrame, keys: list[str], cols: list[str], k: int | None, rule: str, min_points: int) -> DataFrame:
    """Fit every group of ``points`` with at least ``min_points`` points on its own."""
    gp = keep(grouped_points(points, keys, cols))
    try:
        sizes = group_sizes(gp, keys).where(F.col("n") >= min_points).withColumn("k", F.lit(k))
        seeds = grouped_rank_seeds(gp, keys, len(cols), sizes, rule)
        out = grouped_fit(gp, keys, len(cols), seeds)
    finally:
        gp.unpersist()
    return out


def cluster_per_batch_one_column(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    pts = L.column_points(deduped_lines(spark, data_dir), DEFAULT_COLUMN)
    fit = fit_groups(pts, ["batch_id"], ["x"], k, "one_column", k)
    return fit.select("batch_id", "cluster_id", F.col("centroid")[0].alias("centroid"), "n_members")


def utc_month(ts: str) -> F.Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
    return F.trunc(day, "month")


def cluster_per_month_one_column(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    pts = L.column_points(deduped_lines(spark, data_dir), DEFAULT_COLUMN).withColumn("month", utc_month("first_arrived_at"))
    fit = fit_groups(pts, ["month"], ["x"], k, "one_column", k)
    return fit.select("month", "cluster_id", F.col("centroid")[0].alias("centroid"), "n_members")


def cluster_drift_by_month(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """How far each monthly band moved: distance from each month's centroid to the nearest
    centroid of the previous fitted month (null for the first month)."""
    fits = cluster_per_month_one_column(spark, data_dir, k)
    months = fits.select("month").distinct().withColumn("_i", F.dense_rank().over(Window.orderBy("month")))
    cur = fits.join(months, "month")
    prev = cur.select(F.col("_i").alias("_p"), F.col("centroid").alias("_pc"))
    paired = cur.join(prev, F.col("_p") == F.col("_i") - 1, "left")
    return paired.groupBy("month", "cluster_id", "centroid", "n_members").agg(
        F.min(F.abs(F.col("centroid") - F.col("_pc"))).alias("drift")
    )


def cluster_per_unit_all_columns(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    pts = L.row_points(deduped_lines(spark, data_dir)).where(F.col("unit_id").isNotNull())
    fit = fit_groups(pts, ["unit_id"], NINE, k, "all_columns", k)
    return fit.select("unit_id", "cluster_id", "centroid", "n_members")


def seed_set_status(seed_sets: DataFrame) -> DataFrame:
    """Per seed set: its width (1 or 9 when usable) or null when mixed, another width or not finite."""
    finite = F.forall("coords", lambda v: ~F.isnan(v) & (F.abs(v) != float("inf")) & v.isNotNull())
    per = seed_sets.groupBy("seed_set_id").agg(
        F.min(F.size("coords")).alias("lo"), F.max(F.size("coords")).alias("hi"), F.bool_and(finite).alias("finite")
    )
    usable = (F.col("lo") == F.col("hi")) & F.col("lo").isin(1, 9) & F.col("finite")
    return per.select("seed_set_id", F.when(usable, F.col("lo")).alias("width"))


def _stored_starts(seed_sets: DataFrame, ids: list[int]) -> dict[int, list[tuple[int, list[float]]]]:
    rows = seed_sets.where(F.col("seed_set_id").isin(ids)).select("seed_set_id", "seed_no", "coords")
    out: dict[int, list[tuple[int, list[float]]]] = {}
    for r in rows.collect():
        out.setdefault(int(r["seed_set_id"]), []).append((int(r["seed_no"]), list(r["coords"])))
    return {k: sorted(v) for k, v in out.items()}


def _fit_many(points: DataFrame, cols: list[str], starts: dict[int, list]) -> dict[int, tuple]:
    if not starts:
        return {}
    table, _, _ = lloyd.prepare_points(points, cols)
    try:
        return lloyd.iterate_many(table, len(cols), starts)
    finally:
        table.unpersist()


def kmeans_from_seed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fit per stored seed set: one-wide sets on evaluation scores, nine-wide on review lines."""
    sets = read_table(spark, data_dir, "seed_sets")
    status = {r["seed_set_id"]: r["width"] for r in seed_set_status(sets).collect()}
    starts = _stored_starts(sets, [s for s, w in status.items() if w is not None])
    one = _fit_many(R.eval_points(current_records(spark, data_dir, ["eval_score"])), ["x"], {s: v for s, v in starts.items() if status[s] == 1})
    nine = _fit_many(L.row_points(deduped_lines(spark, data_dir)), NINE, {s: v for s, v in starts.items() if status[s] == 9})
    rows = []
    for sid, width in sorted(status.items()):
        if width is None:
            rows.append((sid, "rejected", None, None, None))
            continue
        for c in (one if width == 1 else nine)[sid][0]:
            rows.append((sid, "ok", c.cluster_id, c.centroid, c.n_members))
    return spark.createDataFrame(
        rows, "seed_set_id bigint, status string, cluster_id int, centroid array<double>, n_members bigint"
    )


def batch_point_counts(lines: DataFrame) -> DataFrame:
    """Per batch: points available for each field index 0-8 and nine-number lines."""
    numbered = lines if "numbers" in lines.columns else L.with_numbers(lines)
    return numbered.groupBy("batch_id").agg(
        F.array(*[F.count_if(P.fits_float(F.get("numbers", i))) for i in range(9)]).alias("n_field"),
        F.count_if(L.is_row()).alias("n_rows"),
    )


def _validate(requests: DataFrame, counts: DataFrame, seed_sets: DataFrame) -> DataFrame:
    mode = F.lower(F.trim("mode"))
    sets = seed_set_status_any(seed_sets)
    req = requests.withColumn("mode_norm", mode).join(counts, "batch_id", "left").join(sets, "seed_set_id", "left")
    col_ok = F.col("column_index").isNotNull() & F.col("column_index").between(0, 8)
    one = F.col("mode_norm") == "one_column"
    every = F.col("mode_norm") == "all_columns"
    has_batch = F.col("batch_id").isNotNull() & F.col("n_rows").isNotNull()
    n_points = (
        F.when(~has_batch, F.lit(None))
        .when(one & col_ok, F.get("n_field", F.col("column_index")))
        .when(every, F.col("n_rows"))
        .cast("long")
    )
    want = F.when(one, F.lit(1)).otherwise(F.lit(9))
    bad_set = F.col("seed_set_id").isNotNull() & (
        F.col("set_lo").isNull() | (F.col("set_lo") != want) | (F.col("set_hi") != want) | ~F.col("set_finite")
    )
    reason = (
        F.when(~has_batch, "no_batch")
        .when(~F.col("mode_norm").isin(*MODES), "bad_mode")
        .when(one & ~col_ok, "bad_column")
        .when((F.col("k") < 1) | (F.col("k") > n_points), "bad_k")
        .when(bad_set, "bad_seed_set")
    )
    return req.select("*", n_points.alias("n_points"), reason.alias("reason"))


def seed_set_status_any(seed_sets: DataFrame) -> DataFrame:
    finite = F.forall("coords", lambda v: ~F.isnan(v) & (F.abs(v) != float("inf")) & v.isNotNull())
    return seed_sets.groupBy("seed_set_id").agg(
        F.min(F.size("coords")).alias("set_lo"), F.max(F.size("coords")).alias("set_hi"), F.bool_and(finite).alias("set_finite")
    )


def validate_fit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reason each requested fit cannot run, or null when it can."""
    v = _validate(read_table(spark, data_dir, "fit_requests"), batch_point_counts(deduped_lines(spark, data_dir)), read_table(spark, data_dir, "seed_sets"))
    return v.select("request_id", "mode_norm", "n_points", "reason")


def cluster_fit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid request as its own fit, all requests of one kind together."""
    lines = keep(L.with_numbers(deduped_lines(spark, data_dir).select("batch_id", "value")))
    seed_sets = read_table(spark, data_dir, "seed_sets")
    try:
        v = keep(_validate(read_table(spark, data_dir, "fit_requests"), batch_point_counts(lines), seed_sets))
        ok = v.where(F.col("reason").isNull())
        one_req = ok.where(F.col("mode_norm") == "one_column").select("request_id", "batch_id", "column_index", "k", "seed_set_id")
        all_req = ok.where(F.col("mode_norm") == "all_columns").select("request_id", "batch_id", "k", "seed_set_id")
        scalar = lines.join(one_req, "batch_id").select(
            "request_id", P.to_float(F.split_part("value", F.lit(","), F.col("column_index") + 1)).cast("double").alias("x")
        ).where(F.col("x").isNotNull())
        rows = L.row_points(lines).join(all_req, "batch_id").select("request_id", *NINE)
        parts = [
            _fit_requests(scalar, ["x"], one_req, seed_sets, "one_column"),
            _fit_requests(rows, NINE, all_req, seed_sets, "all_columns"),
        ]
        fitted = parts[0].unionByName(parts[1]).select(
            "request_id", F.lit("ok").alias("status"), "cluster_id", "centroid", "n_members"
        )
        rejected = v.where(F.col("reason").isNotNull()).select(
            "request_id", F.lit("rejected").alias("status"), F.lit(None).cast("int").alias("cluster_id"),
            F.lit(None).cast("array<double>").alias("centroid"), F.lit(None).cast("long").alias("n_members"),
        )
        out = fitted.unionByName(rejected).checkpoint(eager=True)
        v.unpersist()
    finally:
        lines.unpersist()
    return out


def _fit_requests(points: DataFrame, cols: list[str], requests: DataFrame, seed_sets: DataFrame, rule: str) -> DataFrame:
    keys = ["request_id"]
    gp = keep(grouped_points(points, keys, cols))
    try:
        sizes = group_sizes(gp, keys).join(requests.where(F.col("seed_set_id").isNull()).select("request_id", "k"), keys)
        ranked = grouped_rank_seeds(gp, keys, len(cols), sizes, rule).select("request_id", "cluster_id", "c")
        given = requests.where(F.col("seed_set_id").isNotNull()).select("request_id", "seed_set_id").join(seed_sets, "seed_set_id").select(
            "request_id", F.col("seed_no").alias("cluster_id"), F.col("coords").alias("c")
        )
        fit = grouped_fit(gp, keys, len(cols), ranked.unionByName(given))
    finally:
        gp.unpersist()
    return fit
