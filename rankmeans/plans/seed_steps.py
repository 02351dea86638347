"""The steps of a fit, one by one: sections, ranks, seeds, one assignment, one update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.functions.nearest import distance
from rankmeans.operators import compare, lloyd, seeding
from rankmeans.operators.selection import values_at_ranks
from rankmeans.plans.common import DEFAULT_K, NINE, field_points, nine_field_points, stored_rows
from rankmeans.plans.line_reports import JUDGED_LINES_SQL
from rankmeans.session import keep


def _count(df: DataFrame) -> int:
    return int(df.count())


def section_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point count of the one-column job and, for k = 1..10, section size and seed counts."""
    n = _count(field_points(spark, data_dir))
    ks = spark.range(1, 11).select(F.col("id").cast("int").alias("k"))
    nn = F.lit(n).cast("long")
    s = F.floor(nn / F.col("k"))
    return ks.select(
        "k",
        nn.alias("n"),
        s.cast("long").alias("s"),
        F.ceil(nn / s).cast("long").alias("scalar_seeds"),
        F.when(F.col("k") == 1, F.lit(1)).otherwise(F.floor((nn - 1) / s)).cast("long").alias("vector_seeds"),
    )


def order_statistics(spark: SparkSession, data_dir: str, deciles: int = 10) -> DataFrame:
    """Exact values at ranks ``floor(j * n / 10)`` of every field, each sorted on its own."""
    points = keep(nine_field_points(spark, data_dir).select(*NINE))
    try:
        n = _count(points)
        ranks = [(j * n) // deciles for j in range(deciles)] if n else []
        values = values_at_ranks(points, NINE, ranks)
    finally:
        points.unpersist()
    rows = [(d, j, r, v) for d, of_dim in enumerate(values) for j, (r, v) in enumerate(zip(ranks, of_dim, strict=True))]
    return spark.createDataFrame(rows, "dim int, j int, rank bigint, value double")


def _seeds(points: DataFrame, cols: list[str], k: int, rule: str) -> list[tuple[int, int, list[float]]]:
    """Number, rank and coordinates of every seed, each column sorted on its own; ``points`` are read several times."""
    ranks = seeding.seed_ranks(_count(points), k, rule)
    return [(j, r, list(c)) for j, (r, *c) in enumerate(zip(ranks, *values_at_ranks(points, cols, ranks), strict=True))]


def _kept_seeds(points: DataFrame, cols: list[str], k: int, rule: str) -> list[tuple[int, int, list[float]]]:
    """The same for points that are not stored yet."""
    points = keep(points.select(*cols))
    try:
        return _seeds(points, cols, k, rule)
    finally:
        points.unpersist()


def scalar_seed_table(spark: SparkSession, points: DataFrame, k: int = DEFAULT_K, rule: str = "one_column") -> DataFrame:
    """``seed_no, rank, value`` of the one-column seeds of ``points.x``."""
    return spark.createDataFrame([(j, r, c[0]) for j, r, c in _kept_seeds(points, ["x"], k, rule)], "seed_no int, rank bigint, value double")


def vector_seed_table(spark: SparkSession, points: DataFrame, cols: list[str], k: int = DEFAULT_K, rule: str = "all_columns") -> DataFrame:
    """``seed_no, rank, centroid`` of the all-columns seeds, each column sorted on its own."""
    return spark.createDataFrame(_kept_seeds(points, cols, k, rule), "seed_no int, rank bigint, centroid array<double>")


def seed_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    return scalar_seed_table(spark, field_points(spark, data_dir))


def seed_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_seed_table(spark, nine_field_points(spark, data_dir), NINE)


def approx_seed_scalar(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, accuracy: int = 10_000) -> DataFrame:
    """Starting centroids from one sketch pass instead of exact ranks.

    ``percentile_approx`` merges per-partition sketches, so no point is
    shuffled; with ``accuracy = 10000`` the rank error is at most ``n / 10000``.
    """
    pts = field_points(spark, data_dir)
    n = _count(pts)
    ranks = seeding.seed_ranks(n, k, "one_column")
    probs = [min(1.0, (r + 0.5) / n) for r in ranks]
    row = pts.agg(F.percentile_approx("x", probs, accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("seed_no", "value")).select(
        F.col("seed_no").cast("int"), F.col("value").cast("double")
    )


def _scalar_seeds(spark: SparkSession, data_dir: str) -> list[tuple[int, list[float]]]:
    return [(r["seed_no"], [r["value"]]) for r in seed_scalar(spark, data_dir).collect()]


def _stored_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[int, list[float]]]]:
    """Nine-number lines and their seeds."""
    points = stored_rows(spark, data_dir)
    return points, [(j, c) for j, _, c in _seeds(points, NINE, DEFAULT_K, "all_columns")]


def assign_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = _scalar_seeds(spark, data_dir)
    return lloyd.label(field_points(spark, data_dir), ["x"], seeds).select("batch_id", "line_no", "x", "cluster_id", "distance")


def assign_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    points, seeds = _stored_rows(spark, data_dir)
    return lloyd.label(points, NINE, seeds).select("batch_id", "line_no", "cluster_id", "distance")


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every nine-number line to every seed: a narrow explode, no join."""
    pts, seeds = _stored_rows(spark, data_dir)
    cols = [F.col(c) for c in NINE]
    cands = F.array(*[F.struct(F.lit(cid).alias("cluster_id"), distance(cols, c).alias("distance")) for cid, c in seeds])
    return pts.select("batch_id", "line_no", F.explode(cands).alias("_c")).select(
        "batch_id", "line_no", F.col("_c.cluster_id").cast("int").alias("cluster_id"), "_c.distance"
    )


def _one_round(points: DataFrame, cols: list[str], seeds) -> list[lloyd.Cluster]:
    table, _, _ = lloyd.prepare_points(points, cols, collapse=len(cols) == 1, sort=False)
    try:
        return lloyd.lloyd_round(table, len(cols), seeds)
    finally:
        table.unpersist()


def update_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    got = _one_round(field_points(spark, data_dir), ["x"], _scalar_seeds(spark, data_dir))
    return spark.createDataFrame(
        [(c.cluster_id, c.centroid[0], c.n_members) for c in got], "cluster_id int, centroid double, n_members bigint"
    )


def update_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    points, seeds = _stored_rows(spark, data_dir)
    got = _one_round(points, NINE, seeds)
    return spark.createDataFrame(
        [(c.cluster_id, c.centroid, c.n_members) for c in got], "cluster_id int, centroid array<double>, n_members bigint"
    )


def reassign_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the round-one clusters relabelled against those clusters' own centroids."""
    pts = field_points(spark, data_dir)
    seeds = _scalar_seeds(spark, data_dir)
    first = _one_round(pts, ["x"], seeds)
    members = lloyd.label(pts, ["x"], seeds).select("x", F.col("cluster_id").alias("old_cluster_id"))
    out = compare.reassign_members(members, ["x"], [(c.cluster_id, c.centroid) for c in first])
    return out.select("x", "old_cluster_id", "new_cluster_id")


def _relabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, seeds = _stored_rows(spark, data_dir)
    first = _one_round(pts, NINE, seeds)
    members = lloyd.label(pts, NINE, seeds).select("batch_id", "line_no", *NINE, F.col("cluster_id").alias("old_cluster_id"))
    return compare.reassign_members(members, NINE, [(c.cluster_id, c.centroid) for c in first])


def reassign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-number lines of the round-one clusters relabelled against those clusters' own centroids."""
    return _relabelled_rows(spark, data_dir).select("batch_id", "line_no", "old_cluster_id", "new_cluster_id")


def reassign_members_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same relabelling with each member's nine numbers instead of its place in the uploads."""
    return _relabelled_rows(spark, data_dir).select(F.array(*NINE).alias("features"), "old_cluster_id", "new_cluster_id")


def _two_rounds(points: DataFrame, cols: list[str], seeds):
    table, _, _ = lloyd.prepare_points(points, cols, collapse=len(cols) == 1, sort=False)
    try:
        first = lloyd.lloyd_round(table, len(cols), seeds)
        second = lloyd.lloyd_round(table, len(cols), [(c.cluster_id, c.centroid) for c in first])
    finally:
        table.unpersist()
    return first, second


def _centroid_frame(spark: SparkSession, clusters, scalar: bool) -> DataFrame:
    if scalar:
        return spark.createDataFrame([(c.cluster_id, c.centroid[0]) for c in clusters], "cluster_id int, centroid double")
    return spark.createDataFrame([(c.cluster_id, c.centroid) for c in clusters], "cluster_id int, centroid array<double>")


def match_centroids_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    first, second = _two_rounds(field_points(spark, data_dir), ["x"], _scalar_seeds(spark, data_dir))
    return compare.match_centroids_scalar(_centroid_frame(spark, second, True), _centroid_frame(spark, first, True))


def match_centroids_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    points, seeds = _stored_rows(spark, data_dir)
    first, second = _two_rounds(points, NINE, seeds)
    return compare.match_centroids_vector(_centroid_frame(spark, second, False), _centroid_frame(spark, first, False))


# SQL statements (DuckDB dialect) of the exact rank queries; the tests compare with them.

FIELD_ONE_POINTS_SQL = """
    SELECT trim(string_split(regexp_replace(value, ',+$', ''), ',')[2], ' \t\r')::FLOAT::DOUBLE AS x
    FROM (
        SELECT value, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY arrived_at DESC, value DESC) AS rn
        FROM hr_lines)
    WHERE rn = 1
      AND len(string_split(regexp_replace(value, ',+$', ''), ',')) > 1
      AND regexp_matches(string_split(regexp_replace(value, ',+$', ''), ',')[2],
                         '^[ \t\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*\\z')
"""

SECTION_SIZE_SQL = f"""
    WITH n AS (SELECT count(*) AS n FROM ({FIELD_ONE_POINTS_SQL})),
    k AS (SELECT unnest(range(1, 11)) AS k)
    SELECT k::INT AS k, n, n // k AS s, ((n + n // k - 1) // (n // k))::BIGINT AS scalar_seeds,
           (CASE WHEN k = 1 THEN 1 ELSE (n - 1) // (n // k) END)::BIGINT AS vector_seeds
    FROM n, k
"""

SEED_SCALAR_SQL = f"""
    WITH p AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS r FROM ({FIELD_ONE_POINTS_SQL})),
    n AS (SELECT count(*) AS n, count(*) // 3 AS s FROM p),
    m AS (SELECT n, s, (n + s - 1) // s AS m FROM n),
    j AS (SELECT unnest(range(m)) AS j, n, s, m FROM m),
    ranks AS (SELECT j, CASE WHEN j = 0 THEN s // 2 ELSE n - (m - j) * s + s // 2 END AS r FROM j)
    SELECT j::INT AS seed_no, ranks.r::BIGINT AS rank, x AS value FROM ranks JOIN p USING (r)
"""

NINE_FIELD_VALUES_SQL = f"""
    WITH p AS (
        SELECT list_transform(fields, lambda x: trim(x, ' \t\r')::DOUBLE) AS v
        FROM ({JUDGED_LINES_SQL}) WHERE reason IS NULL)
    SELECT unnest(range(9)) AS dim, unnest(v) AS value, count(*) OVER () AS n FROM p
"""

ORDER_STATISTICS_SQL = f"""
    WITH r AS (
        SELECT dim, value, n, row_number() OVER (PARTITION BY dim ORDER BY value) - 1 AS rk
        FROM ({NINE_FIELD_VALUES_SQL})),
    j AS (SELECT unnest(range(10)) AS j)
    SELECT r.dim::INT AS dim, j.j::INT AS j, r.rk::BIGINT AS rank, r.value
    FROM r JOIN j ON r.rk = (j.j * r.n) // 10
"""

SEED_VECTOR_SQL = f"""
    WITH r AS (
        SELECT dim, value, n, n // 3 AS s, row_number() OVER (PARTITION BY dim ORDER BY value) - 1 AS rk
        FROM ({NINE_FIELD_VALUES_SQL})),
    j AS (SELECT DISTINCT unnest(range((n - 1) // s)) AS seed_no, s FROM r)
    SELECT j.seed_no::INT AS seed_no, (j.seed_no * j.s + j.s // 2)::BIGINT AS rank,
           list(r.value ORDER BY r.dim) AS centroid
    FROM j JOIN r ON r.rk = j.seed_no * j.s + j.s // 2
    GROUP BY j.seed_no, j.s
"""
