"""Typed review records with versions, and merges into a current table.

A record may have several versions; the current table holds, per
``record_id``, the row with the highest ``version``.  Rows with equal
``(record_id, version)`` are copies, so a merge is an idempotent,
order-independent reduction: newest version wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "record_id bigint, version int, unit_id bigint, self_score float, eval_score float, "
    "projects int, monthly_hours int, tenure_years int, incident int, left_flag int, "
    "promoted int, pay_band string, updated_at timestamp"
)
RECORD_COLUMNS = [c.strip().split(" ")[0] for c in RECORD_SCHEMA.split(",")]

# The eight numeric features of a record, in the order used for row clustering.
RECORD_FEATURES = [
    "self_score",
    "eval_score",
    "projects",
    "monthly_hours",
    "tenure_years",
    "incident",
    "left_flag",
    "promoted",
]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read record versions with a declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per record_id: all given columns of its highest version, unchanged.

    Callers that need only some columns select them first, so the scan and
    the shuffle carry nothing else.

    ``max`` over ``struct(version, ...)`` picks the newest version; it is
    combined map-side, so the shuffle carries at most one row per record and
    partition.  ``updated_at`` plays no part: late corrections are ordered by
    version.
    """
    rest = [c for c in records.columns if c not in ("record_id", "version")]
    return records.groupBy("record_id").agg(F.max(F.struct("version", *rest)).alias("_r")).select(
        "record_id", *[F.col(f"_r.{c}").alias(c) for c in ["version", *rest]]
    )


def merge_latest(target: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` versions into ``target``: a higher version replaces, others are kept."""
    incoming = incoming.select(*RECORD_COLUMNS)
    both = incoming if target is None else target.select(*RECORD_COLUMNS).unionByName(incoming)
    return latest_versions(both)


def eval_points(current: DataFrame) -> DataFrame:
    """Current records whose eval_score is neither null nor NaN, as ``x`` (the stored float)."""
    return current.where(F.col("eval_score").isNotNull() & ~F.isnan("eval_score")).withColumn(
        "x", F.col("eval_score").cast("double")
    )


def feature_points(current: DataFrame) -> DataFrame:
    """Current records with all eight features present and not NaN, as ``f0..f7`` doubles."""
    cond = F.lit(True)
    for c in RECORD_FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return current.where(cond).select(
        "*", *[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(RECORD_FEATURES)]
    )


# SQL statement (DuckDB dialect) of the current-records table.
LATEST_RECORDS_SQL = """
    SELECT record_id, version, unit_id, self_score, eval_score, projects, monthly_hours, tenure_years,
           incident, left_flag, promoted, pay_band, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version DESC) AS rn FROM hr_records)
    WHERE rn = 1
"""
