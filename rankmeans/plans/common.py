"""Loading helpers shared by the jobs: table paths, de-duplicated lines, points."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rankmeans.sources import lines as L
from rankmeans.sources import records as R
from rankmeans.session import checkpoint_root, new_work_dir

# The one-column job clusters this 0-based field of each line.
DEFAULT_COLUMN = 1
DEFAULT_K = 3


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dedupe_lines(L.read_lines(spark, table_path(data_dir, "hr_lines")))


def field_points(spark: SparkSession, data_dir: str, index: int = DEFAULT_COLUMN) -> DataFrame:
    """Points of the one-column job: field ``index`` of every usable de-duplicated line."""
    return L.column_points(deduped_lines(spark, data_dir), index)


def nine_field_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the all-columns job: de-duplicated lines of exactly nine numbers, as ``f0..f8``."""
    return L.row_points(deduped_lines(spark, data_dir))


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_id, line_no, f0..f8`` of all nine-number lines, parsed once and stored for steps that read them several times."""
    path = f"{run_dir(spark, 'nine_field_points')}/points"
    nine_field_points(spark, data_dir).select("batch_id", "line_no", *NINE).write.parquet(path)
    return spark.read.parquet(path)


def current_records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Newest version of every record; with ``columns``, only those (plus the key and version)."""
    rows = R.read_records(spark, table_path(data_dir, "hr_records"))
    if columns is not None:
        rows = rows.select("record_id", "version", *[c for c in columns if c not in ("record_id", "version")])
    return R.latest_versions(rows)


def run_dir(spark: SparkSession, job: str) -> str:
    """Fresh output folder for one run of ``job`` below the shared checkpoint folder."""
    return new_work_dir(spark, job)


def stable_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder that a rerun of ``job`` over the same input reuses (and replaces)."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/rankmeans/{job}-{tag}"


NINE = [f"f{i}" for i in range(9)]
