"""Uploaded review lines: reading, de-duplication, splitting and validation.

Lines arrive as rows ``(batch_id, line_no, unit_id, value, arrived_at)``; the
same batch position may be delivered more than once.  Every function here is a
lazy DataFrame transformation, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.functions import parsing as P

LINE_SCHEMA = "batch_id bigint, line_no bigint, unit_id bigint, value string, arrived_at timestamp"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded lines with a declared schema (no inference, no header logic)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): the latest delivery wins.

    Among copies with the same latest ``arrived_at`` the greatest ``value``
    (binary order) wins.  ``max`` over a struct is an ordinary aggregate, so
    Spark combines copies map-side before the shuffle on the line key.
    """
    return (
        lines.groupBy("batch_id", "line_no")
        .agg(
            F.max(F.struct("arrived_at", "value", "unit_id")).alias("_latest"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            "batch_id",
            "line_no",
            F.col("_latest.unit_id").alias("unit_id"),
            F.col("_latest.value").alias("value"),
            F.col("_latest.arrived_at").alias("arrived_at"),
            "first_arrived_at",
            "last_arrived_at",
            "copies",
        )
    )


def bind_once(df: DataFrame, expr, name: str) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    A plain projection would be inlined by the optimizer into every later
    filter that uses it (here: one split and ten regular expressions per
    line); a one-element generator keeps it a single evaluated column.
    Every input row yields exactly one output row; an existing column of
    that name is replaced.
    """
    return df.drop(name).select("*", F.explode(F.array(expr)).alias(name))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the value split at commas, trailing empty fields dropped."""
    return bind_once(lines, P.split_fields(F.col("value")), "fields")


def project_column(lines: DataFrame, index: int) -> DataFrame:
    """Add ``x``: field ``index`` as a 32-bit float, null when absent or not a number."""
    return with_fields(lines).withColumn("x", P.to_float(P.field_at(F.col("fields"), index)))


def project_vectors(lines: DataFrame) -> DataFrame:
    """Add ``width`` and ``features`` (all fields as doubles, null unless all are numbers)."""
    df = with_fields(lines)
    return df.withColumn("width", F.size("fields")).withColumn("features", P.vector_of(F.col("fields")))


def judge_lines(lines: DataFrame, width: int = P.REVIEW_WIDTH) -> DataFrame:
    """Add ``fields`` and ``reason`` (null for a row of ``width`` numbers)."""
    df = with_fields(lines)
    return df.withColumn("reason", P.line_reason(F.col("value"), F.col("fields"), width))


def with_numbers(lines: DataFrame) -> DataFrame:
    """Add ``numbers``: every field as a double, null where it is not a number."""
    return bind_once(lines, P.line_numbers(F.col("value")), "numbers")


def row_points(lines: DataFrame, width: int = P.REVIEW_WIDTH) -> DataFrame:
    """Lines of exactly ``width`` numbers, with the fields as columns ``f0..``; ``numbers`` are used if they are there."""
    numbered = lines if "numbers" in lines.columns else with_numbers(lines)
    keep = [c for c in lines.columns if c not in ("value", "fields", "reason", "numbers")]
    return numbered.where(is_row(width)).select(*keep, *[F.get("numbers", i).alias(f"f{i}") for i in range(width)])


def is_row(width: int = P.REVIEW_WIDTH) -> Column:
    """Whether ``numbers`` are ``width`` numbers that 32-bit floats can hold."""
    fit = [P.fits_float(F.get("numbers", i)) for i in range(width)]
    return F.coalesce(reduce(and_, fit, F.size("numbers") == width), F.lit(False))


def column_points(lines: DataFrame, index: int) -> DataFrame:
    """Lines whose field ``index`` is a number, with it as ``x`` (float widened to double)."""
    keep = [c for c in lines.columns if c != "value"]
    # Past the last field this gives an empty text, which is not a number either.
    field = bind_once(lines, F.split_part("value", F.lit(","), F.lit(index + 1)), "_field")
    parsed = bind_once(field.select(*keep, "_field"), P.to_float(F.col("_field")), "_x")
    return parsed.where(F.col("_x").isNotNull()).select(*keep, F.col("_x").cast("double").alias("x"))


def column_rejects(lines: DataFrame, index: int) -> DataFrame:
    """Lines not usable for field ``index``, with one reason each."""
    df = with_fields(lines)
    return (
        df.withColumn("reason", P.column_reason(F.col("value"), F.col("fields"), index))
        .where(F.col("reason").isNotNull())
        .select("batch_id", "line_no", "value", "reason")
    )


def quarantine(lines: DataFrame, width: int = P.REVIEW_WIDTH) -> DataFrame:
    """Lines that are not rows of ``width`` numbers, with the first reason that applies."""
    return (
        judge_lines(lines, width)
        .where(F.col("reason").isNotNull())
        .select("batch_id", "line_no", "value", "reason")
    )


def typed_records(lines: DataFrame) -> DataFrame:
    """Valid review lines as typed rows of the nine review fields (all doubles)."""
    pts = row_points(lines, P.REVIEW_WIDTH)
    return pts.select(
        "batch_id",
        "line_no",
        "unit_id",
        *[F.col(f"f{i}").alias(name) for i, name in enumerate(P.REVIEW_FIELDS)],
        "arrived_at",
    )
