"""Shared helpers: tables written to the cluster's shared folder, and column binding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks and not the steps before.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` in buckets of ``key``, one for each shuffle partition, and read it back.

    Later joins and groupings by ``key`` then read the buckets where they are and
    shuffle only the other side, which spares large columns a shuffle each time.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    table = path.rpartition("/")[2].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.format("parquet").option("path", path).option("compression", "zstd")
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return spark.table(table)


def bound(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that later expressions read as plain values.

    Spark may copy a column's expression into every place that uses it; passing
    the values through a one-row generator makes it compute each of them once.
    """
    row = F.struct(*[c.alias(k) for k, c in cols.items()])
    return df.select("*", F.inline(F.array(row)))


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
