"""Monthly refits over all lines received so far, each starting from the month before.

Clusters so keep their identity while the data grows.  The clusters of every
month are stored in a small file as soon as they are fitted; another run with
the same state folder goes on after the last stored month.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.operators import lloyd
from rankmeans.plans.common import DEFAULT_K, NINE, run_dir, table_path
from rankmeans.plans.group_jobs import utc_month
from rankmeans.plans.staff_history import month_number
from rankmeans.session import list_names, new_work_dir, read_small_text, write_small_text
from rankmeans.sources import lines as L

REFIT_SCHEMA = "month date, cluster_id int, centroid array<double>, n_members bigint"


def points_by_month(lines: DataFrame) -> DataFrame:
    """Different points with their number and the months ``since`` to ``until`` (exclusive, or null) in which they count.

    A line that is sent again with another value counts with the old one up to
    the month before it arrives.
    """
    lines = lines.where(F.col("arrived_at").isNotNull()).withColumn("since", month_number(utc_month("arrived_at")))
    by_line = Window.partitionBy("batch_id", "line_no").orderBy("since")
    latest = lines.groupBy("batch_id", "line_no", "since").agg(F.max(F.struct("arrived_at", "value")).alias("latest"))
    spans = latest.select("since", F.col("latest.value").alias("value"), F.lead("since").over(by_line).alias("until"))
    return L.row_points(spans).groupBy("since", "until", *NINE).agg(F.count(F.lit(1)).alias("n"))


def _date(month: int) -> datetime.date:
    return datetime.date(month // 12, month % 12 + 1, 1)


def refit_growing_lines(spark: SparkSession, lines: DataFrame, state_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Clusters of every month; only months without a file in ``state_dir`` are fitted."""
    stored = {int(n[6:12]): json.loads(read_small_text(spark, f"{state_dir}/{n}")) for n in list_names(spark, state_dir) if n.startswith("month-")}
    arrivals = {r[0] for r in lines.select(month_number(utc_month("arrived_at"))).distinct().collect()} - {None}
    months = range(min(arrivals), max(arrivals) + 1) if arrivals else range(0)
    if set(months) - stored.keys():
        path = new_work_dir(spark, "points-by-month")
        points_by_month(lines).write.parquet(path)
        points = spark.read.parquet(path)
    clusters: list[list] = []
    for month in months:
        if month in stored:
            clusters = stored[month]
            continue
        if month in arrivals:
            known = points.where((F.col("since") <= month) & (F.col("until").isNull() | (F.col("until") > month)))
            start = [(cid, centroid) for cid, centroid, _ in clusters] or None
            if start or (known.agg(F.sum("n")).first()[0] or 0) >= k:
                fit = lloyd.fit_points(known, NINE, k, "all_columns", "n", init=start)
                clusters = [[c.cluster_id, c.centroid, c.n_members] for c in fit.clusters]
        write_small_text(spark, f"{state_dir}/month-{month:06d}.json", json.dumps(clusters))
        stored[month] = clusters
    return spark.createDataFrame([(_date(m), *c) for m in months for c in stored[m]], REFIT_SCHEMA)


def refit_growing_lines_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Refit whole review lines each month over all that had arrived by its end."""
    lines = L.read_lines(spark, table_path(data_dir, "hr_lines"))
    return refit_growing_lines(spark, lines, state_dir or f"{run_dir(spark, 'refit_growing_lines')}/months")
