"""How staff leave: per unit at every month's end, and per evaluation band by tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.operators import lloyd
from rankmeans.plans.common import DEFAULT_K, current_records, table_path
from rankmeans.plans.group_jobs import utc_month
from rankmeans.sources import records as R


def month_number(date) -> F.Column:
    return F.year(date) * 12 + F.month(date) - 1


def attrition_history(records: DataFrame) -> DataFrame:
    """Each unit's attrition as it was known at every month's end.

    A record only counts where its state changes: it leaves its old unit's
    totals and enters those of the new one.  Running sums of these changes give
    each month, so no record is repeated for months in which nothing happened.
    """
    dated = records.where(F.col("updated_at").isNotNull())
    dated = dated.select("record_id", month_number(utc_month("updated_at")).alias("m"), F.struct("version", "unit_id", "left_flag").alias("state"))
    last_month = dated.agg(F.max("m")).first()[0]
    by_record = Window.partitionBy("record_id").orderBy("m")
    known = dated.groupBy("record_id", "m").agg(F.max("state").alias("state")).withColumn("state", F.max("state").over(by_record))
    known = known.withColumn("before", F.lag("state").over(by_record))

    def part(state: str, sign: int, new) -> F.Column:
        flag = F.col(f"{state}.left_flag")
        return F.struct(
            F.col(f"{state}.unit_id").alias("unit_id"), F.lit(sign).alias("n"), F.when(flag == 1, sign).otherwise(0).alias("left"),
            F.when(flag.isNotNull(), sign).otherwise(0).alias("told"), new.cast("int").alias("new_left"),
        )

    left_now = F.coalesce(F.col("state.left_flag") == 1, F.lit(False))
    new_left = left_now & ~F.coalesce(F.col("before.left_flag") == 1, F.lit(False))
    changes = F.when(F.col("before").isNull(), F.array(part("state", 1, new_left))).otherwise(
        F.array(part("state", 1, new_left), part("before", -1, F.lit(0)))
    )
    moves = known.select("m", F.inline(changes)).groupBy("unit_id", "m").agg(*[F.sum(c).alias(c) for c in ("n", "left", "told", "new_left")])
    by_unit = Window.partitionBy("unit_id").orderBy("m")
    totals = moves.select(
        "unit_id", "m", "new_left", *[F.sum(c).over(by_unit).alias(c) for c in ("n", "left", "told")],
        F.coalesce(F.lead("m").over(by_unit) - 1, F.lit(last_month)).alias("until"),
    )
    months = totals.where("n > 0").select("*", F.explode(F.sequence("m", "until")).alias("at"))
    return months.select(
        F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        "unit_id",
        F.col("n").alias("n_records"),
        F.col("left").alias("n_left"),
        F.when(F.col("at") == F.col("m"), F.col("new_left")).otherwise(0).alias("n_new_left"),
        F.when(F.col("told") > 0, F.col("left") / F.col("told")).alias("left_rate"),
    )


def attrition_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attrition of every unit, from all versions of the review records."""
    return attrition_history(R.read_records(spark, table_path(data_dir, "hr_records")))


def retention_curves(members: DataFrame) -> DataFrame:
    """Product-limit estimate of the share still employed after each year of tenure.

    Takes ``cluster_id, tenure_years, left_flag``.  Members who have not left are
    known to have stayed for at least their tenure; those without a tenure or a
    flag are set aside.
    """
    members = members.where(F.col("tenure_years").isNotNull() & F.col("left_flag").isNotNull())
    years = members.groupBy("cluster_id", "tenure_years").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("left_flag") == 1).alias("n_left")
    )
    by_cluster = Window.partitionBy("cluster_id")
    at_risk = years.withColumn("n_at_risk", F.sum("n").over(by_cluster.orderBy(F.desc("tenure_years"))))
    stayed = F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(by_cluster.orderBy("tenure_years"))
    return at_risk.select("cluster_id", "tenure_years", "n_at_risk", "n_left", stayed.alias("retained"))


def retention_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention by tenure within each band of evaluation scores."""
    points = R.eval_points(current_records(spark, data_dir, ["eval_score", "tenure_years", "left_flag"]))
    fit = lloyd.fit_points(points, ["x"], DEFAULT_K, "one_column")
    return retention_curves(fit.label(points, ["x"]))
