"""Current-records merges: increments, replays and order independence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rankmeans.plans.common import table_path
from rankmeans.plans.record_jobs import upsert_records_incremental
from rankmeans.sources import records as R
from rankmeans.sources.current_table import CurrentTable


def test_incremental_equals_full_merge_and_replays_are_skipped(spark, small_dir, scratch):
    target = os.path.join(scratch, "current")
    got = upsert_records_incremental(spark, small_dir, target)
    rows = R.read_records(spark, table_path(small_dir, "hr_records"))
    want = R.latest_versions(rows)
    assert got.count() == want.count() == rows.select("record_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    version = CurrentTable(spark, target).version()
    upsert_records_incremental(spark, small_dir, target)
    assert CurrentTable(spark, target).version() == version


def test_lower_versions_never_replace(spark, small_dir, scratch):
    rows = R.read_records(spark, table_path(small_dir, "hr_records"))
    table = CurrentTable(spark, os.path.join(scratch, "current"))
    newest = R.latest_versions(rows)
    table.merge(newest, tag="newest")
    # Re-applying every older version afterwards must change nothing.
    table.merge(rows.where(F.col("version") == 1), tag="old")
    assert table.read().exceptAll(newest.select(*table.read().columns)).count() == 0


def test_merges_rewrite_touched_buckets_only(spark, small_dir, scratch):
    rows = R.read_records(spark, table_path(small_dir, "hr_records"))
    table = CurrentTable(spark, os.path.join(scratch, "current"))
    table.merge(rows)
    before = set(table.read().inputFiles())
    one = R.latest_versions(rows).limit(1).withColumn("version", F.col("version") + 1)
    table.merge(one.select(*R.RECORD_COLUMNS))
    after = set(table.read().inputFiles())
    assert 0 < len(before - after) <= len(before) / 8
    assert table.read().count() == R.latest_versions(rows).count()
