"""Reports on staff records and late lines, against plain Python over small tables made up for the test."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankmeans.plans import line_jobs, record_jobs
from rankmeans.plans.common import nine_field_points
from rankmeans.sources import records as R

NOW = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def staff_dir(spark, tmp_path_factory):
    """Thirty records in three score bands and three units; record 0 moves from the low to the high band."""
    folder = str(tmp_path_factory.mktemp("staff"))
    rows = []
    for i in range(30):
        band = i % 3
        score = 0.4 + 0.2 * band + 0.001 * i
        rows.append((i, 2, [10, 20, 30][band], 0.5, score, 3, 150 + 50 * band, 3, 0, int(i % 10 < 3 * band), 0, "low", NOW))
    rows[0] = (*rows[0][:4], 0.85, *rows[0][5:])
    rows += [(0, 1, 10, 0.5, 0.41, 3, 150, 3, 0, 0, 0, "low", NOW), (3, 1, 10, 0.5, 0.42, 3, 150, 3, 0, 0, 0, "low", NOW)]
    rows += [(4, 1, 20, 0.5, None, 3, 150, 3, 0, 0, 0, "low", NOW), rows[5]]
    spark.createDataFrame(rows, R.RECORD_SCHEMA).write.parquet(os.path.join(folder, "hr_records.parquet"))
    units = [(10, " Mill ", None, "north"), (20, "Dock", 10, "north")]
    spark.createDataFrame(units, "unit_id long, unit_name string, parent_unit_id long, site string").write.parquet(os.path.join(folder, "units.parquet"))
    return folder


def test_moves_between_bands(spark, staff_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in record_jobs.evaluation_band_moves(spark, staff_dir).collect()}
    assert got == {(0, 2): (1, 0.5), (0, 0): (1, 0.5)}


def test_sites_add_up_their_units(spark, staff_dir):
    units, sites = record_jobs.unit_cluster_mix(spark, staff_dir).collect(), record_jobs.unit_site_cluster_mix(spark, staff_dir).collect()
    want = Counter()
    for r in units:
        want["north" if r["unit_id"] in (10, 20) else None, r["cluster_id"]] += r["n_members"]
    assert {(r["site"], r["cluster_id"]): r["n_members"] for r in sites} == want
    assert sum(r["share"] for r in sites if r["site"] is None) == pytest.approx(1)
    assert [r["share"] for r in sites if r["site"] == "north" and r["cluster_id"] == 1] == [0.5]


def test_units_in_attrition_bands(spark, staff_dir):
    rows = sorted(record_jobs.unit_attrition_bands_job(spark, staff_dir).collect())
    assert [tuple(r) for r in rows] == [(10, "Mill", 10, 0.0, 0), (20, "Dock", 10, 0.3, 1), (30, None, 10, 0.6, 2)]


def test_segments_do_not_depend_on_units_of_measure(spark, staff_dir, scratch):
    rows = sorted(record_jobs.staff_segments_job(spark, staff_dir, os.path.join(scratch, "a")).collect())
    spark.read.parquet(f"{staff_dir}/hr_records.parquet").withColumn("monthly_hours", F.col("monthly_hours") * 60).write.parquet(f"{scratch}/hr_records.parquet")
    again = sorted(record_jobs.staff_segments_job(spark, scratch, os.path.join(scratch, "b")).collect())
    assert sum(r["n_members"] for r in rows) == 30 == spark.read.parquet(f"{scratch}/a").select("record_id").distinct().count()
    for a, b in zip(rows, again, strict=True):
        assert (a["cluster_id"], a["n_members"], a["left_rate"]) == (b["cluster_id"], b["n_members"], b["left_rate"])
        assert np.allclose(np.array(a["centroid"]) * [1, 1, 1, 60, 1, 1, 1], b["centroid"])


def test_new_lines_are_labelled_and_old_ones_are_not(spark, small_dir):
    points = {(r["batch_id"], r["line_no"]): r for r in nine_field_points(spark, small_dir).withColumn("us", F.unix_micros("first_arrived_at")).collect()}
    new = {k for k, r in points.items() if r["us"] >= line_jobs.SECOND_HALF.timestamp() * 1e6}
    got = line_jobs.score_new_lines_job(spark, small_dir).collect()
    assert 0 < len(new) < len(points) and len(got) == len(new) and {(r["batch_id"], r["line_no"]) for r in got} == new
