"""Text exports: layouts, number text, refusal to overwrite, read-back."""

from __future__ import annotations

import os

import pytest
from rankmeans.operators.lloyd import fit_points
from rankmeans.plans.line_jobs import cluster_all_columns_job, cluster_one_column_job, load_saved_clusters_job


@pytest.fixture()
def short_ranges(spark):
    """Text is read in byte ranges far shorter than a line."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "37")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_loaded_clusters_hold_every_point_of_the_fits(spark, small_dir):
    loaded = load_saved_clusters_job(spark, small_dir)
    rows = loaded.collect()
    for job, fitted in (("one_column", cluster_one_column_job), ("all_columns", cluster_all_columns_job)):
        clusters = sorted((c.centroid if job == "all_columns" else [c.centroid], c.n_members) for c in fitted(spark, small_dir).collect())
        for no, (centroid, n) in enumerate(clusters):
            own = [r for r in rows if r.job == job and r.cluster_no == no]
            assert sum(r.n_copies for r in own) == n
            mean = sum(r.member[0] * r.n_copies for r in own) / n
            assert mean == pytest.approx(centroid[0], rel=1e-6) and own[0].centroid[0] == pytest.approx(centroid[0], rel=1e-6)
