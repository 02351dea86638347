"""Streams over several files, stopped and restarted, against the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankmeans.plans.common import deduped_lines, table_path
from rankmeans.plans.restart_job import RoundBudgetSpent, run_resumable
from rankmeans.plans.line_jobs import run_one_column
from rankmeans.sources import records as R
from rankmeans.streaming import records as SR


def _split(df, order: str, parts: int, folder: str) -> None:
    """Write ``df`` as ``parts`` files in ``order`` so a file stream reads it in several micro-batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"chunk{p:03d}"))


def _chunk_files(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder))


def _stage(chunks, staged, upto):
    """Expose the first ``upto`` chunk files to the stream, one file each."""
    os.makedirs(staged, exist_ok=True)
    for i, chunk in enumerate(chunks[:upto]):
        dst = os.path.join(staged, f"f{i:03d}.parquet")
        if not os.path.exists(dst):
            src = [f for f in os.listdir(chunk) if f.endswith(".parquet")][0]
            os.link(os.path.join(chunk, src), dst)


def test_record_upserts_survive_restart(spark, small_dir, scratch):
    rows = R.read_records(spark, table_path(small_dir, "hr_records"))
    # Arrival order is scrambled on purpose: newest versions may come first.
    _split(rows.withColumn("_o", F.xxhash64("record_id", "version")), "_o", 4, os.path.join(scratch, "chunks"))
    chunks = _chunk_files(os.path.join(scratch, "chunks"))
    staged, out, ck = os.path.join(scratch, "in"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _stage(chunks, staged, 2)
    SR.upsert_stream(SR.read_record_stream(spark, staged, max_files=1), out, ck)
    _stage(chunks, staged, 4)
    SR.upsert_stream(SR.read_record_stream(spark, staged, max_files=1), out, ck)
    got = SR.current_table(spark, out)
    want = R.latest_versions(rows)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_restart_gives_the_uninterrupted_result(spark, small_dir, scratch):
    lines = deduped_lines(spark, small_dir)
    whole = run_one_column(spark, lines, None)
    state, export = os.path.join(scratch, "state"), os.path.join(scratch, "export")
    with pytest.raises(RoundBudgetSpent):
        run_resumable(spark, lines, state, export, round_budget=1)
    clusters, rounds = run_resumable(spark, lines, state, export)
    assert rounds == whole.rounds
    assert [(c.cluster_id, c.centroid, c.n_members) for c in clusters] == [
        (c.cluster_id, c.centroid, c.n_members) for c in whole.clusters
    ]
    assert os.path.isdir(export) and not [d for d in os.listdir(scratch) if ".tmp-" in d]


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir):
    """The small tables again, each kept as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("hr_lines", "hr_records", "seed_sets"):
        spark.read.parquet(table_path(small_dir, name)).repartition(3).write.parquet(table_path(folder, name))
    return folder
