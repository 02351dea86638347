"""Seeds from stored sketches stay within a thousandth of the points, however lines arrive."""

from __future__ import annotations

import datetime
import math

import numpy as np
from pyspark.sql import functions as F

from rankmeans.operators import batch_sketches
from rankmeans.plans.common import NINE, nine_field_points
from rankmeans.plans.line_jobs import growing_seeds_job
from rankmeans.plans.seed_steps import seed_vector


def _near(column, rank, value):
    """Whether a value of the column lies within a thousandth of its rank."""
    off = math.ceil(0.001 * len(column))
    below, upto = np.searchsorted(column, value, "left"), np.searchsorted(column, value, "right")
    return upto > below and below <= rank + off and upto > rank - off


def test_seeds_after_several_deliveries(spark, mid_dir):
    month = lambda m: datetime.datetime(2026, m, 1, tzinfo=datetime.timezone.utc)
    points = np.array([list(r) for r in nine_field_points(spark, mid_dir).select(*NINE).collect()])
    columns = np.sort(points, axis=0)
    exact = {r.seed_no: r["rank"] for r in seed_vector(spark, mid_dir).collect()}
    got = growing_seeds_job(spark, mid_dir, (month(3), month(9))).collect()
    assert {r.seed_no: r["rank"] for r in got} == exact
    assert all(_near(columns[:, d], r["rank"], v) for r in got for d, v in enumerate(r.centroid))


def test_only_touched_batches_are_replaced(spark, scratch, monkeypatch):
    """Small sketches, so that batches are summarised and not kept whole."""
    monkeypatch.setattr(batch_sketches, "SKETCH_SIZE", 4000)
    rng = np.random.default_rng(6)
    values = {b: rng.normal(b, 5, n) for b, n in ((1, 30_000), (2, 500), (3, 9000), (4, 1))}
    frame = lambda ids: spark.createDataFrame([(b, float(v)) for b in ids for v in values[b]], "batch_id long, x double")
    stored = batch_sketches.BatchSketches(spark, f"{scratch}/sketches", ["x"])
    assert stored.count() == 0
    stored.refresh(0, frame([1, 2, 3]), frame([1, 2, 3]))
    values[2] = rng.normal(80, 1, 2500)
    values[3] = np.array([])
    for _ in range(2):  # a repeated update changes nothing
        stored.refresh(1, frame([2, 4]), spark.createDataFrame([(2,), (3,), (4,)], "batch_id long"))
    whole = np.sort(np.concatenate(list(values.values())))
    assert stored.count() == len(whole)
    ranks = [0, 16_000, 31_000, len(whole) - 1]
    assert all(_near(whole, r, v) for r, v in zip(ranks, stored.values_at_ranks(ranks)[0], strict=True))
    sizes = stored.log.read().where("batch_id = 1").select(F.length("x")).first()[0]
    assert sizes < 8 * 4000 * 4
