"""Rounds over blocks: equal clusters, fewer rows read, and centroids that no partitioning changes."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankmeans.functions.exact_sums import grid_for
from rankmeans.operators import blocks, lloyd
from rankmeans.plans.common import NINE, nine_field_points


@pytest.mark.parametrize("scale", [1e-250, 0.1, 1.0, 3e5, 1e300])
def test_sums_are_exact_in_any_order(spark, scale):
    values = [float(x) * scale for x in np.random.default_rng(4).normal(size=3000)]
    grid = grid_for(max(map(abs, values)), len(values))
    df = spark.createDataFrame([(v, 1) for v in values], "x double, w long")
    means = set()
    for parts in (1, 7, 40):
        row = df.repartition(parts).agg(*grid.sums(F.col("x"), F.col("w"), "s")).first()
        means.add(grid.mean(list(row), len(values)))
    assert len(means) == 1
    want = float(sum(map(Fraction, values)) / len(values))
    assert math.isclose(means.pop(), want, rel_tol=1e-12)


def _parts(spark, clusters):
    """Three wide groups of many distinct points, one of them far larger than the others."""
    rng = np.random.default_rng(clusters)
    centres = np.array([[0.0, 0.5], [40.0, 0.2], [300.0, 0.9]])
    which = rng.choice(3, 30_000, p=[0.7, 0.2, 0.1])
    points = centres[which] + rng.normal(size=(30_000, 2)) * [9.0, 0.1]
    return spark.createDataFrame([(float(a), float(b)) for a, b in points], "a double, b double")


def test_later_rounds_read_fewer_rows_and_lose_nothing(spark, monkeypatch):
    df = _parts(spark, 1)
    fit = lloyd.fit_vectors(df, ["a", "b"], 4)
    assert fit.rounds > 3 and len(fit.rows_read) == fit.rounds
    assert max(fit.rows_read) < 15_000
    # Without settled blocks every round reads every point.
    monkeypatch.setattr(blocks.Points, "owners", lambda self, centroids: np.full(len(self.ids), -1))
    whole = lloyd.fit_vectors(df, ["a", "b"], 4)
    assert set(whole.rows_read) == {30_000}
    assert [c.__dict__ for c in fit.clusters] == [c.__dict__ for c in whole.clusters]
    assert fit.rounds == whole.rounds


def test_fits_that_share_points_skip_settled_blocks(spark):
    points, _, _ = lloyd.prepare_points(_parts(spark, 3), ["a", "b"])
    try:
        starts = {5: [(0, [-9.0, 0.1]), (1, [30.0, 0.2])], 8: [(0, [1.0, 0.0]), (1, [50.0, 0.4]), (4, [200.0, 0.9]), (7, [1e9, 0.0])]}
        together = lloyd.iterate_many(points, 2, starts)
        assert points.read and max(points.read) < 30_000
        for fit, start in starts.items():
            clusters, rounds, converged, _ = lloyd.iterate(points, 2, start)
            assert together[fit] == (clusters, rounds, converged)
    finally:
        points.unpersist()


def test_wide_points_fit_like_narrow_ones(spark, monkeypatch):
    """Columns without spread do not change a fit, though many of them are summed up in another way."""
    # Spark samples the borders between sorted tasks anew for each fit; a single task has equal blocks in both.
    monkeypatch.setattr(lloyd, "ROWS_PER_TASK", 30_000)
    df = _parts(spark, 4)
    narrow = lloyd.fit_vectors(df, ["a", "b"], 4)
    wide = lloyd.fit_vectors(df, ["a", "b", *[F.lit(0.0)] * blocks.WIDE], 4)
    assert wide.rows_read == narrow.rows_read and wide.rounds == narrow.rounds
    assert [(c.cluster_id, c.centroid[:2], c.n_members) for c in wide.clusters] == narrow.vector_rows()


def test_filter_reaches_the_cached_blocks(spark):
    points, _, _ = lloyd.prepare_points(_parts(spark, 2), ["a", "b"])
    try:
        cents = [(0, [0.0, 0.5]), (1, [300.0, 0.9])]
        _, named, rows = points.settled(cents)
        assert 0 < rows < 3000 and points.frame.where(named).count() == rows
        query = lloyd.round_query(points, 2, cents, named)
        query.collect()
        scan = query._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[1]
        assert "block" in scan.split("\n")[0] and ">=" in scan.split("\n")[0]
    finally:
        points.unpersist()


def test_unsorted_points_are_read_where_they_are(spark, scratch):
    """Points that are stored already are not cached for a single round, and its clusters are the same."""
    _parts(spark, 3).write.parquet(f"{scratch}/points")
    stored = spark.read.parquet(f"{scratch}/points")
    cents = [(0, [0.0, 0.5]), (1, [40.0, 0.2]), (2, [300.0, 0.9])]
    plain, n, _ = lloyd.prepare_points(stored, ["a", "b"], collapse=False, sort=False)
    assert n == 30_000 and not plain.frame.is_cached
    in_order, _, _ = lloyd.prepare_points(stored, ["a", "b"], collapse=False)
    try:
        for start in (cents, cents[:1]):
            assert lloyd.lloyd_round(plain, 2, start) == lloyd.lloyd_round(in_order, 2, start)
        assert plain.read == [30_000, 30_000]
    finally:
        in_order.unpersist()


@pytest.mark.parametrize("collapse", [True, "auto"])
def test_unsorted_points_count_repeats(spark, collapse):
    twice = _parts(spark, 3).limit(500).crossJoin(spark.range(4))
    points, n, _ = lloyd.prepare_points(twice, ["a", "b"], collapse=collapse, sort=False)
    try:
        (won,) = lloyd.lloyd_round(points, 2, [(0, [0.0, 0.5])])
        assert n == won.n_members == 2000 and points.frame.count() == 500
    finally:
        points.unpersist()


def test_any_partitioning_gives_equal_bits(spark, small_dir):
    lines = nine_field_points(spark, small_dir)
    fits = [lloyd.fit_vectors(lines.repartition(n), NINE, 3) for n in (1, 7, 60)]
    assert len({repr(f.vector_rows()) for f in fits}) == 1
    scalar = [lloyd.fit_scalar(lines.repartition(n), "f1", 3) for n in (1, 60)]
    assert len({repr(f.scalar_rows()) for f in scalar}) == 1


def test_gaps_between_ranges_are_closed_from_the_narrowest():
    chosen = np.zeros(1000, dtype=bool)
    chosen[::20] = True
    chosen[500:560] = False
    spans = blocks._spans(chosen)
    assert len(spans) == blocks.MOST_RANGES
    assert all(any(a <= i < b for a, b in spans) for i in np.flatnonzero(chosen))
    assert not any(a <= 530 < b for a, b in spans)
    assert blocks._spans(np.zeros(5, dtype=bool)) == []
