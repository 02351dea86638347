"""Grouped and shared-point fits against separate single fits; quality measures against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rankmeans.operators import lloyd
from rankmeans.operators.quality import mean_silhouette_1d


def _data(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(6):
        n = 8 + 7 * g
        rows += [(g, float(v), float(u)) for v, u in zip(np.round(rng.normal(g * 3, 2, n), 1), np.round(rng.normal(0, 5, n), 1))]
    return rows, spark.createDataFrame(rows, "g int, a double, b double")


def test_many_fits_equal_separate_fits(spark):
    rows, df = _data(spark)
    table, n, _ = lloyd.prepare_points(df, ["a"])
    try:
        seeds = lloyd.rank_seeds_many(table, 1, n, {k: (k, "one_column") for k in (1, 2, 3, 5)})
        fits = lloyd.iterate_many(table, 1, seeds)
    finally:
        table.unpersist()
    for k in (1, 2, 3, 5):
        single = lloyd.fit_points(df, ["a"], k)
        assert [(c.cluster_id, c.n_members) for c in fits[k][0]] == [(c.cluster_id, c.n_members) for c in single.clusters]
        assert fits[k][1] == single.rounds


def _brute_silhouette(x, labels):
    out = []
    for i, (v, l) in enumerate(zip(x, labels)):
        same = [abs(v - y) for j, (y, m) in enumerate(zip(x, labels)) if m == l and j != i]
        a = sum(same) / len(same) if same else 0.0
        others = {}
        for y, m in zip(x, labels):
            if m != l:
                others.setdefault(m, []).append(abs(v - y))
        if not others:
            out.append(0.0)
            continue
        b = min(sum(d) / len(d) for d in others.values())
        top = max(a, b)
        out.append(0.0 if top == 0 else (b - a) / top)
    return sum(out) / len(out)


def test_silhouette_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = list(np.round(np.concatenate([rng.normal(0, 1, 40), rng.normal(6, 1, 30), [3.0, 3.0, 3.0]]), 1))
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    res = lloyd.fit_points(df, ["x"], 3)
    labels = [r["cluster_id"] for r in res.label(df, ["x"]).collect()]
    xs = [r["x"] for r in res.label(df, ["x"]).collect()]
    n, mean = mean_silhouette_1d(df, "x", res)
    assert n == len(x)
    assert math.isclose(mean, _brute_silhouette(xs, labels), rel_tol=1e-9, abs_tol=1e-12)


def test_squared_error(spark):
    rows, df = _data(spark)
    table, n, _ = lloyd.prepare_points(df, ["a", "b"])
    try:
        cents = [(0, [0.0, 0.0]), (1, [9.0, 1.0])]
        got = lloyd.squared_error_many(table, 2, {7: cents})[7]
    finally:
        table.unpersist()
    want = sum(min((a - c[0]) ** 2 + (b - c[1]) ** 2 for _, c in cents) for _, a, b in rows)
    assert math.isclose(got, want, rel_tol=1e-9)


def test_plusplus_seeds_are_distinct_input_points_and_repeatable(spark):
    from rankmeans.plans.record_jobs import plusplus_seeds

    rows, df = _data(spark)
    points = {(a, b) for _, a, b in rows}
    table, n, _ = lloyd.prepare_points(df, ["a", "b"])
    try:
        first = plusplus_seeds(table.frame, 2, 4, seed=5)
        again = plusplus_seeds(table.frame.repartition(3), 2, 4, seed=5)
    finally:
        table.unpersist()
    coords = [tuple(c) for _, c in first]
    assert len(coords) == 4 and len(set(coords)) == 4
    assert all(c in points for c in coords)
    assert first == again


def test_rounds_of_large_groups_skip_settled_blocks(spark):
    """Points of three groups share the rounds, which read few of them and give the clusters of single fits."""
    rng = np.random.default_rng(5)
    rows = [(g, float(v), float(u), 1) for g in range(3) for v, u in zip(rng.normal(g, 50, 6000), rng.normal(0, 1, 6000))]
    df = spark.createDataFrame(rows, "group long, f0 double, f1 double, w long").cache()
    starts = {g: [(0, [g - 60.0, 0.0]), (1, [g + 1.0, 0.0]), (2, [g + 70.0, 0.0])] for g in range(3)}
    points = lloyd.prepare_groups(df, 2, 3)
    fits = lloyd.iterate_many(points, 2, starts)
    assert max(points.read) < len(rows)
    for g, (clusters, rounds, converged) in fits.items():
        single = lloyd.fit_points(df.where(F.col("group") == g), ["f0", "f1"], init=starts[g])
        assert (rounds, converged) == (single.rounds, True)
        assert [c.n_members for c in clusters] == [c.n_members for c in single.clusters]
        assert np.allclose([c.centroid for c in clusters], [c.centroid for c in single.clusters], rtol=1e-12)
