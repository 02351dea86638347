"""The fitting rules: seeds, ties, vanishing clusters, the saved scalar run, bad arguments."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rankmeans.operators import seeding
from rankmeans.operators.lloyd import fit_points

# The one-column job's saved output, as value:count pairs of its 14,999 input values.
GOLDEN_HISTOGRAM = """
0.36:22 0.37:55 0.38:50 0.39:52 0.4:57 0.41:59 0.42:56 0.43:50 0.44:44 0.45:115
0.46:211 0.47:173 0.48:292 0.49:332 0.5:353 0.51:345 0.52:309 0.53:324 0.54:350 0.55:358
0.56:322 0.57:333 0.58:225 0.59:255 0.6:221 0.61:234 0.62:233 0.63:236 0.64:235 0.65:201
0.66:222 0.67:245 0.68:222 0.69:193 0.7:213 0.71:196 0.72:211 0.73:223 0.74:260 0.75:238
0.76:216 0.77:263 0.78:214 0.79:241 0.8:251 0.81:255 0.82:237 0.83:269 0.84:294 0.85:316
0.86:273 0.87:326 0.88:235 0.89:296 0.9:313 0.91:287 0.92:269 0.93:269 0.94:263 0.95:258
0.96:249 0.97:276 0.98:263 0.99:258 1.0:283
"""


def _scalar(spark, values, k, **kw):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return fit_points(df, ["x"], k, kw.pop("rule", "one_column"), **kw)


def _vector(spark, rows, k, **kw):
    d = len(rows[0])
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in rows], ", ".join(f"c{i} double" for i in range(d)))
    return fit_points(df, [f"c{i}" for i in range(d)], k, kw.pop("rule", "all_columns"), **kw)


NINE = [1, 2, 3, 10, 11, 12, 20, 21, 22]


@pytest.mark.parametrize(
    "n,k,scalar,vector",
    [
        (9, 3, [1, 4, 7], [1, 4]),
        (10, 3, [1, 2, 5, 8], [1, 4, 7]),
        (11, 4, [1, 2, 4, 6, 8, 10], [1, 3, 5, 7, 9]),
        (5, 1, [2], [2]),
        (14_999, 3, [2499, 2501, 7500, 12499], [2499, 7498, 12497]),
        (15_000, 3, [2500, 7500, 12500], [2500, 7500]),
    ],
)
def test_seed_ranks(n, k, scalar, vector):
    assert seeding.seed_ranks(n, k, "one_column") == scalar
    assert seeding.seed_ranks(n, k, "all_columns") == vector


def _summary(res):
    return [(round(c.centroid[0], 9), c.n_members) for c in res.clusters]


def test_k_divides_n(spark):
    res = _scalar(spark, NINE, 3)
    assert [s[0] for s in res.seeds] == [0, 1, 2]
    assert [c[0] for _, c in res.seeds] == [2, 11, 21]
    assert _summary(res) == [(2, 3), (11, 3), (21, 3)]


def test_one_seed_short_vector(spark):
    res = _vector(spark, [[v] for v in NINE], 3)
    assert [c for _, c in res.seeds] == [[2.0], [11.0]]
    assert _summary(res) == [(2, 3), (16, 6)]


def test_one_seed_extra(spark):
    res = _scalar(spark, NINE + [23], 3)
    assert [c[0] for _, c in res.seeds] == [2, 3, 12, 22]
    assert _summary(res) == [(1.5, 2), (3, 1), (11, 3), (21.5, 4)]


def test_exact_k(spark):
    res = _scalar(spark, NINE + [23], 3, rule="exact")
    assert [c[0] for _, c in res.seeds] == [2, 11, 21]
    assert _summary(res) == [(2, 3), (11, 3), (21.5, 4)]


def test_ties_go_to_highest_id(spark):
    res = _scalar(spark, [0, 0, 1, 2, 2, 2], 2)
    assert [c[0] for _, c in res.seeds] == [0, 2]
    assert _summary(res) == [(0, 2), (1.75, 4)]


def test_equal_seeds_merge(spark):
    res = _scalar(spark, [5] * 6, 3)
    assert [c[0] for _, c in res.seeds] == [5, 5, 5]
    assert _summary(res) == [(5, 6)]
    assert res.clusters[0].cluster_id == 2


def test_vector_seeds_need_not_be_rows_and_empty_cluster_vanishes(spark):
    rows = [(0, 10), (1, 11), (2, 9), (10, 0), (11, 1), (9, 2), (20, 20)]
    res = _vector(spark, rows, 3)
    assert [c for _, c in res.seeds] == [[1.0, 1.0], [9.0, 9.0], [11.0, 11.0]]
    got = [(c.centroid, c.n_members) for c in res.clusters]
    assert got == [([5.5, 5.5], 6), ([20.0, 20.0], 1)]


def test_k_one_gives_the_mean(spark):
    vals = [1, 2, 3, 10]
    assert _summary(_scalar(spark, vals, 1)) == [(4.0, 4)]
    res = _vector(spark, [[v, 2 * v] for v in vals], 1)
    assert res.clusters[0].centroid == [4.0, 8.0]


@pytest.mark.parametrize("k", [0, -2, 5])
def test_bad_k(spark, k):
    with pytest.raises(ValueError):
        _scalar(spark, [1, 2, 3, 4], k)


def test_empty_input(spark):
    df = spark.createDataFrame([], "x double")
    with pytest.raises(ValueError):
        fit_points(df, ["x"], 1)


@pytest.mark.parametrize("bad", [float("nan"), float("inf"), None])
def test_bad_values_fail(spark, bad):
    df = spark.createDataFrame([(1.0,), (2.0,), (bad,)], "x double")
    with pytest.raises(ValueError):
        fit_points(df, ["x"], 1)


def test_golden_scalar_run(spark):
    values = []
    for pair in GOLDEN_HISTOGRAM.split():
        v, c = pair.split(":")
        values += [float(np.float32(float(v)))] * int(c)
    assert len(values) == 14_999
    res = _scalar(spark, values, 3)
    assert [c[0] for _, c in res.seeds] == pytest.approx([0.52, 0.52, 0.72, 0.91], abs=1e-6)
    sizes = [c.n_members for c in res.clusters]
    assert sizes == [5197, 4568, 5234]
    saved = [0.5212767, 0.7167611, 0.90897256]
    assert [c.centroid[0] for c in res.clusters] == pytest.approx(saved, abs=1e-5)
    ranges = [(round(c.min_value[0], 2), round(c.max_value[0], 2)) for c in res.clusters]
    assert ranges == [(0.36, 0.61), (0.62, 0.81), (0.82, 1.0)]


def _brute_lloyd(x: np.ndarray, seeds: list[float], tol=1e-9):
    cents = dict(enumerate(seeds))
    while True:
        ids = sorted(cents)
        dist = np.abs(x[:, None] - np.array([cents[i] for i in ids])[None, :])
        best = np.array([max(i for i, d in zip(ids, row) if d == row.min()) for row in dist])
        new = {i: float(x[best == i].mean()) for i in ids if (best == i).any()}
        moved = set(new) != set(cents) or any(abs(new[i] - cents[i]) > tol * max(abs(new[i]), abs(cents[i])) for i in new)
        cents = new
        if not moved:
            return {i: (cents[i], int((best == i).sum())) for i in cents}


def test_matches_brute_force_and_row_order(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(50, 20, 400), 1)
    res = _scalar(spark, x, 4)
    brute = _brute_lloyd(x, [c[0] for _, c in res.seeds])
    assert {c.cluster_id: c.n_members for c in res.clusters} == {i: v[1] for i, v in brute.items()}
    for c in res.clusters:
        assert math.isclose(c.centroid[0], brute[c.cluster_id][0], rel_tol=1e-9)
    shuffled = _scalar(spark, rng.permutation(x), 4)
    assert _summary(shuffled) == _summary(res)


def test_weighted_points_equal_repeated_points(spark):
    rows = [(1.0, 3), (2.0, 1), (10.0, 2), (11.0, 2), (30.0, 1)]
    weighted = fit_points(spark.createDataFrame(rows, "x double, w long"), ["x"], 2, weight="w")
    plain = _scalar(spark, [v for v, c in rows for _ in range(c)], 2)
    assert _summary(weighted) == _summary(plain)
