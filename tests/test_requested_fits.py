"""Requested fits, stored seeds, fixed centroids and profiles against plain Python over the same tables."""

from __future__ import annotations

import datetime
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from rankmeans.operators import seeding
from rankmeans.plans import group_jobs, record_jobs
from rankmeans.plans.common import read_table

NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def number(field: str) -> float | None:
    field = field.strip(" \t\r")
    return float(field) if NUMBER.fullmatch(field) else None


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    """Per batch and line number: its fields as numbers or None, and its first arrival."""
    copies = defaultdict(list)
    for r in read_table(spark, small_dir, "hr_lines").collect():
        copies[r.batch_id, r.line_no].append((r.arrived_at, r.value))
    out = {}
    for key, got in copies.items():
        fields = max(got)[1].split(",")
        while len(fields) > 1 and fields[-1] == "":
            fields.pop()
        out[key] = [number(f) for f in fields], min(got)[0]
    return out


@pytest.fixture(scope="module")
def seed_sets(spark, small_dir):
    sets = defaultdict(list)
    for r in read_table(spark, small_dir, "seed_sets").collect():
        sets[r.seed_set_id].append((r.seed_no, r.coords))
    return {k: sorted(v) for k, v in sets.items()}


def width(seeds) -> int | None:
    """The common width of finite seeds."""
    widths = {len(c) for _, c in seeds}
    finite = all(v is not None and math.isfinite(v) for _, c in seeds for v in c)
    return widths.pop() if len(widths) == 1 and finite else None


def lloyd_loop(points, seeds):
    points = np.array(points, dtype=np.float64)
    centroids = sorted((i, np.array(c, dtype=np.float64)) for i, c in seeds)
    while True:
        far = np.stack([np.sqrt(((points - c) ** 2).sum(axis=1)) for _, c in reversed(centroids)])
        owner = len(centroids) - 1 - far.argmin(axis=0)
        new = [(cid, points[owner == n].mean(axis=0), int((owner == n).sum())) for n, (cid, _) in enumerate(centroids) if (owner == n).any()]
        same = len(new) == len(centroids) and all(np.allclose(a[1], b[1], rtol=0, atol=1e-12) for a, b in zip(new, centroids, strict=True))
        centroids = [(cid, c) for cid, c, _ in new]
        if same:
            return new


def assert_fits(rows, want):
    rows = sorted(rows, key=lambda r: r.cluster_id)
    assert [(r.cluster_id, r.n_members) for r in rows] == [(cid, n) for cid, _, n in want]
    for r, (_, centroid, _) in zip(rows, want, strict=True):
        assert r.centroid == pytest.approx(centroid.tolist(), rel=1e-9, abs=1e-12)


def request_points(lines, r, mode):
    held = [f for (batch, _), (f, _) in lines.items() if batch == r.batch_id]
    if mode == "all_columns":
        return [f for f in held if len(f) == 9 and None not in f]
    return [[float(np.float32(f[r.column_index]))] for f in held if len(f) > r.column_index and f[r.column_index] is not None]


def test_requests(spark, small_dir, lines, seed_sets):
    batches = {b for b, _ in lines}
    verdicts = {r.request_id: r for r in group_jobs.validate_fit_requests(spark, small_dir).collect()}
    fits = defaultdict(list)
    for r in group_jobs.cluster_fit_requests(spark, small_dir).collect():
        fits[r.request_id].append(r)
    requests = read_table(spark, small_dir, "fit_requests").collect()
    assert verdicts.keys() == fits.keys() == {r.request_id for r in requests}
    for r in requests:
        mode = r.mode.strip(" ").lower() if r.mode is not None else None
        column_ok = r.column_index is not None and 0 <= r.column_index <= 8
        countable = r.batch_id in batches and (mode == "all_columns" or mode == "one_column" and column_ok)
        points = request_points(lines, r, mode) if countable else None
        if r.batch_id not in batches:
            reason = "no_batch"
        elif mode not in ("one_column", "all_columns"):
            reason = "bad_mode"
        elif mode == "one_column" and not column_ok:
            reason = "bad_column"
        elif not 1 <= r.k <= len(points):
            reason = "bad_k"
        elif r.seed_set_id is not None and width(seed_sets.get(r.seed_set_id, [])) != (1 if mode == "one_column" else 9):
            reason = "bad_seed_set"
        else:
            reason = None
        got = verdicts[r.request_id]
        assert (got.mode_norm, got.n_points, got.reason) == (mode, None if points is None else len(points), reason)
        if reason:
            assert [tuple(f)[1:] for f in fits[r.request_id]] == [("rejected", None, None, None)]
            continue
        ordered = np.sort(np.array(points), axis=0)
        ranked = [(j, ordered[rank]) for j, rank in enumerate(seeding.seed_ranks(len(points), r.k, mode))]
        assert_fits(fits[r.request_id], lloyd_loop(points, ranked if r.seed_set_id is None else seed_sets[r.seed_set_id]))


def test_profiles_describe_the_fits(spark, small_dir):
    fit = {r.cluster_id: r for r in record_jobs.records_all_columns_job(spark, small_dir).collect()}
    profile = record_jobs.cluster_profile(spark, small_dir).collect()
    assert len(profile) == 8 * len(fit)
    for r in profile:
        at = record_jobs.R.RECORD_FEATURES.index(r.feature)
        assert r.n_members == fit[r.cluster_id].n_members
        assert r.mean == pytest.approx(fit[r.cluster_id].centroid[at])
        assert r.min_value <= r.mean + 1e-9 and r.mean - 1e-9 <= r.max_value
