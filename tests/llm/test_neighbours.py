"""Searches equal a comparison with every row."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankmeans.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, query_id string"


def brute(rows, every, k):
    """Ranks by the same sums as the search, row by row."""
    rows = [(i, np.array(v, dtype=np.float64)) for i, v, _ in rows if i is not None and v and None not in v]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    out = []
    for q, a in rows:
        if q % every == 0:
            cos = lambda b: (a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())
            best = sorted((-round(cos(b), 12), i) for i, b in rows if i != q and len(b) == len(a))[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out)


def search(spark, rows, every, k=5, factor=1.0):
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k, factor)
    return sorted((r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    """Clusters, copies beyond the number asked for, odd vectors and one of another length."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 8)) * 0.2
    rows = [(i, [float(np.float32(x)) for x in p], "clash") for i, p in enumerate(points)]
    copies = [(5000 - i, rows[0][1], "clash") for i in range(700)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None, 1.0], [float("inf"), 1.0], [1.0, 2.0], [1e-30] * 8]
    return rows + copies + [(10_000 + 10 * i, v, "clash") for i, v in enumerate(odd)] + [(None, [1.0] * 8, "clash")]


def test_search_equals_all_comparisons(spark, rows):
    assert search(spark, rows, 10) == brute(rows, 10, 5)


def test_few_rows_give_fewer_neighbours(spark, rows):
    assert search(spark, rows[:3], 1) == brute(rows[:3], 1, 5)
    assert search(spark, rows[:1], 1) == []
    assert spark.createDataFrame([], SCHEMA).transform(lambda df: neighbours.nearest_vectors(df, F.lit(True))).count() == 0


def test_a_larger_factor_skips_points_but_keeps_most_neighbours():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 6))[rng.integers(0, 60, 20_000)] + rng.normal(size=(20_000, 6)) * 0.05
    tree, ids = neighbours.VantageTree(np.arange(20_000), points), np.arange(0, 20_000, 100)
    scanned, found = {}, {}
    for factor in (0.0, 1.0, 4.0):
        run = neighbours.Search(tree, ids, points[ids], 5, factor)
        scan, seen = run._scan, []
        run._scan = lambda leaf, who: (seen.append(len(who)), scan(leaf, who))
        query, point, _ = run.run()
        scanned[factor], found[factor] = sum(seen), set(zip(query.tolist(), point.tolist(), strict=True))
    assert found[1.0] == found[0.0]
    assert scanned[4.0] < scanned[1.0] < scanned[0.0] / 3
    assert len(found[4.0] & found[0.0]) >= 0.9 * len(found[0.0])


def test_given_embeddings(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, "") for r in table.collect()]
    found = neighbours.search_embeddings(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in found) == brute(rows, 50, 5)
