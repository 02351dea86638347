"""With thousands of centroids the looked-up label equals measuring every centroid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rankmeans.functions.nearest import group_centroids, nearest


def brute(points, centroids):
    """Distance and id of the nearest centroid, ties to the highest id."""
    ids = np.array([cid for cid, _ in centroids])
    places = np.array([c for _, c in centroids])
    out = []
    for p in points:
        if len(p) == 1:
            d = np.abs(p[0] - places[:, 0])
        else:
            d = np.sqrt(sum((v - places[:, i]) ** 2 for i, v in enumerate(p)))
        out.append((float(d.min()), int(ids[d == d.min()].max())))
    return out


def labels(spark, points, centroids):
    cols = [f"f{i}" for i in range(len(points[0]))]
    df = spark.createDataFrame([(n, *map(float, p)) for n, p in enumerate(points)], "n int, " + ", ".join(f"{c} double" for c in cols))
    near = df.select("n", nearest([F.col(c) for c in cols], centroids).alias("near"))
    return [(r.near.d, -r.near.nid) for r in near.orderBy("n").collect()]


def test_line(spark):
    rng = np.random.default_rng(3)
    places = np.concatenate([rng.normal(0, 100, 2000).round(1), [5.0, 5.0, -1e300, 1e300]])
    centroids = [(int(cid), [float(c)]) for cid, c in zip(rng.permutation(len(places)), places, strict=True)]
    middles = np.sort(places)[:-1] / 2 + np.sort(places)[1:] / 2
    # From 1e17 on, many centroids are equally far away by rounding.
    points = [[p] for p in np.concatenate([rng.normal(0, 150, 300), middles[::7], places[::9], [1e17, -1e17, 1e299, 0.0]])]
    assert labels(spark, points, centroids) == brute(points, centroids)


def test_space(spark):
    rng = np.random.default_rng(4)
    spots = rng.normal(0, 50, (20, 3))
    places = np.concatenate([spots[rng.integers(0, 20, 900)] + rng.normal(0, 1, (900, 3)).round(1), [[1, 2, 3]] * 3])
    centroids = [(int(cid), c.tolist()) for cid, c in zip(rng.permutation(len(places)), places, strict=True)]
    points = np.concatenate([places[::11], (places[:-1:13] + places[1::13]) / 2, rng.normal(0, 60, (100, 3)), [[1e16, 0, 0]]]).tolist()
    assert labels(spark, points, centroids) == brute(points, centroids)


def test_groups_spare_distances():
    rng = np.random.default_rng(5)
    spots = rng.normal(0, 50, (20, 3))
    places = spots[rng.integers(0, 20, 2000)] + rng.normal(0, 1, (2000, 3))
    groups = group_centroids([(i, c.tolist()) for i, c in enumerate(places)])
    assert sorted(cid for g in groups for cid, _ in g.members) == list(range(2000))
    measured = []
    for point in spots + 0.5:
        to_centres = np.array([np.linalg.norm(point - np.array(g.centre)) for g in groups])
        left = [len(g.members) for g, d in zip(groups, to_centres, strict=True) if d - g.radius <= to_centres.min()]
        measured.append(len(groups) + sum(left))
    assert np.mean(measured) < 0.2 * len(places)


def test_equal_centroids(spark):
    centroids = [(i, [1.0, 1.0]) for i in range(100)]
    assert labels(spark, [[0.0, 1.0]], centroids) == [(1.0, 99)]
