"""Nearest-centroid expressions.

Distances are absolute differences for one dimension and unscaled Euclidean
(square root of the summed squares, dimensions added left to right) otherwise.
Ties go to the highest ``cluster_id``.  With few centroids the candidates are
unrolled into plain arithmetic: ``least`` of the distances, then a ``when``
chain from the highest id down picks the first centroid at that distance.
Code generation evaluates each distance once and allocates nothing per row.
With many centroids the label is looked up instead, with equal results: on a
line by binary search among the sorted centroids, otherwise in groups of near
centroids, of which the triangle inequality leaves only a few to measure.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UNROLL_LIMIT = 64
#: Widens bounds between computed distances, whose rounding errors are far smaller.
SLACK = 1e-9


class Group(NamedTuple):
    """Centroids around one of them, none farther from it than ``radius``."""

    centre: list[float]
    radius: float
    members: list[tuple[int, list[float]]]


def distance(point: Sequence[Column], centre: Sequence) -> Column:
    """Distance from a point (columns) to a centre (literals or columns)."""
    if len(point) == 1:
        return F.abs(point[0] - F.lit(centre[0]) if not isinstance(centre[0], Column) else point[0] - centre[0])
    total = None
    for p, c in zip(point, centre):
        c = c if isinstance(c, Column) else F.lit(float(c))
        d = p - c
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def nearest(point: Sequence[Column], centroids: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct ``(distance, nid)`` of the nearest centroid; ``cluster_id = -nid``."""
    if not centroids:
        raise ValueError("no centroids to assign to")
    if len(centroids) <= UNROLL_LIMIT:
        dists = [(int(cid), distance(point, [float(v) for v in c])) for cid, c in centroids]
        if len(dists) == 1:
            return F.struct(dists[0][1].alias("d"), F.lit(-dists[0][0]).alias("nid"))
        best = F.least(*[d for _, d in dists])
        label = None
        for cid, d in sorted(dists, key=lambda e: -e[0]):
            label = F.when(d == best, F.lit(-cid)) if label is None else label.when(d == best, F.lit(-cid))
        return F.struct(best.alias("d"), label.alias("nid"))
    return _on_a_line(point[0], centroids) if len(point) == 1 else _in_groups(point, group_centroids(centroids))


def nearest_ids(points: np.ndarray, cents: dict[int, list[float]]) -> np.ndarray:
    """Cluster of each point (a column of ``points``); ties go to the higher number, and NaN is farther than all."""
    best = won = None
    for cid, c in sorted(cents.items(), reverse=True):
        if len(points) == 1:
            d = np.abs(points[0] - c[0])
        else:
            d = np.sqrt(sum((x - v) ** 2 for x, v in zip(points, c, strict=True)))
        if best is None:
            best, won = d, np.full(len(d), cid)
        else:
            closer = (d < best) | (np.isnan(best) & ~np.isnan(d))
            best, won = np.where(closer, d, best), np.where(closer, cid, won)
    return won


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _on_a_line(x: Column, centroids: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Binary search among sorted centroids.

    Rounding can put several centroids at the same computed distance.  They
    stand side by side, so two more searches find the first and the last of them.
    """
    highest: dict[float, int] = {}
    for cid, (c,) in centroids:
        highest[float(c)] = max(int(cid), highest.get(float(c), int(cid)))
    ordered = sorted(highest)
    values = F.lit(np.array(ordered, dtype=np.float64))
    nids = F.lit(np.array([-highest[c] for c in ordered], dtype=np.int32))
    steps = F.lit(np.array([2**i for i in reversed(range(len(ordered).bit_length()))], dtype=np.int32))

    def count(holds: Callable[[Column], Column]) -> Column:
        """How many centroids, from the lowest on, fulfil a condition that no later one does."""
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(holds(F.get(values, n + step - 1)), n + step).otherwise(n))

    def label(d: Column) -> Column:
        first, stop = count(lambda c: x - c > d), count(lambda c: c - x <= d)
        nid = _let(first, lambda i: F.array_min(F.slice(nids, i + 1, stop - i)))
        return F.struct(d.alias("d"), nid.alias("nid"))

    below = count(lambda c: c <= x)
    return _let(_let(below, lambda n: F.least(F.abs(x - F.get(values, n - 1)), F.abs(x - F.get(values, n)))), label)


def group_centroids(centroids: Sequence[tuple[int, Sequence[float]]]) -> list[Group]:
    """About as many groups as each has members; every next centre is the centroid farthest from all before."""
    places = np.array([c for _, c in centroids], dtype=np.float64)
    owner = np.zeros(len(places), dtype=np.int64)
    apart = np.full(len(places), np.inf)
    centres: list[int] = []
    while len(centres) < math.isqrt(len(places)) and apart.max() > 0:
        centres.append(int(apart.argmax()))
        from_new = np.sqrt(((places - places[centres[-1]]) ** 2).sum(axis=1))
        owner[from_new < apart] = len(centres) - 1
        apart = np.minimum(apart, from_new)
    groups = []
    for g, centre in enumerate(centres):
        held = np.flatnonzero(owner == g)
        members = [(int(centroids[i][0]), places[i].tolist()) for i in held]
        groups.append(Group(places[centre].tolist(), float(apart[held].max()), members))
    return groups


def _in_groups(point: Sequence[Column], groups: Sequence[Group]) -> Column:
    """Measure the members of those groups only that can hold the nearest centroid.

    Each centre is a centroid itself, so no centroid farther away than the
    nearest centre can be the nearest.
    """

    def to(c: Column) -> Column:
        return distance(point, [c[i] for i in range(len(point))])

    def place(c: Sequence[float]) -> Column:
        return F.lit(np.array(c, dtype=np.float64))

    table = F.array(*[
        F.struct(
            place(g.centre).alias("centre"), F.lit(g.radius * (1 + SLACK)).alias("radius"),
            F.array(*[F.struct(F.lit(-cid).alias("nid"), place(c).alias("c")) for cid, c in g.members]).alias("members"),
        )
        for g in groups
    ])
    measured = F.transform(table, lambda g: F.struct(to(g["centre"]).alias("d"), g["radius"].alias("radius"), g["members"].alias("members")))

    def best(near: Column) -> Column:
        bound = F.array_min(F.transform(near, lambda g: g["d"])) * (1 + SLACK)
        left = _let(bound, lambda b: F.filter(near, lambda g: (g["d"] * (1 - SLACK) - g["radius"] <= b) | g["d"].isNull()))
        one = lambda m: F.struct(to(m["c"]).alias("d"), m["nid"].alias("nid"))
        return F.array_min(F.transform(left, lambda g: F.array_min(F.transform(g["members"], one))))

    return _let(measured, best)
