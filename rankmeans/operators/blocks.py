"""Cached points in sorted blocks, so that a round reads only blocks between clusters.

Points are sorted by their widest dimension, then the next, and cut into blocks.
Every block keeps its count, its sums and its bounding box.  When all of a box
lies nearer to one centroid than to every other, all its points belong to that
cluster, and the stored sums stand for them.  Only blocks that a border between
clusters runs through are scanned.  Because the sums are exact
(:mod:`rankmeans.functions.exact_sums`), a round that skips blocks gives the
same centroids, to the last bit, as one that reads every point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.functions.exact_sums import Grid
from rankmeans.session import keep

#: Rows of a block at least, and blocks up to which larger tables get larger blocks instead of more.
BLOCK_ROWS, MOST_BLOCKS = 1024, 8192
#: Ranges of blocks that one filter names; beyond, neighbouring ranges are read together.
MOST_RANGES = 24
#: Rounding of distances, relative to the coordinates: closer calls are left to the points themselves.
SLACK = 1e-9
#: Columns that points are sorted by; planning takes very long with dozens, and further ones hardly narrow a block.
SORTED_BY = 8
#: Points of more dimensions are summed up within tasks: generated code would become too long to be compiled.
WIDE = 16
#: Places of rows within a partition, as ``monotonically_increasing_id`` counts them.
PLACE_BITS = 33


@dataclass
class Won:
    """What a cluster has gathered: points, sums by dimension and part, and the range of each dimension."""

    n: int
    sums: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def add(self, other: Won) -> Won:
        return Won(self.n + other.n, self.sums + other.sums, np.minimum(self.low, other.low), np.maximum(self.high, other.high))


@dataclass
class Points:
    """A cached table ``f0.., w, block`` with each dimension's grid and a summary of every block."""

    frame: DataFrame
    grids: list[Grid]
    ids: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    sums: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: The group of each block, when the points are those of many fits; null when every fit has all points.
    groups: np.ndarray | None = None
    #: Rows that each round had to read.
    read: list[int] = field(default_factory=list)

    def unpersist(self) -> None:
        self.frame.unpersist()

    def owners(self, centroids: np.ndarray) -> np.ndarray:
        """The place of the centroid that all of a block belongs to, or -1."""
        middle = (self.low + self.high) / 2
        best, nearest = np.zeros(len(middle), dtype=np.int64), np.full(len(middle), np.inf)
        for i, centroid in enumerate(centroids):
            far = ((centroid - middle) ** 2).sum(1)
            best[far < nearest] = i
            nearest = np.minimum(far, nearest)
        mine, settled = centroids[best], np.ones(len(best), dtype=bool)
        size = np.maximum(np.abs(self.low), np.abs(self.high))
        for i, other in enumerate(centroids):
            # The difference of both squared distances is linear in the point, so each side of the box decides alone.
            at = lambda x: (other - mine) * (2 * x - mine - other)
            worst = np.maximum(at(self.low), at(self.high)).sum(1)
            slack = SLACK * ((size + np.abs(mine) + np.abs(other)) ** 2).sum(1)
            settled &= (best == i) | (worst < -slack)
        return np.where(settled, best, -1)

    def shares(self, centroids: Sequence[tuple[int, Sequence[float]]], group: int | None = None) -> tuple[dict[int, Won], np.ndarray]:
        """Sums of the settled blocks by cluster id, and for every block whether it is left to read; with ``group``, of its blocks only."""
        mine = np.ones(len(self.ids), dtype=bool) if self.groups is None else self.groups == group
        owner = self.owners(np.array([c for _, c in centroids], dtype=np.float64))
        for a, b in _spans((owner < 0) & mine):
            owner[a:b] = -1
        won: dict[int, Won] = {}
        for place in np.unique(owner[(owner >= 0) & mine]):
            own = (owner == place) & mine
            won[int(centroids[place][0])] = Won(
                int(self.weights[own].sum()), self.sums[own].sum(0), self.low[own].min(0), self.high[own].max(0)
            )
        return won, (owner < 0) & mine

    def named(self, left: np.ndarray) -> Column | None:
        """A filter for the blocks that are left to read; null when there are none."""
        if not left.any():
            return None
        if left.all():
            return F.lit(True)
        ranges = [F.col("block").between(int(self.ids[a]), int(self.ids[b - 1])) for a, b in _spans(left)]
        return reduce(or_, ranges)

    def settled(self, centroids: Sequence[tuple[int, Sequence[float]]]) -> tuple[dict[int, Won], Column | None, int]:
        """Sums of the settled blocks by cluster id, a filter for all other blocks, and how many rows those have.

        The filter is null when no block is left to read.
        """
        if not len(self.ids):
            return {}, F.lit(True), int(self.rows.sum())
        won, left = self.shares(centroids)
        return won, self.named(left), int(self.rows[left].sum())


def _spans(chosen: np.ndarray) -> list[tuple[int, int]]:
    """Runs of chosen places as start and end; the narrowest gaps are closed until ``MOST_RANGES`` are left."""
    edges = np.flatnonzero(np.diff(np.r_[False, chosen, False]))
    starts, ends = edges[0::2], edges[1::2]
    if len(starts) > MOST_RANGES:
        gaps = starts[1:] - ends[:-1]
        wide = np.sort(np.argsort(-gaps, kind="stable")[: MOST_RANGES - 1])
        starts, ends = starts[np.r_[0, wide + 1]], ends[np.r_[wide, len(ends) - 1]]
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def unsorted(frame: DataFrame, grids: list[Grid], rows: int) -> Points:
    """The points as they are, without blocks, so that every round reads all: for a round or two nothing else pays."""
    none = np.zeros((0, len(grids)))
    return Points(frame, grids, none[:, 0], np.array([rows]), none[:, 0], none, none, none)


def in_blocks(table: DataFrame, spreads: Sequence[float], grids: list[Grid], rows: int, partitions: int, groups: int = 0) -> Points:
    """Sort the points ``f0.., w`` into blocks, cache them and summarise each block in one pass.

    ``spreads`` is each dimension's width: distances depend most on the widest.
    With ``groups``, the column ``group`` numbers as many groups from 0 on, and no
    block holds points of two of them.
    """
    dims = len(spreads)
    order = [f"f{i}" for i in sorted(range(dims), key=lambda i: -spreads[i])][:SORTED_BY]
    order = ["group", *order] if groups else order
    dealt = table.coalesce(1) if partitions == 1 else table.repartitionByRange(partitions, *order)
    size = max(BLOCK_ROWS, -(-rows // MOST_BLOCKS))
    numbered = dealt.sortWithinPartitions(*order, "w").withColumn("_place", F.monotonically_increasing_id())
    partition, place = F.shiftright("_place", PLACE_BITS), F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    within = F.floor(place / size) * groups + F.col("group") if groups else F.floor(place / size)
    frame = keep(numbered.withColumn("block", F.shiftleft(partition, PLACE_BITS) + within).drop("_place", "group"))
    points = summarised(frame, grids)
    if groups:
        points.groups = (points.ids & ((1 << PLACE_BITS) - 1)) % groups
    return points


def summarised(frame: DataFrame, grids: list[Grid]) -> Points:
    """Cached points with the summary of every block."""
    dims = len(grids)
    if dims > WIDE:
        got = gathered(frame, grids, lambda points, block: [(0, np.arange(len(block)), block)])
    else:
        summed = frame.groupBy("block").agg(F.count("*").alias("rows"), *won_aggregates(grids)).collect()
        got = [Gathered(0, r["block"], r["rows"], won_of(r, grids)) for r in summed]
    got.sort(key=lambda g: g.label)
    won = [g.won for g in got]
    return Points(
        frame,
        grids,
        ids=np.array([g.label for g in got], dtype=np.int64),
        rows=np.array([g.rows for g in got], dtype=np.int64),
        weights=np.array([x.n for x in won], dtype=np.int64),
        sums=np.array([x.sums for x in won], dtype=np.int64).reshape(-1, dims, grids[0].parts),
        low=np.array([x.low for x in won], dtype=np.float64).reshape(-1, dims),
        high=np.array([x.high for x in won], dtype=np.float64).reshape(-1, dims),
    )


class Gathered(NamedTuple):
    """What some rows of one label of a fit add up to."""

    fit: int
    label: int
    rows: int
    won: Won


#: For points (a column each) and their blocks: fits, the places of the rows that take part and the labels of these.
Labels = Callable[[np.ndarray, np.ndarray], Iterable[tuple[int, np.ndarray, np.ndarray]]]


def gathered(table: DataFrame, grids: list[Grid], labels: Labels) -> list[Gathered]:
    """The sums of ``f0.., w`` by fit and label, added up within the tasks; a label has a row for each task that met it.

    One pass serves many fits or dimensions, for which generated code would become too long.
    """
    dims = len(grids)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], tuple[int, Won]] = {}
        for batch in batches:
            points = np.stack([batch[f"f{i}"].to_numpy() for i in range(dims)])
            w = batch["w"].to_numpy()
            parts = np.stack([p * w for x, grid in zip(points, grids, strict=True) for p in grid.split_values(x)])
            for fit, places, label in labels(points, batch["block"].to_numpy()):
                order = np.argsort(label, kind="stable")
                found, starts, rows = np.unique(label[order], return_index=True, return_counts=True)
                at = places[order]
                n, sums = np.add.reduceat(w[at], starts), np.add.reduceat(parts[:, at], starts, axis=1)
                low, high = (side.reduceat(points[:, at], starts, axis=1) for side in (np.minimum, np.maximum))
                for i, name in enumerate(found.tolist()):
                    won = Won(int(n[i]), sums[:, i], low[:, i], high[:, i])
                    before = held.get((fit, name))
                    held[fit, name] = (int(rows[i]), won) if before is None else (before[0] + int(rows[i]), before[1].add(won))
        rows = [(*key, rows, won.n, won.sums.tolist(), won.low.tolist(), won.high.tolist()) for key, (rows, won) in held.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["fit", "label", "rows", "n", "sums", "low", "high"])

    found = table.mapInArrow(
        gather, "fit long, label long, rows long, n long, sums array<long>, low array<double>, high array<double>"
    )
    return [
        Gathered(r["fit"], r["label"], r["rows"], Won(r["n"], np.array(r["sums"]).reshape(dims, -1), np.array(r["low"]), np.array(r["high"])))
        for r in found.collect()
    ]


def won_aggregates(grids: list[Grid]) -> list[Column]:
    """Aggregates over ``f0.., w`` that :func:`won_of` reads."""
    w = F.col("w")
    out = [F.sum(w).alias("n")]
    for i, grid in enumerate(grids):
        x = F.col(f"f{i}")
        out += [*grid.sums(x, w, f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    return out


def won_of(row, grids: list[Grid]) -> Won:
    sums = [[row[name] for name in g.names(f"s{i}")] for i, g in enumerate(grids)]
    low, high = ([row[f"{side}{i}"] for i in range(len(grids))] for side in ("lo", "hi"))
    return Won(int(row["n"]), np.array(sums, dtype=np.int64), np.array(low), np.array(high))
