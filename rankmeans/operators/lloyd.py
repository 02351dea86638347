"""Lloyd's algorithm over a DataFrame, with rank seeds and the project's rules.

One fit keeps its ``m`` centroids on the driver (they are tiny) and inlines
them as literals, so each round is one narrow assignment projection inside
generated code followed by one partial-plus-final hash aggregate that shuffles
at most ``m`` rows per task.  Each round is one action returning ``m`` rows;
every round is planned afresh from the cached points, so lineage never grows.
Points lie in blocks, and a round reads only those that a border between
clusters runs through (:mod:`rankmeans.operators.blocks`).  Sums are exact, so
centroids are equal to the last bit however the points are spread over tasks.

Rules that differ from textbook k-means, all kept on purpose:

* ties go to the highest ``cluster_id``;
* a centroid that wins no point disappears for good (equal seeds merge);
* the number of seeds follows the seed rule and is often not ``k``;
* rounds repeat, at least one, until no centroid moves (relative ``tol``).

Equal points are collapsed into one weighted point before the loop when that
pays (always for one dimension, where the value table is also what the seed
ranks are read from), so later rounds scan distinct values, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.functions.exact_sums import Grid, grid_for
from rankmeans.functions.nearest import UNROLL_LIMIT, nearest, nearest_ids
from rankmeans.operators import seeding
from rankmeans.operators.blocks import WIDE, Points, Won, gathered, in_blocks, unsorted, won_aggregates, won_of
from rankmeans.operators.selection import values_at_ranks
from rankmeans.session import keep

DEFAULT_TOL = 1e-9

# Rows per task of a cached point table: a round over a few thousand distinct
# values is not split into many tiny tasks, and a huge table not into huge ones.
ROWS_PER_TASK = 25_000
MOST_ROWS_PER_TASK = 2_000_000

# Shared-point fits measured in one pass hold at most this many centroids in
# total, so the per-row expression stays small; more fits take more passes.
CENTROIDS_PER_PASS = 512


@dataclass
class Cluster:
    cluster_id: int
    centroid: list[float]
    n_members: int
    min_value: list[float]
    max_value: list[float]


@dataclass
class FitResult:
    """Outcome of one fit: final clusters, seeds, per-round history."""

    dims: int
    n_points: int
    seeds: list[tuple[int, list[float]]]
    seed_ranks: list[int] | None
    clusters: list[Cluster]
    rounds: int
    converged: bool
    history: list[list[Cluster]] = field(default_factory=list)
    rows_read: list[int] = field(default_factory=list)

    def centroids(self) -> list[tuple[int, list[float]]]:
        return [(c.cluster_id, c.centroid) for c in self.clusters]

    def label(self, df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
        """Add ``cluster_id`` and ``distance`` of the nearest final centroid to every row."""
        return label(df, cols, self.centroids())

    def scalar_rows(self) -> list[tuple]:
        return [
            (c.cluster_id, c.centroid[0], c.n_members, c.min_value[0], c.max_value[0])
            for c in self.clusters
        ]

    def vector_rows(self) -> list[tuple]:
        return [(c.cluster_id, list(c.centroid), c.n_members) for c in self.clusters]

    def scalar_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.scalar_rows(),
            "cluster_id int, centroid double, n_members bigint, min_value double, max_value double",
        )

    def vector_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.vector_rows(), "cluster_id int, centroid array<double>, n_members bigint")


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def label(df: DataFrame, cols: Sequence[str | Column], centroids: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` of the nearest centroid, ties to the highest id."""
    near = nearest([c.cast("double") for c in _cols(cols)], centroids)
    return (
        df.withColumn("_near", near)
        .withColumn("cluster_id", (-F.col("_near.nid")).cast("int"))
        .withColumn("distance", F.col("_near.d"))
        .drop("_near")
    )


def _bad_value(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))


def _moved(old: Sequence[float], new: Sequence[float], tol: float) -> bool:
    return any(abs(a - b) > tol * max(abs(a), abs(b)) for a, b in zip(old, new))


def changed(old: Sequence[tuple[int, Sequence[float]]], new: Sequence[Cluster], tol: float) -> bool:
    """True unless the same clusters survive and no centroid coordinate moved."""
    before = dict(old)
    if set(before) != {c.cluster_id for c in new}:
        return True
    return any(_moved(before[c.cluster_id], c.centroid, tol) for c in new)


def _check_init(init: Sequence[tuple[int, Sequence[float]]], dims: int) -> list[tuple[int, list[float]]]:
    out = []
    for cid, coords in init:
        coords = [float(v) for v in coords]
        if len(coords) != dims:
            raise ValueError(f"seed {cid} has {len(coords)} coordinates, expected {dims}")
        if not all(math.isfinite(v) for v in coords):
            raise ValueError(f"seed {cid} has a non-finite coordinate")
        out.append((int(cid), coords))
    if not out:
        raise ValueError("no initial centroids given")
    return sorted(out)


def _checked(facts, dims: int) -> tuple[int, list[float], list[Grid]]:
    """Point count, widths and sum grids of the dimensions; fails on points that cannot be clustered."""
    if facts["bad"]:
        raise ValueError(f"{facts['bad']} points have a null, NaN or infinite coordinate")
    n = int(facts["n"] or 0)
    ranges = [(facts[f"lo{i}"] or 0.0, facts[f"hi{i}"] or 0.0) for i in range(dims)]
    return n, [hi - lo for lo, hi in ranges], [grid_for(max(abs(lo), abs(hi)), n) for lo, hi in ranges]


def prepare_points(
    data: DataFrame, cols: Sequence[str | Column], weight: str | None = None, collapse: bool | str = "auto", sort: bool = True
) -> tuple[Points, int, int]:
    """Project, validate and cache the points as ``f0..``, ``w`` in blocks.

    Returns the cached table, the point count ``n`` (weights summed) and the
    number of rows before equal points were collapsed into one.  A null, NaN or
    infinite coordinate fails.  For a round or two, ``sort=False`` spares the
    sorting into blocks; centroids are the same.  Unless equal points are collapsed,
    ``data`` is then read again for each round, so it should be stored or cheap.
    """
    cs = _cols(cols)
    dims = len(cs)
    fcols = [f"f{i}" for i in range(dims)]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pts = data.select(*[c.cast("double").alias(f) for c, f in zip(cs, fcols)], w.alias("w"))
    merged = lambda df: df.groupBy(*fcols).agg(F.sum("w").alias("w"))
    bad = F.lit(False)
    for f in fcols:
        bad = bad | _bad_value(F.col(f))
    facts = [F.sum("w").alias("n"), F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad")]
    facts += [agg(f).alias(f"{side}{i}") for i, f in enumerate(fcols) for side, agg in (("lo", F.min), ("hi", F.max))]
    undecided = collapse == "auto" and dims > 1
    if undecided:
        facts.append(F.approx_count_distinct(F.xxhash64(*fcols)).alias("distinct"))
    sort = sort or dims > WIDE
    raw = pts if undecided or not collapse else merged(pts)
    if sort or collapse:
        # Cached first, so that work upstream (parsing, de-duplication) runs once.
        raw = keep(raw)
    returned = False
    try:
        got = raw.agg(*facts).first()
        n, spreads, grids = _checked(got, dims)
        rows = int(got["rows"])
        repeated = undecided and got["distinct"] < 0.5 * rows
        held = int(got["distinct"]) if repeated else rows
        table = merged(raw) if repeated else raw
        if not sort:
            returned = table is raw
            return unsorted(raw if returned else keep(table), grids, held), n, rows
        return in_blocks(table, spreads, grids, held, _tasks(data.sparkSession, held)), n, rows
    finally:
        if not returned:
            raw.unpersist()


def _tasks(spark: SparkSession, rows: int) -> int:
    """Tasks for a cached table of points."""
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(-(-rows // ROWS_PER_TASK), max(shuffled, rows // MOST_ROWS_PER_TASK)))


def prepare_groups(data: DataFrame, dims: int, groups: int) -> Points:
    """Cache the points ``f0.., w`` of many fits in blocks; ``group`` numbers the fits from 0 on.

    ``data`` is read twice, so it should be cached.  A null, NaN or infinite coordinate fails.
    """
    fcols = [f"f{i}" for i in range(dims)]
    bad = reduce(or_, [_bad_value(F.col(f)) for f in fcols])
    ends = [agg(f).alias(f"{side}{i}") for i, f in enumerate(fcols) for side, agg in (("lo", F.min), ("hi", F.max))]
    facts = data.agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad"), *ends).first()
    _, spreads, grids = _checked(facts, dims)
    rows = int(facts["rows"])
    return in_blocks(data.select(*fcols, "w", "group"), spreads, grids, rows, _tasks(data.sparkSession, rows), groups)


def rank_seeds(points: Points, dims: int, n: int, k: int, rule: str) -> tuple[list[int], list[tuple[int, list[float]]]]:
    """Seeds by the rank rule, each dimension sorted on its own, duplicates kept."""
    ranks = seeding.seed_ranks(n, k, rule)
    values = values_at_ranks(points.frame, [f"f{i}" for i in range(dims)], ranks, "w")
    return ranks, [(j, list(c)) for j, c in enumerate(zip(*values, strict=True))]


def round_query(
    points: Points, dims: int, centroids: Sequence[tuple[int, Sequence[float]]], blocks: Column | None = None
) -> DataFrame:
    """The per-cluster sums of one round: assignment projection plus partial/final aggregate."""
    fcols = [F.col(f"f{i}") for i in range(dims)]
    table = points.frame if blocks is None else points.frame.where(blocks)
    assigned = table.select((-nearest(fcols, centroids)["nid"]).cast("int").alias("cluster_id"), *fcols, "w")
    return assigned.groupBy("cluster_id").agg(*won_aggregates(points.grids))


def _cluster(cluster_id: int, won: Won, grids: Sequence[Grid]) -> Cluster:
    centroid = [g.mean(s, won.n) for g, s in zip(grids, won.sums, strict=True)]
    return Cluster(int(cluster_id), centroid, won.n, won.low.tolist(), won.high.tolist())


def _gather(won: dict[int, Won], cluster_id: int, new: Won) -> None:
    won[cluster_id] = won[cluster_id].add(new) if cluster_id in won else new


def lloyd_round(points: Points, dims: int, centroids: Sequence[tuple[int, Sequence[float]]]) -> list[Cluster]:
    """One assignment plus one centroid update; at most one action returning ``m`` rows."""
    if dims > WIDE and len(centroids) <= UNROLL_LIMIT:
        return rounds_in_tasks(points, {0: centroids})[0]
    won, blocks, rows = points.settled(centroids)
    points.read.append(rows)
    if blocks is not None:
        for r in round_query(points, dims, centroids, blocks).collect():
            _gather(won, r["cluster_id"], won_of(r, points.grids))
    return [_cluster(cid, won[cid], points.grids) for cid in sorted(won)]


def rounds_in_tasks(points: Points, fits: dict[int, Sequence[tuple[int, Sequence[float]]]]) -> dict[int, list[Cluster]]:
    """One round of several fits, or of wide points; each fit looks only at blocks that a border between its clusters runs through."""
    shares = {fid: points.shares(centroids, fid) for fid, centroids in fits.items()}
    left = {fid: blocks for fid, (_, blocks) in shares.items() if blocks.any()}
    points.read.append(sum(int(points.rows[blocks].sum()) for blocks in left.values()))
    if left:
        ids, places = points.ids, {fid: dict(fits[fid]) for fid in left}

        def labels(x: np.ndarray, block: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            at = np.searchsorted(ids, block)
            for fid, blocks in left.items():
                rows = np.flatnonzero(blocks[at])
                if len(rows):
                    yield fid, rows, nearest_ids(x[:, rows], places[fid])

        table = points.frame.where(points.named(np.any(list(left.values()), axis=0)))
        for g in gathered(table, points.grids, labels):
            _gather(shares[g.fit][0], g.label, g.won)
    return {fid: [_cluster(cid, won[cid], points.grids) for cid in sorted(won)] for fid, (won, _) in shares.items()}


def iterate(
    points: Points,
    dims: int,
    start: Sequence[tuple[int, Sequence[float]]],
    max_iter: int | None = None,
    tol: float = DEFAULT_TOL,
    on_round=None,
    first_round: int = 1,
) -> tuple[list[Cluster], int, bool, list[list[Cluster]]]:
    """Run rounds from ``start`` until convergence or ``max_iter`` rounds in total.

    ``on_round(round_no, clusters)`` is called after each completed round, e.g.
    to persist restart state.  Returns final clusters, rounds run (counting from
    ``first_round``), whether the last round changed nothing, and the history.
    """
    cents = list(start)
    history: list[list[Cluster]] = []
    rnd = first_round - 1
    while True:
        rnd += 1
        new = lloyd_round(points, dims, cents)
        history.append(new)
        moved = changed(cents, new, tol)
        cents = [(c.cluster_id, c.centroid) for c in new]
        if on_round is not None:
            on_round(rnd, new, not moved)
        if not moved:
            return new, rnd, True, history
        if max_iter is not None and rnd >= max_iter:
            return new, rnd, False, history


def fit_points(
    data: DataFrame,
    cols: Sequence[str | Column],
    k: int | None = 3,
    rule: str = "one_column",
    weight: str | None = None,
    init: Sequence[tuple[int, Sequence[float]]] | None = None,
    max_iter: int | None = None,
    tol: float = DEFAULT_TOL,
    collapse: bool | str = "auto",
) -> FitResult:
    """Fit k-means on the given columns of ``data``.

    One column uses absolute distance, several use Euclidean distance.  Seeds
    come from ``init`` (cluster ids as given) or from the rank ``rule``.
    """
    dims = len(cols)
    points, n, _ = prepare_points(data, cols, weight, collapse)
    try:
        if init is not None:
            if n < 1:
                raise ValueError("cannot cluster an empty input")
            seeds, ranks = _check_init(init, dims), None
        else:
            ranks, seeds = rank_seeds(points, dims, n, int(k), rule)
        clusters, rounds, converged, history = iterate(points, dims, seeds, max_iter, tol)
    finally:
        points.unpersist()
    return FitResult(dims, n, seeds, ranks, clusters, rounds, converged, history, points.read)


def fit_scalar(data: DataFrame, col: str | Column = "x", k: int = 3, **kw) -> FitResult:
    """One-column job: absolute distance, ``one_column`` seed rule by default."""
    kw.setdefault("rule", "one_column")
    return fit_points(data, [col], k, **kw)


def fit_vectors(data: DataFrame, cols: Sequence[str | Column], k: int = 3, **kw) -> FitResult:
    """All-columns job: Euclidean distance, ``all_columns`` seed rule by default."""
    kw.setdefault("rule", "all_columns")
    return fit_points(data, cols, k, **kw)


def rank_seeds_many(
    points: Points, dims: int, n: int, specs: dict[int, tuple[int, str]]
) -> dict[int, list[tuple[int, list[float]]]]:
    """Rank seeds for several ``fit_id -> (k, rule)`` on one point table, all ranks looked up together."""
    ranks = {fid: seeding.seed_ranks(n, k, rule) for fid, (k, rule) in specs.items()}
    wanted = sorted({r for of_fit in ranks.values() for r in of_fit})
    at = dict(zip(wanted, zip(*values_at_ranks(points.frame, [f"f{i}" for i in range(dims)], wanted, "w"), strict=True), strict=True))
    return {fid: [(j, list(at[r])) for j, r in enumerate(of_fit)] for fid, of_fit in ranks.items()}


def iterate_many(
    points: Points,
    dims: int,
    starts: dict[int, Sequence[tuple[int, Sequence[float]]]],
    max_iter: int | None = None,
    tol: float = DEFAULT_TOL,
) -> dict[int, tuple[list[Cluster], int, bool]]:
    """Run several fits over the same cached points together.

    All fits share every scan, and each round is a single action; only fits of
    very many centroids have rounds of their own.  A fit that stops moving
    leaves the scans.  When the points are in groups, a fit has those of its number.
    """
    cents = {fid: list(s) for fid, s in starts.items()}
    done: dict[int, tuple[list[Cluster], int, bool]] = {}
    rnd = 0
    while len(done) < len(cents):
        rnd += 1
        active = [fid for fid in cents if fid not in done]
        new = {fid: lloyd_round(points, dims, cents[fid]) for fid in active if len(cents[fid]) > UNROLL_LIMIT and points.groups is None}
        new |= rounds_in_tasks(points, {fid: cents[fid] for fid in active if fid not in new})
        for fid in active:
            moved = changed(cents[fid], new[fid], tol)
            cents[fid] = [(c.cluster_id, c.centroid) for c in new[fid]]
            if not moved:
                done[fid] = (new[fid], rnd, True)
            elif max_iter is not None and rnd >= max_iter:
                done[fid] = (new[fid], rnd, False)
    return done


def _passes(active: list[int], cents: dict[int, list]) -> list[list[int]]:
    """Split fits into passes holding at most ``CENTROIDS_PER_PASS`` centroids (one fit at least)."""
    out, cur, size = [], [], 0
    for fid in active:
        m = len(cents[fid])
        if cur and size + m > CENTROIDS_PER_PASS:
            out.append(cur)
            cur, size = [], 0
        cur.append(fid)
        size += m
    if cur:
        out.append(cur)
    return out


def squared_error_many(points: Points, dims: int, fits: dict[int, Sequence[tuple[int, Sequence[float]]]]) -> dict[int, float]:
    """Sum over points of the squared distance to the nearest centroid, for several fits in one pass."""
    fcols = [F.col(f"f{i}") for i in range(dims)]
    out: dict[int, float] = {}
    for part in _passes(list(fits), {fid: list(c) for fid, c in fits.items()}):
        dists = points.frame.select(*[nearest(fcols, fits[fid])["d"].alias(f"_d{fid}") for fid in part], "w")
        per = F.array(*[F.struct(F.lit(fid).alias("fit_id"), F.col(f"_d{fid}").alias("d")) for fid in part])
        rows = (
            dists.select(F.explode(per).alias("_p"), "w")
            .groupBy("_p.fit_id")
            .agg(F.sum(F.col("_p.d") * F.col("_p.d") * F.col("w")).alias("sse"))
            .collect()
        )
        out.update({r["fit_id"]: float(r["sse"]) for r in rows})
    return out
