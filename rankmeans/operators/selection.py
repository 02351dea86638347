"""Exact values at ranks of large columns, by narrowing down instead of sorting.

A quantile sketch of each column tells roughly where a wanted rank lies.  One
pass then counts exactly how many rows fall between the sketch's guesses, and
the rank's own stretch is kept.  Once a stretch has few rows, or a single value,
only that stretch is sorted.  A poor guess costs another pass, never the answer.
All columns are narrowed together, so the number of passes does not grow with
their number or with that of the ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a stretch that are sorted in one task.
SORTED_ROWS = 1_000_000
#: Size of a sketch, and how far from a rank its neighbours are guessed: about twice the sketch's error.
SKETCH_SIZE, MARGIN = 2000, 0.003


@dataclass
class Stretch:
    """Values above ``low`` up to ``high`` of a column: how much lies below them, their weight, rows and wanted ranks."""

    dim: int
    low: float
    high: float
    below: int
    weight: int
    rows: int
    ranks: list[int]

    def holds(self, x: Column) -> Column:
        return (x > F.lit(self.low)) & (x <= F.lit(self.high))

    def is_one_value(self) -> bool:
        return self.low == math.nextafter(self.high, -math.inf)

    def guesses(self) -> list[float]:
        """Shares of the stretch around each wanted rank."""
        at = [(r - self.below + 0.5) / self.weight for r in self.ranks]
        return sorted({min(1.0, max(0.0, p + d)) for p in at for d in (-MARGIN, MARGIN)})


def _column(dim: int) -> Column:
    return F.col(f"x{dim}")


def _part_of(x: Column, cuts: list[float], first: int = 0) -> Column:
    """How many cuts lie below a value, by halving the cuts."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(x <= F.lit(cuts[middle]), _part_of(x, cuts[:middle], first)).otherwise(
        _part_of(x, cuts[middle + 1 :], first + middle + 1)
    )


def _narrowed(table: DataFrame, wide: list[Stretch]) -> Iterator[Stretch]:
    """Cut every stretch around its ranks and keep the parts that hold one."""
    sketches = table.agg(*[
        F.kll_sketch_agg_double(F.when(s.holds(_column(s.dim)), _column(s.dim)), F.lit(SKETCH_SIZE)).alias(f"k{i}") for i, s in enumerate(wide)
    ])
    guessed = sketches.select(*[F.kll_sketch_get_quantile_double(f"k{i}", F.array(*map(F.lit, s.guesses()))) for i, s in enumerate(wide)]).first()
    places, cuts = [], []
    for i, (s, values) in enumerate(zip(wide, guessed, strict=True)):
        # A cut right below each guess sets a frequent value apart from the others.
        inner = sorted({c for v in values for c in (math.nextafter(v, -math.inf), v) if s.low < c < s.high})
        cuts.append([s.low, *inner, s.high])
        part = F.when(s.holds(_column(s.dim)), _part_of(_column(s.dim), inner))
        places.append(F.struct(F.lit(i).alias("stretch"), part.alias("part")))
    counts = table.select("w", F.explode(F.array(*places)).alias("at")).where("at.part IS NOT NULL")
    found = {(r.stretch, r.part): r for r in counts.groupBy("at.stretch", "at.part").agg(F.sum("w").alias("n"), F.count("*").alias("rows")).collect()}
    for i, s in enumerate(wide):
        below = s.below
        for part, (low, high) in enumerate(zip(cuts[i][:-1], cuts[i][1:], strict=True)):
            got = found.get((i, part))
            if got is not None:
                ranks = [r for r in s.ranks if below <= r < below + got.n]
                if ranks:
                    yield Stretch(s.dim, low, high, below, got.n, got["rows"], ranks)
                below += got.n


def values_at_ranks(table: DataFrame, cols: Sequence[str | Column], ranks: Sequence[int], weight: str | None = None) -> list[list[float]]:
    """For every column the values at 0-based ``ranks`` of its ascending order, repeats counted.

    Values must be finite numbers.  ``weight`` tells how often a row counts.  Ranks
    outside the table raise ``ValueError``.  ``table`` is read several times, so it
    should be cached or cheap.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    table = table.select(*[(F.col(c) if isinstance(c, str) else c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)], w.alias("w"))
    size = table.agg(F.sum("w").alias("n"), F.count("*").alias("rows")).first()
    if ranks and not 0 <= min(ranks) <= max(ranks) < (size.n or 0):
        raise ValueError(f"ranks must lie between 0 and {(size.n or 0) - 1}")
    stretches = [Stretch(d, -math.inf, math.inf, 0, size.n, size["rows"], sorted(set(ranks))) for d in range(len(cols)) if ranks]
    settled: list[Stretch] = []
    while wide := [s for s in stretches if s.rows > SORTED_ROWS and not s.is_one_value()]:
        settled += [s for s in stretches if s not in wide]
        stretches = list(_narrowed(table, wide))
    settled += stretches
    found = {(s.dim, r): s.high for s in settled if s.is_one_value() for r in s.ranks}
    rest = [s for s in settled if not s.is_one_value()]
    if rest:
        found |= _sorted_values(table, rest)
    return [[found[d, r] for r in ranks] for d in range(len(cols))]


def _stretch_of(x: Column, stretches: list[tuple[int, Stretch]]) -> Column:
    """The number of the stretch that holds a value, by halving the stretches of its column; null if none does."""
    if len(stretches) == 1:
        return F.when(stretches[0][1].holds(x), F.lit(stretches[0][0]))
    middle = len(stretches) // 2
    low, high = stretches[:middle], stretches[middle:]
    return F.when(x <= F.lit(low[-1][1].high), _stretch_of(x, low)).otherwise(_stretch_of(x, high))


def _sorted_values(table: DataFrame, stretches: list[Stretch]) -> dict[tuple[int, int], float]:
    """Sort each stretch on its own and pick its ranks."""
    of_dim = {s.dim: [(i, t) for i, t in enumerate(stretches) if t.dim == s.dim] for s in stretches}
    places = [F.struct(_stretch_of(_column(d), own).alias("stretch"), _column(d).alias("value")) for d, own in of_dim.items()]
    inside = table.select("w", F.explode(F.array(*places)).alias("e")).where("e.stretch IS NOT NULL")
    counts = inside.groupBy("e.stretch", "e.value").agg(F.sum("w").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("stretch").orderBy("value"))
    wanted = table.sparkSession.createDataFrame(
        [(i, r - s.below, r) for i, s in enumerate(stretches) for r in s.ranks], "stretch int, place long, rank long"
    )
    picked = counts.withColumn("upto", upto).join(F.broadcast(wanted), "stretch").where("place < upto AND place >= upto - n")
    return {(stretches[r.stretch].dim, r["rank"]): r.value for r in picked.select("stretch", "rank", "value").collect()}
