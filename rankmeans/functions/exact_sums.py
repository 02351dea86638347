"""Sums of doubles that do not depend on the order of their terms.

Adding doubles rounds after every step, so the same values give other sums in
another order, and Spark merges partial sums in the order in which they arrive.
Here each value is cut into whole numbers on a fixed grid: its leading bits, the
next ones and so on.  Sums of whole numbers are exact in any order.  The grid
depends only on the largest value and the number of points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits below the largest value that a grid keeps at least; a double has 53.
KEPT_BITS = 62
#: Exponents that a grid may have, so that scaling neither overflows nor vanishes.
LEAST_EXPONENT, MOST_PART_BITS = -900, 50


@dataclass(frozen=True)
class Grid:
    """Whole-number parts of ``bits`` bits each for values below ``2 ** exponent``."""

    exponent: int
    bits: int

    @property
    def parts(self) -> int:
        return -(-KEPT_BITS // self.bits)

    def split(self, x: Column) -> list[Column]:
        """The parts of a column as longs, the leading one first; the last part is rounded."""
        rest = x * F.lit(math.ldexp(1.0, self.bits - self.exponent))
        out = []
        for _ in range(self.parts):
            whole = F.rint(rest)
            out.append(whole.cast("long"))
            rest = (rest - whole) * F.lit(math.ldexp(1.0, self.bits))
        return out

    def split_values(self, x: np.ndarray) -> list[np.ndarray]:
        """The same parts of an array."""
        rest = x * math.ldexp(1.0, self.bits - self.exponent)
        out = []
        for _ in range(self.parts):
            whole = np.rint(rest)
            out.append(whole.astype(np.int64))
            rest = (rest - whole) * math.ldexp(1.0, self.bits)
        return out

    def sums(self, x: Column, weight: Column, name: str) -> list[Column]:
        """Aggregates that :meth:`total` and :meth:`mean` read, named ``name_0`` and so on."""
        return [F.sum(p * weight).alias(f"{name}_{j}") for j, p in enumerate(self.split(x))]

    def names(self, name: str) -> list[str]:
        return [f"{name}_{j}" for j in range(self.parts)]

    def total(self, sums: Sequence[int]) -> Fraction:
        whole = 0
        for s in sums:
            whole = (whole << self.bits) + int(s)
        return Fraction(whole) * Fraction(2) ** (self.exponent - self.bits * self.parts)

    def mean(self, sums: Sequence[int], n: int) -> float:
        """The sum over ``n``, rounded once."""
        return float(self.total(sums) / n)

    def mean_column(self, name: str, n: Column) -> Column:
        """The same within Spark, rounded in a fixed order."""
        out = F.lit(0.0)
        for j in reversed(range(self.parts)):
            out = out + F.col(f"{name}_{j}") * F.lit(math.ldexp(1.0, self.exponent - self.bits * (j + 1)))
        return out / n


def grid_for(largest: float | None, n: int) -> Grid:
    """The grid for ``n`` values of at most ``largest`` in size; sums of its parts fit in a long."""
    exponent = math.frexp(largest or 1.0)[1]
    return Grid(max(exponent, LEAST_EXPONENT), max(1, min(MOST_PART_BITS, 61 - int(n).bit_length())))
