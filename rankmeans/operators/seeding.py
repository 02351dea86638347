"""Section sizes and rank-based starting centroids.

Three seed rules are supported:

* ``one_column``: ``s = n div k``, ``m = ceil(n / s)`` seeds; seed 0 at rank
  ``s div 2`` and seed ``j >= 1`` at rank ``n - (m - j) * s + s div 2``.  This
  gives ``k`` seeds only when ``k`` divides ``n``, otherwise usually ``k + 1``
  with the lowest two close together.
* ``all_columns``: ``m = (n - 1) div s`` seeds at ranks ``j * s + s div 2``,
  each dimension sorted on its own; a single seed at rank ``n div 2`` when
  ``k = 1``.
* ``exact``: exactly ``k`` seeds at ranks ``j * s + s div 2``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES = ("one_column", "all_columns", "exact")


def check_k(n: int, k: int) -> None:
    if n < 1:
        raise ValueError("cannot cluster an empty input")
    if k < 1 or k > n:
        raise ValueError(f"k must lie between 1 and the number of points ({n}); got {k}")


def seed_count(n: int, k: int, rule: str) -> int:
    s = n // k
    if rule == "one_column":
        return -(-n // s)
    if rule == "all_columns":
        return 1 if k == 1 else (n - 1) // s
    if rule == "exact":
        return k
    raise ValueError(f"unknown seed rule {rule!r}")


def seed_ranks(n: int, k: int, rule: str) -> list[int]:
    """0-based ranks of the seeds, in seed order."""
    check_k(n, k)
    s = n // k
    m = seed_count(n, k, rule)
    if rule == "one_column":
        return [s // 2] + [n - (m - j) * s + s // 2 for j in range(1, m)]
    if rule == "all_columns" and k == 1:
        return [n // 2]
    return [j * s + s // 2 for j in range(m)]


def seed_count_expr(n: Column, k: Column, rule: str) -> Column:
    s = F.floor(n / k)
    if rule == "one_column":
        return F.ceil(n / s)
    if rule == "all_columns":
        return F.when(k == 1, F.lit(1)).otherwise(F.floor((n - 1) / s))
    return k


def seed_rank_expr(n: Column, k: Column, j: Column, rule: str) -> Column:
    """Rank of seed ``j`` for a group with ``n`` points, as a column expression."""
    s = F.floor(n / k)
    half = F.floor(s / 2)
    if rule == "one_column":
        m = F.ceil(n / s)
        return F.when(j == 0, half).otherwise(n - (m - j) * s + half)
    if rule == "all_columns":
        return F.when(k == 1, F.floor(n / 2)).otherwise(j * s + half)
    return j * s + half
