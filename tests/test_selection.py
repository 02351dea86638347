"""Values at ranks equal those of a full sort, whatever the distribution."""

from __future__ import annotations

import numpy as np
import pytest

from rankmeans.operators import selection


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(8)
    n = 20_000
    return {
        "distinct": rng.permutation(n) * 1.5,
        "one_value_rules": np.where(rng.random(n) < 0.4, 7.25, rng.normal(7.25, 1e-3, n)),
        "few_values": rng.integers(0, 5, n).astype(float),
        "far_tails": np.exp(rng.normal(0, 60, n)) * rng.choice([-1, 1], n),
        "constant": np.full(n, -0.5),
    }


@pytest.mark.parametrize("most", [150, 5000, 1_000_000])
def test_ranks_equal_a_full_sort(spark, columns, monkeypatch, most):
    monkeypatch.setattr(selection, "SORTED_ROWS", most)
    df = spark.createDataFrame(list(zip(*[c.tolist() for c in columns.values()], strict=True)), ", ".join(f"{c} double" for c in columns)).cache()
    ranks = [0, 19_999, 10_000, 3333, 3334, 10_000]
    got = selection.values_at_ranks(df, list(columns), ranks)
    assert got == [np.sort(c)[ranks].tolist() for c in columns.values()]


def test_weights_count_rows_often(spark, columns, monkeypatch):
    """The sketch sees rows and not weights, so its guesses are far off here."""
    monkeypatch.setattr(selection, "SORTED_ROWS", 100)
    x, w = columns["distinct"][:4000], np.where(columns["distinct"][:4000] < 900, 1000, 1)
    df = spark.createDataFrame(list(zip(x.tolist(), w.tolist(), strict=True)), "x double, w int").cache()
    whole = np.repeat(np.sort(x), w[np.argsort(x)])
    ranks = [0, 5000, len(whole) // 2, len(whole) - 1]
    assert selection.values_at_ranks(df, ["x"], ranks, "w") == [whole[ranks].tolist()]


def test_ranks_outside_the_table_fail(spark):
    df = spark.range(5).selectExpr("double(id) AS x")
    for ranks in ([5], [-1]):
        with pytest.raises(ValueError):
            selection.values_at_ranks(df, ["x"], ranks)
    assert selection.values_at_ranks(df, ["x"], []) == [[]]
    with pytest.raises(ValueError):
        selection.values_at_ranks(df.limit(0), ["x"], [0])
