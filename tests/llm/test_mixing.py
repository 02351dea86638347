"""Raked weights meet every margin, and equal rows share one fate."""

from __future__ import annotations

import numpy as np
import pytest

from rankmeans.llm import mixing


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k in range(1500):
        text = "word " * int(rng.integers(10, 400)) + ("12345 " * 40 if k % 5 == 0 else "")
        rows.append((k, text, ["en", "de", "fr"][int(rng.integers(0, 9)) // 4], f"s{int(rng.integers(0, 16)) // 6}"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_margins_meet_targets(corpus):
    mix = mixing.Mix(flatten=0.5, keep=0.3)
    rows = mixing.draw_probabilities(corpus, mix).toPandas()
    mass = rows.n_tokens * rows.probability
    assert len(rows) == 1500
    assert rows.probability.between(0, 1).all()
    for margin in mixing.MARGINS:
        target = rows.groupby(margin).n_tokens.sum() ** 0.5
        share = mass.groupby(rows[margin]).sum() / mass.sum()
        assert (share - target / target.sum()).abs().max() < 0.01
    assert rows.n_tokens[rows.chosen].sum() / rows.n_tokens.sum() == pytest.approx(0.3, abs=0.05)


def test_probabilities_equal_raking_with_arrays(corpus):
    mix = mixing.Mix(flatten=0.6, keep=0.2, tolerance=1e-9)
    rows = mixing.draw_probabilities(corpus, mix).toPandas()
    cells = rows.groupby(list(mixing.MARGINS)).n_tokens.sum()
    table = cells.unstack("topic", fill_value=0).stack().unstack("lang", fill_value=0).stack().astype(float)
    weight = table.copy()
    for _ in range(200):
        for margin in mixing.MARGINS:
            target = table.groupby(margin).sum() ** 0.6
            weight *= (target / target.sum() / weight.groupby(margin).sum()).reindex(weight.index.get_level_values(margin)).to_numpy()
    for cell, got in rows.groupby(list(mixing.MARGINS)).probability.first().items():
        source, lang, topic = cell
        want = min(1.0, weight[source, topic, lang] * 0.2 * table.sum() / cells[cell])
        assert got == pytest.approx(want, rel=1e-5)


def test_the_draw_keeps_the_chosen_documents(corpus):
    chosen = {r.doc_id for r in mixing.draw_probabilities(corpus).filter("chosen").collect()}
    assert {r.doc_id for r in mixing.mixed(corpus).collect()} == chosen


def test_odd_rows(spark, docs_of, odd_texts):
    docs = docs_of([*enumerate(odd_texts), (None, "a"), (3, "a")])
    assert mixing.draw_probabilities(docs).count() == docs.count()
    everything = mixing.mixed(docs, mixing.Mix(flatten=1.0, keep=1.0))
    assert everything.columns == docs.columns
    assert everything.count() == docs.count()
    assert mixing.mixed(docs.limit(0)).count() == 0
