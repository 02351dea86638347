"""Benchmark items are found whole or slightly changed, and nothing else is."""

from __future__ import annotations

import pytest

from rankmeans.llm import decontaminate


@pytest.fixture(scope="module")
def items(spark, prose):
    texts = [prose(40), prose(55), prose(12), "only three words", None, ""]
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "item_id long, text string, row string")


def test_finds_planted_items(docs_of, items, prose):
    text = {r.item_id: r.text for r in items.collect()}
    changed = text[1].split()
    changed[20] = "other"
    docs = docs_of([
        (1, f"{prose(100)} {text[0]} {prose(50)}"), (2, text[0].upper().replace(" ", ", ")), (3, f"{prose(30)} {' '.join(changed)}"),
        (4, prose(300)), (5, None), (6, ""), (7, " ".join(text[0].split()[:15]) + " " + prose(60)), (8, text[2]), (9, "only three words"),
        (None, text[0]),
    ])
    found = decontaminate.benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 0), (3, 1), (8, 2), (9, 3), (None, 0)}
    assert {r.doc_id: r.start_word for r in found}[1] == 100
    kept = decontaminate.without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7}


def test_finds_items_at_the_least_similarity(spark, docs_of, prose):
    texts = [prose(50).split() for _ in range(400)]
    items = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "item_id long, text string")
    docs = docs_of((k, " ".join([*t[:25], "other", *t[26:]])) for k, t in enumerate(texts))
    found = decontaminate.benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(400)}


def test_empty_tables(docs_of, items):
    docs = docs_of([(1, "some words that are in no item at all")])
    assert decontaminate.benchmark_passages(docs, items.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(docs.limit(0), items).count() == 0
