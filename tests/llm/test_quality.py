"""The byte network tells held-out documents apart and never looks at their labels."""

from __future__ import annotations

import pytest

from rankmeans.llm import quality


def test_held_out_accuracy(spark, mid_dir):
    scored = quality.score_documents(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 50
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_odd_texts_without_labels(spark, docs_of, odd_texts):
    docs = docs_of([*enumerate(odd_texts), (None, "a")])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.fit_quality(docs, none) is None
    assert quality.good_documents(docs, none).count() == docs.count()


def test_whole_text_counts(spark, docs_of):
    """Made-up junk: what makes a text bad may stand anywhere in it."""
    good = [(k, f"a quiet walk by the river number {k} " * 8) for k in range(60)]
    bad = [(k + 100, f"$$ win {k} $$ click !!! " * 12) for k in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in good + bad], "doc_id long, quality int, toxic int")
    docs = docs_of(good + bad + [(900, ""), (901, None)])
    net = quality.fit_quality(docs, labels)
    rows = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score("text", net).alias("s")).collect()}
    assert min(rows[i] for i, _ in good) > max(rows[i] for i, _ in bad)
    assert rows[900] == pytest.approx(rows[901])
