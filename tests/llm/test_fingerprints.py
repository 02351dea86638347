"""Fingerprints notice edits and order."""

from __future__ import annotations

from rankmeans.llm import fingerprints


def test_likeness_falls_with_edits_and_order(docs_of, prose):
    words = prose(400).split()
    text = " ".join(words)
    third = " ".join(words[:270] + prose(130).split())
    turned = " ".join(words[200:] + words[:200])
    docs = fingerprints.with_fingerprint(docs_of([(0, text), (1, text), (2, third), (3, prose(400)), (4, turned)]), "text", "row")
    rows = docs.selectExpr("doc_id", "row")
    pairs = rows.filter("doc_id = 0").selectExpr("row as first").join(rows)
    near = {r.doc_id: r.n for r in pairs.select("doc_id", fingerprints.likeness(pairs["first"], pairs["row"]).alias("n")).collect()}
    assert near[0] == near[1] == 1
    assert near[3] < 0.2 < near[2] < 1
    assert near[4] < 1


def test_edited_texts_are_nearer_than_others(docs_of, prose):
    texts = [prose(60).split() for _ in range(1000)]
    edited = [" ".join(t[:40] + texts[k - 1][:20]) for k, t in enumerate(texts)]
    prints = lambda rows, name: fingerprints.with_fingerprint(docs_of(enumerate(rows)), "text", name).select("doc_id", name)
    own, changed = prints([" ".join(t) for t in texts], "own"), prints(edited, "changed")
    other = own.selectExpr("(doc_id + 500) % 1000 as doc_id", "own as other")
    near = fingerprints.likeness
    rows = own.join(changed, "doc_id").join(other, "doc_id")
    nearer = rows.filter(near(rows["own"], rows["changed"]) > near(rows["own"], rows["other"]))
    assert nearer.count() >= 999


def test_odd_texts(docs_of, odd_texts):
    docs = fingerprints.with_fingerprint(docs_of([*enumerate(odd_texts), (None, "a")]), "text", "fp")
    rows = {r.doc_id: fp for r in docs.collect() for fp in [r.fp]}
    assert len(rows) == len(odd_texts) + 1
    assert rows[0] == rows[1] == rows[2]
    assert rows[4] == rows[5]
    assert rows[3] == rows[None]
    assert fingerprints.with_fingerprint(docs_of([(1, "a")]).limit(0), "text", "fp").count() == 0
