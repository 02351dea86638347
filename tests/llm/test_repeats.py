"""Cutting repeated passages equals looking up every 50-byte string."""

from __future__ import annotations

import hashlib

from rankmeans.llm import repeats


def brute(pairs):
    starts: dict[bytes, int] = {}
    for i, text in pairs:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            starts[raw[k : k + 50]] = min(i, starts.get(raw[k : k + 50], i))
    out = []
    for i, text in pairs:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if starts[raw[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(raw, gone, strict=True) if not g)
        runs = sum(1 for part in bytes(gone).split(b"\0") if part)
        out.append((i, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_cut_equals_lookup(docs_of, prose, odd_texts):
    shared, fifty = prose(40), "0123456789" * 5
    texts = [
        *odd_texts, shared, "before " + shared + " after", prose(30) + shared[10:200] + prose(30) + shared[:120], shared,
        "q" + fifty + "r", "s" + fifty + "t", "u" + fifty[:49] + "v", "=" * 300, "=" * 80 + prose(5), "é" * 70, "xé" + "é" * 40,
    ]
    pairs = [((7 * k) % 101, t) for k, t in enumerate(texts)] + [(0, "another text of an id that is there already " * 2)]
    assert sorted(map(tuple, repeats.with_repeats_cut(docs_of(pairs)).collect())) == brute(pairs)


def test_batches_do_not_matter(spark, docs_of, prose):
    """A common passage is recognised across batches of any size."""
    shared = prose(30)
    docs = docs_of([(k, f"{prose(5)} {shared} {prose(5)}") for k in range(60)])
    whole = sorted(map(tuple, repeats.with_repeats_cut(docs).collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(map(tuple, repeats.with_repeats_cut(docs).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r[2] for r in whole][0] == 0
    assert all(r[2] >= len(shared) for r in whole[1:])


def test_null_ids_and_empty_table(docs_of):
    text = "a passage of more than fifty bytes that two rows have in common"
    rows = {r.doc_id: r.n_removed for r in repeats.with_repeats_cut(docs_of([(4, text), (None, text)])).collect()}
    assert rows == {4: 0, None: len(text)}
    assert repeats.with_repeats_cut(docs_of([(1, "a")]).limit(0)).count() == 0
