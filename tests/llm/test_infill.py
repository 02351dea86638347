"""Fill-in-the-middle outputs equal a plain string version, and texts come back exactly."""

from __future__ import annotations

import hashlib
from dataclasses import replace

import pytest

from rankmeans.llm import infill
from rankmeans.llm.infill import Infill


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    text, h = text or "", sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if n == 0 or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    a, b = sorted([h1 % (n + 1), h2 % (n + 1)])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return (doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")


@pytest.fixture(scope="module")
def pairs(odd_texts, prose):
    marked = ["a <P> inside", "<M>", "almost <P and S> and <", "<<S", "M>" * 9]  # made up to look like marks
    texts = [*odd_texts, *marked, *[prose(k % 37) for k in range(200)]]
    return [(None if k == 5 else k // 2 if k < 20 else k, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("piece", [1000, 32_768])
def test_outputs_equal_strings(docs_of, pairs, piece):
    got = sorted(map(tuple, infill.infill_texts(docs_of(pairs), Infill(piece=piece)).collect()), key=repr)
    want = sorted((plain_version(*p) for p in pairs), key=repr)
    assert got == want
    assert {r[2] for r in want} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("piece", [777, 32_768])
def test_digests_show_the_text_restored(docs_of, pairs, piece):
    rows = infill.infill_digests(docs_of(pairs), Infill(piece=piece)).collect()
    want = [(*plain_version(i, t)[:5], sha(plain_version(i, t)[5]), sha(t or "")) for i, t in pairs]
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_texts_come_back_from_a_table_of_outputs(docs_of, pairs):
    back = infill.restore_texts(infill.infill_texts(docs_of(pairs)), replace(Infill(), piece=50))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(((i, t or "") for i, t in pairs), key=repr)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 100])
def test_marks_are_found_across_pieces(size):
    rule = Infill()
    output = "<S>end<<P>start <<M>mid"
    parts = ["", "", ""]
    for part, text in infill.read_parts("spm", iter([output[i : i + size] for i in range(0, len(output), size)]), rule):
        parts[part] += text
    assert parts == ["start <", "mid", "end<"]


def test_restoring_sorts_again_without_a_shuffle(docs_of):
    pieces = infill.output_pieces(docs_of([(1, "some text"), (2, "more")]))
    assert infill.restored_pieces(pieces).toDebugString().decode().count("ShuffledRDD") == 1


def test_empty_table(docs_of):
    assert infill.infill_digests(docs_of([(1, "a")]).limit(0)).count() == 0
