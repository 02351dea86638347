"""Importance weights, scores and draws equal a plain version that looks at one feature at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rankmeans.llm import importance
from rankmeans.llm.importance import Importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def buckets(text, rule):
    words = WORD.findall(lower(text))
    runs = [" ".join(words[i : i + n]) for n in range(1, rule.ngrams + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % rule.buckets for r in runs]


def brute(pairs, target, rule):
    corpus, wanted = Counter(), Counter()
    for _, text in pairs:
        corpus.update(buckets(text, rule)[1])
    for text in target:
        wanted.update(buckets(text, rule)[1])
    all_corpus, all_wanted, n = sum(corpus.values()), sum(wanted.values()), rule.buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + n) / ((corpus[b] + 1) * (all_wanted + n))))
    rows, long_enough = [], []
    for k, (i, text) in enumerate(pairs):
        words, found = buckets(text, rule)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{rule.seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None])
        if words >= rule.least_words:
            long_enough.append((-score, i is None, i or 0, k))
    for rank, (*_, k) in enumerate(sorted(long_enough)[: rule.share * len(long_enough) // 100], 1):
        rows[k][4] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("rule", [Importance(), Importance(ngrams=3, buckets=50, share=35, least_words=2)])
def test_draw_equals_plain_version(docs_of, prose, odd_texts, rule):
    texts = [*odd_texts, "A-b C_d\0e", "MiXed É Ünï 9", "y" * 47 + " " + "y" * 48 + " " + "y" * 49, *[prose(k % 60) for k in range(300)]]
    pairs = [(k, t) for k, t in enumerate(texts)] + [(None, prose(30)), (7, prose(25))]
    target = [prose(50), None, "w1 w2 w3 w4 " * 20]
    got = importance.resample(docs_of(pairs), docs_of(list(enumerate(target))), rule)
    assert sorted(map(tuple, got.collect()), key=repr) == brute(pairs, target, rule)


def test_checksums_of_matrices_equal_the_library():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 256, (50, 9), dtype=np.uint8)
    assert importance.matrix_checksums(rows).tolist() == [zlib.crc32(r.tobytes()) for r in rows]


def test_equal_rows_take_a_rank_each(docs_of, prose):
    text = prose(40)
    rows = importance.resample(docs_of([(3, text)] * 40), docs_of([(0, text)]), Importance(share=50)).collect()
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 21))


def test_empty_tables(docs_of):
    none = docs_of([(1, "a")]).limit(0)
    assert importance.resample(none, docs_of([(1, "a b")])).count() == 0
    row = importance.resample(docs_of([(1, "a b")]), none).first()
    assert (row.n_features, row.rank) == (2, None)
