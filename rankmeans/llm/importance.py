"""Draw documents that look like a target set, by hashed n-gram importance weights.

Words and their runs fall into buckets by a checksum.  The buckets' shares in the
corpus and in the target set give each bucket a gain, a document's weight is the
mean gain of its features, and noise drawn from its id turns the best scores
into a sample without replacement (the Gumbel top-k rule).

The checksums of a batch are taken together.  Its distinct features are grouped
by length into byte matrices, and one table lookup per column moves the CRC-32
of every row on by one byte; the results go back to all places of each feature.

Null texts hold no features and weigh 0.  Rows of equal id and text score alike
and each take a rank.  A null id is drawn for as an empty one and comes last among equal scores.  Without target
texts or documents all counts are zero, and the rules hold as they stand.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.llm.common import read_table, saved
from rankmeans.llm.words import portions

#: What each byte becomes in words: digits, letters (A-Z in lower case) and all bytes of other scripts stay, the rest parts words.
WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], dtype=np.uint8
)
#: Longer features are rare, and too many lengths would make matrices of single rows; they take the same checksum one by one.
MATRIX_BYTES = 48
#: Bytes of features that are gathered at a time.
BYTES_AT_ONCE = 2_000_000


def crc_table() -> np.ndarray:
    """CRC-32 of every byte, from its reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = crc_table()


@dataclass(frozen=True)
class Importance:
    """``ngrams``: longest run of words that is a feature.  ``share``: per cent of the documents of ``least_words`` or more to draw."""

    ngrams: int = 1
    buckets: int = 10_000
    share: int = 10
    least_words: int = 20
    seed: int = 2024


def matrix_checksums(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a byte matrix, all rows moved on column by column."""
    crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
    return ~crc


def checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of the features that begin at ``starts`` in ``data``; each distinct one is taken once."""
    ends = np.cumsum(sizes)
    gathered = data[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)]
    offsets = np.r_[0, ends].astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(gathered)]).dictionary_encode()
    _, offset_buffer, bytes_buffer = found.dictionary.buffers()
    n = len(found.dictionary)
    firsts = np.frombuffer(offset_buffer, dtype=np.int64, count=n + 1)
    distinct = np.frombuffer(bytes_buffer, dtype=np.uint8)
    lengths = np.diff(firsts)
    out = np.zeros(n, dtype=np.uint32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        if length <= MATRIX_BYTES:
            out[rows] = matrix_checksums(distinct[firsts[rows][:, None] + np.arange(length)])
        else:
            out[rows] = [zlib.crc32(distinct[firsts[r] : firsts[r + 1]]) for r in rows]
    return out[found.indices.to_numpy(zero_copy_only=False)]


def word_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, each followed by one space, in one byte array; where each word starts in it, and whose it is."""
    data = WORD_BYTES[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    inside = data != 0
    last = np.r_[False, inside[:-1]] & ~inside  # the first byte behind a word
    owners = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), np.flatnonzero(last), "right")
    data[last] = 32
    data = data[inside | last]
    return data, np.r_[0, np.flatnonzero(data == 32) + 1], owners


def features(texts: list[bytes], rule: Importance) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the texts' features, and the text of each, in portions of bounded size."""
    data, starts, owner = word_places(texts)
    for n in range(1, rule.ngrams + 1):
        if len(owner) < n:
            return
        first, sizes = starts[: len(owner) - n + 1], starts[n:] - starts[: len(owner) - n + 1] - 1
        whole = owner[: len(first)] == owner[n - 1 :]
        first, sizes, of = first[whole], sizes[whole], owner[: len(whole)][whole]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE)) + 1
        for at, end in zip(np.r_[0, cuts], np.r_[cuts, len(first)], strict=True):
            if end > at:
                yield checksums(data, first[at:end], sizes[at:end]) % np.uint32(rule.buckets), of[at:end]


def _raw(column: pa.Array) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in column.cast(pa.large_binary())]


def bucket_counts(texts: DataFrame, rule: Importance) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task sends a row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rule.buckets, dtype=np.int64)
        for batch in batches:
            raw = _raw(batch.column(0))
            for a, b in portions(raw):
                for buckets, _ in features(raw[a:b], rule):
                    total += np.bincount(buckets, minlength=rule.buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(rule.buckets, dtype=np.int64)
    for r in rows:
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target set and in the corpus."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = lambda s, t: ((t + 1.0) * (all_corpus + n)) / ((s + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(ratio(float(s), float(t)))) for s, t in zip(corpus, target, strict=True)], dtype=np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Thousandths of a Gumbel variate drawn from the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def document_scores(docs: DataFrame, gain: np.ndarray, rule: Importance = Importance()) -> DataFrame:
    """``doc_id, n_features, weight, score, n_words`` of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _raw(batch.column(1))
            n, total, words = (np.zeros(len(raw), dtype=np.int64) for _ in range(3))
            for a, b in portions(raw):
                for buckets, owner in features(raw[a:b], rule):
                    n[a:b] += np.bincount(owner, minlength=b - a)
                    # Sums stay below 2**53, so counting in doubles is exact.
                    total[a:b] += np.bincount(owner, gain[buckets], b - a).astype(np.int64)
                words[a:b] = np.bincount(word_places(raw[a:b])[2], minlength=b - a) if rule.ngrams > 1 else n[a:b]
            weight = np.where(n > 0, total // np.maximum(n, 1), 0)
            scores = weight + np.array([noise(i, rule.seed) for i in batch.column(0).to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, pa.int64()) for x in (n, weight, scores, words)]],
                ["doc_id", "n_features", "weight", "score", "n_words"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_features long, weight long, score long, n_words long")


def ranked(scored: DataFrame, rule: Importance = Importance()) -> DataFrame:
    """Number the drawn rows by falling score, then id; ``rank`` is null for all others.

    Scores are whole numbers in a narrow range, so their counts are a small table.  It
    tells how many rows lie above each score, and only rows of equal score are ever
    sorted together.
    """
    counts = scored.filter(F.col("n_words") >= rule.least_words).groupBy("score").count().collect()
    draw = sum(r["count"] for r in counts) * rule.share // 100
    above, seen = [], 0
    for r in sorted(counts, key=lambda r: -r["score"]):
        if seen < draw:
            above.append((r["score"], seen))
            seen += r["count"]
    above = scored.sparkSession.createDataFrame(above, "score long, above long")
    eligible = F.col("n_words") >= rule.least_words
    lowest = above.agg(F.min("score")).first()[0]
    reached = eligible & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    drawn = scored.filter(reached).withColumn("place", place).join(F.broadcast(above), "score").withColumn("rank", F.col("above") + F.col("place"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(*columns).union(scored.filter(~reached).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def resample(docs: DataFrame, target: DataFrame, rule: Importance = Importance()) -> DataFrame:
    """Weigh every row of ``docs`` (``doc_id, text``) against the texts of ``target`` and draw the best.

    Returns ``doc_id, n_features, weight, score, rank``, a row for each input row.
    """
    gain = gains(bucket_counts(docs, rule), bucket_counts(target, rule))
    return ranked(saved(document_scores(docs, gain, rule), "importance-scores"), rule)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document for the benchmark's language, and its rank in the draw."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
