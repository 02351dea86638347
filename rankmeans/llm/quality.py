"""Text quality by a small convolutional network over bytes, trained and run in numpy.

A text is cut into overlapping chunks that cover all of it.  Learned filters
slide over each chunk's bytes and keep their strongest answer; a hidden layer
reads these answers chunk by chunk, its strongest units over all chunks describe
the text, and a logistic unit turns them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.llm.common import read_table

CHUNK, STEP = 256, 192
#: Bytes that a filter sees, positions between its answers, filters and hidden units.
WIDTH, STRIDE, FILTERS, HIDDEN = 6, 2, 32, 24
#: Labelled texts to learn from at most, and the longest of them in bytes.
TRAINING_TEXTS, TRAINING_BYTES = 3000, 16_000
STEPS, BATCH, RATE, DECAY = 900, 48, 0.004, 1e-4
#: Chunks whose filter answers are held at a time.
CHUNKS_AT_ONCE = 512
ACCEPT = 0.7


@dataclass
class Network:
    """Weights: ``filters`` by place in the window, byte and filter; then both layers."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return list(vars(self).values())


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts, padded with zero bytes, and each text's first chunk."""
    counts = [1 + max(0, -(-(len(t) - CHUNK) // STEP)) for t in texts]
    padded = b"".join(t.ljust((n - 1) * STEP + CHUNK, b"\0") for t, n in zip(texts, counts, strict=True))
    lengths = np.array(counts) * STEP + CHUNK - STEP
    firsts = np.cumsum(counts) - counts
    text_of = np.repeat(np.arange(len(texts)), counts)
    starts = (np.cumsum(lengths) - lengths)[text_of] + (np.arange(len(text_of)) - firsts[text_of]) * STEP
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(padded, dtype=np.uint8), CHUNK)
    return windows[starts], firsts


def answers(codes: np.ndarray, tables: np.ndarray, every: int) -> np.ndarray:
    """Filter answers by chunk and position: a sum of table rows, one for each place in the window."""
    places = (CHUNK - WIDTH) // STRIDE + 1
    total = tables[0][codes[:, : places * STRIDE : STRIDE]]
    for j in range(1, len(tables)):
        total += tables[j][codes[:, j * every : j * every + places * STRIDE : STRIDE]]
    return total


def train(texts: list[bytes], good: np.ndarray, seed: int = 7) -> Network:
    """Fit the network to texts and their labels by Adam on small batches."""
    rng = np.random.default_rng(seed)
    init = lambda *shape, fan: rng.normal(0, fan**-0.5, shape).astype(np.float32)
    zeros = lambda n: np.zeros(n, dtype=np.float32)
    net = Network(
        init(WIDTH, 256, FILTERS, fan=WIDTH), zeros(FILTERS), init(FILTERS, HIDDEN, fan=FILTERS), zeros(HIDDEN),
        init(HIDDEN, fan=HIDDEN), zeros(1),
    )
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in net.arrays()]
    for t in range(1, STEPS + 1):
        batch = rng.choice(len(texts), min(BATCH, len(texts)), replace=False)
        chunks, firsts = chunked([texts[i] for i in batch])
        shifted = answers(chunks, net.filters, 1)
        where = shifted.argmax(1)
        pooled = np.take_along_axis(shifted, where[:, None], 1)[:, 0] + net.bias
        units = np.maximum(pooled @ net.hidden + net.hidden_bias, 0)
        best = np.maximum.reduceat(units, firsts)
        text_of = np.repeat(np.arange(len(batch)), np.diff(np.r_[firsts, len(chunks)]))
        error = (1 / (1 + np.exp(-(best @ net.out + net.out_bias))) - good[batch]).astype(np.float32) / len(batch)
        # Back through the strongest chunk of each unit and the strongest position of each filter.
        reached = (units == best[text_of]) & (units > 0)
        d_units = reached * (error[:, None] * net.out)[text_of]
        d_pooled = d_units @ net.hidden.T
        live = np.flatnonzero(reached.any(1))
        d_filters = np.zeros_like(net.filters)
        f = np.arange(FILTERS)
        for j in range(WIDTH):
            seen = np.take_along_axis(chunks[live], where[live] * STRIDE + j, 1).astype(np.int64)
            d_filters[j] = np.bincount((seen * FILTERS + f).ravel(), d_pooled[live].ravel(), 256 * FILTERS).reshape(256, FILTERS)
        grads = [d_filters, d_pooled.sum(0), pooled.T @ d_units, d_units.sum(0), best.T @ error, error.sum(keepdims=True)]
        rate = RATE * min(1, 2 * (1 - t / STEPS) + 0.02)
        for a, g, (m, v) in zip(net.arrays(), grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            a -= rate * (m / (1 - 0.9**t) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8) + DECAY * a)
    return net


def pair_tables(net: Network) -> np.ndarray:
    """One table for each two places of the window, so that scoring looks up two bytes at once."""
    a, b = net.filters[0::2], net.filters[1::2]
    return (a[:, :, None] + b[:, None]).reshape(WIDTH // 2, 65536, FILTERS)


def probabilities(net: Network, tables: np.ndarray, texts: list[bytes]) -> np.ndarray:
    chunks, firsts = chunked(texts)
    units = []
    for at in range(0, len(chunks), CHUNKS_AT_ONCE):
        part = chunks[at : at + CHUNKS_AT_ONCE]
        codes = part[:, :-1].astype(np.uint16) * 256 + part[:, 1:]
        units.append(np.maximum((answers(codes, tables, 2).max(1) + net.bias) @ net.hidden + net.hidden_bias, 0))
    best = np.maximum.reduceat(np.concatenate(units), firsts)
    return 1 / (1 + np.exp(-(best @ net.out + net.out_bias).astype(np.float64)))


def quality_score(text: Column | str, net: Network | None) -> Column:
    """Probability that a text is good, from all its bytes; null and empty texts are scored as empty ones.

    Without a network, as when there were no labels to learn from, every text scores 1.
    """
    if net is None:
        return F.lit(1.0)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = pair_tables(net)
        for texts in batches:
            raw = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts.cast(pa.large_binary())]
            out, held, size = [np.zeros(0)], [], 0
            for t in raw:
                held.append(t)
                size += len(t)
                if size > 4_000_000:
                    out.append(probabilities(net, tables, held))
                    held, size = [], 0
            if held:
                out.append(probabilities(net, tables, held))
            yield pa.array(np.concatenate(out), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring, by a checksum of their id; a null id is not one."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Network | None:
    """Learn from at most ``texts`` labelled documents, none of them held out or over ``TRAINING_BYTES``.

    Which ones is decided by a hash of their id, before any text is read.  Null
    and repeated labels of a document are left out; if a document's id repeats,
    its smallest text counts.  Returns None when nothing is labelled.
    """
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("same"))
    known = known.filter((F.col("good") == F.col("same")) & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    usable = docs.select("doc_id", F.encode("text", "UTF-8").alias("raw")).filter(F.length("raw") <= TRAINING_BYTES)
    rows = usable.join(F.broadcast(picked), "doc_id").groupBy("doc_id", "good").agg(F.min("raw").alias("raw")).orderBy("doc_id").collect()
    if not rows:
        return None
    return train([bytes(r.raw) for r in rows], np.array([r.good for r in rows], dtype=np.float32))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network accepts, with the columns of ``docs``."""
    return docs.filter(quality_score("text", fit_quality(docs, labels)) >= ACCEPT)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``, a row for each input row."""
    docs = read_table(spark, data_dir, "documents")
    net = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score("text", net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
