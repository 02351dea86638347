"""Remove passages that an earlier document already holds, by comparing strings at cover positions.

A full suffix array of a corpus fits no machine.  Only strings at cover positions
are named and sorted here, by hashes and not as whole suffixes.  The cover is
chosen by content: a position belongs to it when its 24-byte string has the
smallest hash of all in some 50-byte string.  Equal strings so hold a cover
position at the same place, which is what a difference cover is for: two strings
can be compared from there.

First the cover's strings are named by hashes and those of more than one text
are found, one bucket of names at a time.  Then the shared ones, with the bytes
around them, are sorted by name and document.  Strings that run on equally
stand together, and a task sees each as it passes: it only keeps the different
strings around the present name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.llm.common import read_table, saved, saved_by
from rankmeans.llm.words import FACTOR, INVERSE, mix, portions, powers

#: Bytes that must be equal, and bytes of a cover string.
LENGTH, NAMED = 50, 24
#: Neighbours among which a cover string has the smallest hash; every passage of LENGTH bytes holds so many.
SPREAD = LENGTH - NAMED + 1
#: Bytes before a cover position and from it on that passages around it can reach.
BEFORE, AFTER = SPREAD - 1, LENGTH
#: Bytes of text for each bucket of names.
BUCKET_BYTES = 64_000_000
LAST_ID = 2**63 - 1


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on, along the last axis."""
    n = data.shape[-1]
    values = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.zeros((*data.shape[:-1], n + 1), dtype=np.uint64)
    np.cumsum(values[data] * powers(FACTOR, n), axis=-1, dtype=np.uint64, out=sums[..., 1:])
    return mix((sums[..., length:] - sums[..., :-length]) * powers(INVERSE, n)[: n - length + 1])


@dataclass
class Cover:
    """Cover positions of a text, the names of their strings, and the first and last passage that each stands for."""

    at: np.ndarray
    names: np.ndarray
    first: np.ndarray
    last: np.ndarray


def cover(text: bytes) -> Cover:
    """Every passage of ``LENGTH`` bytes is stood for by the smallest name in it, the leftmost of equal ones."""
    if len(text) < LENGTH:
        return Cover(*[np.zeros(0, dtype=t) for t in (np.int64, np.uint64, np.int64, np.int64)])
    names = _string_hashes(np.frombuffer(text, dtype=np.uint8), NAMED)
    least, done = np.arange(len(names)), 1
    while done < SPREAD:
        step = min(done, SPREAD - done)
        left, right = least[:-step], least[step:]
        least = np.where(names[left] <= names[right], left, right)
        done += step
    first = np.flatnonzero(np.diff(least, prepend=-1))
    at = least[first]
    return Cover(at, names[at], first, np.append(first[1:], len(least)) - 1)


def _raw(column: pa.Array) -> list[bytes]:
    return [v.as_buffer().to_pybytes() for v in column]


def _named(texts: DataFrame, buckets: int) -> DataFrame:
    """Names of all cover strings, dealt into buckets: for each bucket, packed names and the texts they are from."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, rows = _raw(batch["raw"]), batch["row"].to_numpy()
            for a, b in portions(raw):
                names = [np.unique(cover(t).names) for t in raw[a:b]]
                owner = np.repeat(np.arange(a, b), [len(n) for n in names])
                flat = np.concatenate(names)
                bucket = (flat % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                held, first = np.unique(bucket[order], return_index=True)
                parts = np.split(order, first[1:]) if len(held) else []
                yield pa.RecordBatch.from_arrays([
                    pa.array(held, pa.int32()), pa.array([flat[p].tobytes() for p in parts], pa.binary()),
                    pa.array([np.unique(owner[p], return_counts=True)[1].astype(np.int32).tobytes() for p in parts], pa.binary()),
                    pa.array([rows[np.unique(owner[p])].tobytes() for p in parts], pa.binary()),
                ], ["bucket", "names", "counts", "rows"])

    return texts.mapInArrow(read, "bucket int, names binary, counts binary, rows binary")


def _shared(bucket: pd.DataFrame) -> pd.DataFrame:
    """The names that more than one text has, with each text that has them."""
    join = lambda c, t: np.frombuffer(b"".join(bucket[c]), dtype=t)
    names, rows = join("names", np.uint64), np.repeat(join("rows", np.int64), join("counts", np.int32))
    order = np.argsort(names)
    inner = names[order]
    same = inner[1:] == inner[:-1]
    twice = np.zeros(len(names), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    names, rows = names[twice], rows[twice]
    order = np.argsort(rows, kind="stable")
    return pd.DataFrame({"row": rows[order], "name": names[order].astype(np.int64)})


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared cover positions with the bytes around them.

    The passages that a position stands for begin from ``most`` to ``least`` bytes before it.
    """
    for batch in batches:
        rows, ids = batch["row"].to_numpy(), batch["doc_id"].to_numpy()
        names, ends = batch["names"].flatten().to_numpy().astype(np.uint64), np.cumsum(batch["names"].value_lengths().to_numpy())
        out: list[tuple] = []
        for row, doc_id, text, shared in zip(rows, ids, _raw(batch["raw"]), np.split(names, ends[:-1]), strict=True):
            c = cover(text)
            wide = bytes(BEFORE) + text + bytes(AFTER)
            for i in np.flatnonzero(np.isin(c.names, shared)):
                p = int(c.at[i])
                out.append((int(c.names[i].astype(np.int64)), doc_id, row, p, p - int(c.first[i]), p - int(c.last[i]), wide[p : p + BEFORE + AFTER]))
        if out:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "row", "at", "most", "least", "around"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches ``row, begin, stop`` that repeat an earlier document, from surroundings in order of name."""
    offsets = np.arange(SPREAD)
    seen = np.zeros(0, dtype=np.uint64)
    seen_ids = np.zeros(0, dtype=np.int64)
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        name, doc_id, row, at, most, fewest = (batch[c].to_numpy() for c in ("name", "doc_id", "row", "at", "most", "least"))
        around = np.frombuffer(b"".join(_raw(batch["around"])), dtype=np.uint8).reshape(-1, BEFORE + AFTER)
        passages = _string_hashes(around, LENGTH)
        back = BEFORE - offsets
        inside = (back <= most[:, None]) & (back >= fewest[:, None])
        if name[0] != last:
            seen, seen_ids = seen[:0], seen_ids[:0]
        which, offset = np.nonzero(inside)
        strings = np.concatenate([seen, passages[inside]])
        ids = np.concatenate([seen_ids, doc_id[which]])
        different, first, place = np.unique(strings, return_index=True, return_inverse=True)
        least = np.full(len(different), LAST_ID)
        np.minimum.at(least, place, ids)
        again = ids[len(seen) :] > least[place[len(seen) :]]
        last = name[-1]
        of_last = np.concatenate([np.full(len(seen), name[0] == last), name[which] == last])[first]
        seen, seen_ids = different[of_last], least[of_last]

        which, offset = which[again], offset[again]
        begin = np.ones(len(which), dtype=bool)
        begin[1:] = (which[1:] != which[:-1]) | (offset[1:] != offset[:-1] + 1)
        stop = np.append(begin[1:], True)[: len(begin)]
        start = at[which] - BEFORE + offset
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[which[begin]]), pa.array(start[begin], pa.int32()), pa.array(start[stop] + LENGTH, pa.int32())],
            ["row", "begin", "stop"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the stretches out of the texts."""
    for batch in batches:
        found = []
        for text, begins, stops in zip(_raw(batch["raw"]), batch["begins"].to_pylist(), batch["stops"].to_pylist(), strict=True):
            step = np.zeros(len(text) + 1, dtype=np.int32)
            np.add.at(step, np.array(begins or [], dtype=np.int64), 1)
            np.add.at(step, np.array(stops or [], dtype=np.int64), -1)
            gone = np.cumsum(step[:-1]) > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if runs else text
            found.append((len(text), int(gone.sum()), runs, kept))
        columns = zip(*found, strict=True) if found else [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *columns], ["row", "first_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _row(text: str = "text"):
    return F.xxhash64(F.coalesce(text, F.lit("")))


def cut_texts(docs: DataFrame) -> DataFrame:
    """Each different text with what is left of it in its first document.

    Returns ``row, first_id, n_bytes, n_removed, n_spans, kept``: a hash of the text,
    the smallest id that has it, sizes in UTF-8 bytes, the number of separate
    stretches cut out, and the remaining bytes.  A byte goes when a string of 50
    bytes around it also starts in a document with a smaller id.  A null text is
    empty, and a null id comes after all others.
    """
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), _row().alias("row"), raw.alias("raw"))
    texts = saved_by(texts.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.first("raw").alias("raw")), "row", "different_texts")
    size = texts.agg(F.sum(F.length("raw"))).first()[0] or 0
    shared = _named(texts, 1 + size // BUCKET_BYTES).groupBy("bucket").applyInPandas(lambda b: _shared(b), "row long, name long")
    shared = shared.groupBy("row").agg(F.collect_list("name").alias("names"))
    around = texts.join(shared, "row").select("row", "doc_id", "raw", "names").mapInArrow(
        _surroundings, "name long, doc_id long, row long, at int, most int, least int, around binary"
    )
    around = around.repartition("name").sortWithinPartitions("name", "doc_id")
    stretches = around.mapInArrow(_repeated, "row long, begin int, stop int").groupBy("row")
    stretches = saved(stretches.agg(F.collect_list("begin").alias("begins"), F.collect_list("stop").alias("stops")), "repeated-stretches")
    return texts.join(stretches, "row", "left").select("row", "doc_id", "raw", "begins", "stops").mapInArrow(
        _cut, "row long, first_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def with_repeats_cut(docs: DataFrame) -> DataFrame:
    """Sizes and digest of what is left of every row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    A later copy of a whole text of at least 50 bytes loses all of it.
    """
    cut = cut_texts(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    rows = docs.select("doc_id", _row().alias("row")).join(cut, "row")
    later = (F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)) > F.col("first_id")) & (F.col("n_bytes") >= LENGTH)
    return rows.select(
        "doc_id", "n_bytes",
        F.when(later, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(later, F.lit(1).cast("long")).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(later, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
    )


def cut_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return with_repeats_cut(read_table(spark, data_dir, "documents"))
