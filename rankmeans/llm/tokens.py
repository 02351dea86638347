"""Token counts of a byte-level BPE vocabulary, by merging ragged arrays rank by rank.

Texts are cut into pre-tokens by the vocabulary's split pattern.  The distinct
pre-tokens of a batch lie end to end in one numpy array.  Each round finds the
lowest-ranked pair of every pre-token and merges all its occurrences at once;
what is left when no pair merges any more are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.llm.common import read_table

#: The split pattern of the byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"
#: Pre-tokens whose counts a task remembers before it starts anew.
REMEMBERED = 400_000
#: Characters whose pre-tokens are held at a time.
CHARS_AT_ONCE = 2_000_000
NO_PAIR = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """A vocabulary as arrays: pair keys in order, each pair's rank and the symbol it gives."""

    byte_ids: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    size: int
    specials: tuple[str, ...]


def load_merges(path: str) -> Merges:
    """Read a byte-level BPE vocabulary file (``.json``)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab = spec["model"]["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    # Printable bytes stand for themselves; the others follow from code point 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    byte_ids = np.array([vocab[chr(b if b in plain else next(other))] for b in range(256)], dtype=np.int64)
    size = max(vocab.values()) + 1
    keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], dtype=np.int64)
    results = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    specials = tuple(t["content"] for t in spec["added_tokens"] if t["special"])
    return Merges(byte_ids, keys[order], order.astype(np.int32), results[order], size, specials)


def merged_sizes(pieces: list[str], merges: Merges) -> np.ndarray:
    """The number of tokens of each piece (empty pieces: 0)."""
    raw = [p.encode("utf-8", "replace") for p in pieces]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    owner = np.repeat(np.arange(len(raw)), sizes)
    symbols = merges.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    while len(symbols) > 1:
        keys = symbols[:-1] * merges.size + symbols[1:]
        at = np.minimum(np.searchsorted(merges.keys, keys), len(merges.keys) - 1)
        ranks = np.where((merges.keys[at] == keys) & (owner[:-1] == owner[1:]), merges.ranks[at], NO_PAIR)
        starts = np.flatnonzero(np.r_[True, owner[1:-1] != owner[:-2]])
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(ranks)]))
        chosen = np.flatnonzero((ranks == lowest) & (ranks != NO_PAIR))
        if not len(chosen):
            break
        # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
        heads = np.r_[True, np.diff(chosen) != 1]
        first = chosen[np.maximum.accumulate(np.where(heads, np.arange(len(chosen)), 0))]
        chosen = chosen[(chosen - first) % 2 == 0]
        symbols[chosen] = merges.results[at[chosen]]
        sizes -= np.bincount(owner[chosen], minlength=len(sizes))
        active = np.zeros(len(sizes), dtype=bool)
        active[owner[chosen]] = True
        keep = active[owner]
        keep[chosen + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return sizes


def _blocks(text: str, split: regex.Pattern) -> Iterator[list[str]]:
    if len(text) <= CHARS_AT_ONCE:
        yield split.findall(text)
        return
    found = split.finditer(text)
    while block := [m[0] for m in islice(found, CHARS_AT_ONCE // 4)]:
        yield block


class Counter:
    """Counts tokens of texts and remembers the counts of pre-tokens it has seen."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.split = regex.compile(SPLIT)
        self.special = regex.compile("|".join(map(regex.escape, merges.specials)) or r"(?!)")
        self.seen: dict[str, int] = {}

    def _learn(self, blocks: list[list[str]]) -> None:
        new = set().union(*blocks)
        if len(self.seen) > REMEMBERED:
            self.seen = {}
        new = [p for p in new if p not in self.seen]
        if new:
            self.seen.update(zip(new, merged_sizes(new, self.merges).tolist(), strict=True))

    def counts(self, texts: list[str | None]) -> list[int]:
        out = [0] * len(texts)
        held: list[tuple[int, list[str]]] = []
        chars = 0

        def settle() -> None:
            self._learn([b for _, b in held])
            for i, block in held:
                out[i] += sum(map(self.seen.__getitem__, block))
            held.clear()

        for i, text in enumerate(texts):
            if not text:
                continue
            parts = self.special.split(text)
            out[i] = len(parts) - 1
            for part in parts:
                for block in _blocks(part, self.split):
                    held.append((i, block))
                    chars += sum(map(len, block)) if len(part) > CHARS_AT_ONCE else len(part)
                    if chars >= CHARS_AT_ONCE:
                        settle()
                        chars = 0
        settle()
        return out


def token_count(text: Column | str, vocabulary_path: str) -> Column:
    """Tokens of a text column as a long; null and empty texts have 0.

    A special token's own string inside a text counts as that one token.  Texts
    are never cut short.  The vocabulary travels with the function, so only the
    session's own process reads the file.
    """
    merges = load_merges(vocabulary_path)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(merges)
        for texts in batches:
            yield pa.array(counter.counts(texts.to_pylist()), pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(text)


def count_document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, a row for each input row.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text", path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
