"""Word shingles of many texts at once, as hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: An odd factor has an inverse modulo 2**64, so hashes of short passages can be taken from running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
#: Bytes of text that are hashed at a time; a longer text is hashed alone.
BYTES_AT_ONCE = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order and each word's text; words are parted by space and U+0009 to U+000D, A-Z in lower case.

    A word's hash adds up a mixed value for each byte with its place in the word.
    Sums of powers would be cheaper, but modulo 2**64 they are equal for some
    different words of regular form, whatever the base.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    lengths = ends - starts
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.cumsum(mix(places.astype(np.uint64) * np.uint64(256) + lower[~gap]), dtype=np.uint64)
    upto = np.concatenate([np.zeros(1, np.uint64), sums])[np.cumsum(lengths)]
    hashes = mix(np.diff(upto, prepend=np.uint64(0)) + lengths.astype(np.uint64))
    firsts = 1 + np.cumsum([0, *[len(t) + 1 for t in texts]])
    return hashes, np.searchsorted(firsts, starts, "right") - 1


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of ``width`` words of each text.

    A text of fewer words has its whole word sequence as one; one without words has none.
    """
    hashes, owner = word_hashes(texts)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    salts = mix(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)
    whole = sum((hashes[k : len(hashes) - width + 1 + k] * salts[k] for k in range(width)), np.uint64(0)) if len(hashes) >= width else hashes[:0]
    whole = mix(whole) if len(whole) else whole
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(whole[a : b - width + 1]))
        elif b > a:
            out.append(mix(np.sum(hashes[a:b] * salts[: b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


def portions(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``BYTES_AT_ONCE`` bytes."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= BYTES_AT_ONCE:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
