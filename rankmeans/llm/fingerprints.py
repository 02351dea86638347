"""Order MinHash fingerprints: signatures that notice edits and reordering of a text.

Every run of three words is numbered by its occurrence in the text and hashed.
The hashes fall into as many ranges as the fingerprint has places.  From each
range the smallest few are taken and put back into the order of the text; a hash
of that sequence is the place's value.  Two texts agree in a place when the same
word runs stand in the same order, so likeness falls with edit distance and not
only with the words that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.llm.common import bound

#: Words of a run, places of a fingerprint, and runs whose order makes one place.
RUN, PLACES, ORDERED = 3, 64, 2
#: A hash and a word's position share a long: the position has the low bits.
POSITION_BITS = 24
POSITION = (1 << POSITION_BITS) - 1
#: Steps that find how often an equal hash came before; together they count to the most positions.
HALVINGS = [1 << b for b in reversed(range(POSITION_BITS))]


def _packed(hashed: Column, position: Column) -> Column:
    """A positive long with the hash above and the position below."""
    return F.shiftrightunsigned(hashed, 1).bitwiseAND(~POSITION).bitwiseOR(position.cast("long"))


def _run_hashes(words: Column) -> Column:
    """Packed hashes of all word runs in sorted order; a text of fewer words is one run."""
    last = F.greatest(F.size(words) - RUN, F.lit(0))
    at = lambda i, k: F.get(words, i + k)
    return F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: _packed(F.xxhash64(*[at(i, k) for k in range(RUN)]), i)))


def _numbered(runs: Column) -> Column:
    """Hash each run again with its occurrence number, counted among the sorted hashes."""
    kind = lambda x: F.shiftright(x, POSITION_BITS)

    def earlier(x: Column, i: Column) -> Column:
        """Equal hashes before place ``i``: they are neighbours, so halving steps find the first."""
        count = F.lit(0)
        same = lambda n: (i >= n) & (kind(F.get(runs, i - n)) == kind(x))
        search = F.aggregate(
            F.array(*[F.lit(h) for h in HALVINGS]), count, lambda n, step: n + F.when(same(n + step), step).otherwise(F.lit(0))
        )
        return F.when(same(F.lit(1)), search).otherwise(count)

    return F.sort_array(F.transform(runs, lambda x, i: _packed(F.xxhash64(kind(x), earlier(x, i)), x.bitwiseAND(POSITION))))


def _range_of(x: Column) -> Column:
    """Which of the equal ranges a packed hash lies in; it has 63 bits."""
    return F.shiftright(x, 63 - (PLACES - 1).bit_length())


def _smallest(runs: Column) -> Column:
    """The smallest hashes of every range; in sorted order a range's hashes are neighbours."""
    return F.filter(runs, lambda x, i: (i < ORDERED) | (_range_of(F.get(runs, i - ORDERED)) != _range_of(x)))


def _places(chosen: Column, ranges: Column) -> Column:
    """One value for each range: a hash of its runs in text order, null for an empty range.

    ``ranges`` has the range of each chosen hash; those of one range are neighbours.
    """
    first = lambda p: F.greatest(F.array_position(ranges, p), F.lit(1)).cast("int")
    in_text = lambda p: F.array_sort(
        F.filter(F.slice(chosen, first(p), ORDERED), lambda x: _range_of(x) == p),
        lambda a, b: (a.bitwiseAND(POSITION) - b.bitwiseAND(POSITION)).cast("int"),
    )
    value = lambda runs: F.when(F.size(runs) > 0, F.xxhash64(F.transform(runs, lambda x: F.shiftright(x, POSITION_BITS))))
    return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(PLACES - 1).cast("long")), lambda p: value(in_text(p)))


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add column ``name``: the fingerprint of ``text_col`` as an array of ``PLACES`` longs.

    Words are parted by white space.  Equal texts have equal fingerprints.  A
    null text counts as empty, and all texts without words share one value.
    Short texts leave places null.  The column replaces one of the same name.
    """
    df = df.drop(name) if name != text_col else df
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text_col, F.lit("")), r"\s+", " ")), " ")
    steps = bound(df, _words=words)
    steps = bound(steps, _runs=_run_hashes(F.col("_words"))).drop("_words")
    steps = bound(steps, _hashes=_numbered(F.col("_runs"))).drop("_runs")
    steps = bound(steps, _chosen=_smallest(F.col("_hashes"))).drop("_hashes")
    steps = bound(steps, _ranges=F.transform("_chosen", _range_of))
    return steps.withColumn(name, _places(F.col("_chosen"), F.col("_ranges"))).drop("_chosen", "_ranges")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal places among those that either fingerprint fills, from 0 to 1."""
    filled = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    equal = F.size(F.filter(filled, lambda p: F.coalesce(p["a"] == p["b"], F.lit(False))))
    return equal / F.greatest(F.size(filled), F.lit(1))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal values with ``-`` for empty places."""
    return F.array_join(F.transform(fingerprint, F.hex), ",", "-")
