"""Find passages of benchmark items in documents by fingerprints of item-sized windows.

Every item has a SimHash of its shingles of five words, weighted by rarity in the
benchmark.  Windows of an item's length are laid over a document where the two
have a shingle in common, and get a SimHash in the same way.  Fingerprints are
cut into blocks, one more than the bits they may differ in, so any two within the
radius agree in a block; joining on blocks finds all of them.  What is left is
compared exactly, by the shared weight of the shingles themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.llm.common import bound, read_table, saved

#: Words of a shingle, and the least similarity of a window and an item.
SHINGLE, SIMILARITY = 5, 0.8
#: Bits of a fingerprint, and how many of them may differ.
BITS, RADIUS = 64, 21
BLOCK_BITS = BITS // (RADIUS + 1)
#: Hashes (of benchmark shingles, of documents with hits) up to which they are sent to every executor; beyond, the join is shuffled.
SMALL = 2_000_000


def word_list(text: Column) -> Column:
    """Words in lower case: runs of letters, digits and marks."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\p{M}]+"), lambda w: w != "")


def shingles(words: Column) -> Column:
    """Hashes of all shingles in order; fewer words make one shingle, no words none."""
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    one = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])
    none = F.array().cast("array<bigint>")
    return F.when(F.size(words) == 0, none).otherwise(F.transform(F.sequence(F.lit(0), last), one))


def simhash(rows: DataFrame, *keys: str) -> DataFrame:
    """Fingerprint and total weight of each group of ``keys`` from rows of ``shingle, weight``.

    Each bit is the sign of a sum: the weights of shingles that have the bit less
    those of shingles that have not.
    """
    one = F.lit(1).cast("long")
    votes = [
        F.sum(F.when(F.shiftright("shingle", b).bitwiseAND(one) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"v{b}")
        for b in range(BITS)
    ]
    summed = rows.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    signs = [F.when(F.col(f"v{b}") > 0, F.shiftleft(one, b)).otherwise(F.lit(0).cast("long")) for b in range(BITS)]
    return summed.select(*keys, "total", reduce(lambda x, y: x.bitwiseOR(y), signs).alias("fingerprint"))


def _blocks(fingerprint: Column) -> Column:
    mask = F.lit((1 << BLOCK_BITS) - 1).cast("long")
    return F.array(*[
        F.struct(F.lit(i).alias("no"), F.shiftright(fingerprint, i * BLOCK_BITS).bitwiseAND(mask).alias("bits"))
        for i in range(BITS // BLOCK_BITS)
    ])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Places in documents that hold a benchmark item, as ``doc_id, row, item_id, start_word, n_words, similarity``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are not looked at.  ``row`` is a hash of the text and tells rows of
    equal id apart.  Null texts count as empty; empty items are found nowhere,
    and items of fewer than five words are one shingle.  Equal rows give equal
    places once.  Places may overlap when an item repeats itself.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("item_text")).distinct()
    items = bound(items, words=word_list(F.col("item_text"))).withColumn("item", F.xxhash64("item_id", "item_text"))
    items = items.select("item_id", "item", F.size("words").alias("n_words"), F.posexplode(shingles(F.col("words"))).alias("at", "shingle"))
    items = saved(items, "benchmark-shingles")
    rarity = items.groupBy("shingle").agg((1 / F.count_distinct("item")).alias("weight"))
    rarity = F.broadcast(rarity) if rarity.count() <= SMALL else rarity

    text = F.coalesce("text", F.lit(""))
    words = bound(docs.select("doc_id", F.xxhash64(text).alias("row"), text.alias("text")), words=word_list(F.col("text")))
    places = words.select("doc_id", "row", F.posexplode(shingles(F.col("words"))).alias("place", "shingle"))
    hits = saved(places.join(rarity.select("shingle"), "shingle", "left_semi"), "benchmark-hits")

    # A shingle at word p of a document and word q of an item puts a window at word p - q.
    starts = hits.join(items, "shingle").select(
        "doc_id", "row", "item", "item_id", "n_words", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start_word")
    ).distinct()
    # While the documents with hits are few, their hashes go to the texts, not all texts through a shuffle.
    touched = saved(hits.select("row").distinct(), "benchmark-rows")
    touched = F.broadcast(touched) if touched.count() <= SMALL else touched
    held = docs.select("doc_id", F.xxhash64(text).alias("row"), text.alias("text")).join(touched, "row", "left_semi")
    held = bound(held.dropDuplicates(["row"]), words=word_list(F.col("text"))).select("row", "words")
    window = ["doc_id", "row", "item", "item_id", "n_words", "start_word"]
    content = starts.join(held, "row").select(
        *window, F.explode(F.array_distinct(shingles(F.slice("words", F.col("start_word") + 1, F.col("n_words"))))).alias("shingle")
    )
    content = content.join(rarity, "shingle", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    content = saved(content, "benchmark-windows")
    of_item = items.select("item", "shingle").distinct().join(rarity, "shingle")

    known = simhash(of_item, "item").select(
        "item", F.col("total").alias("item_total"), F.col("fingerprint").alias("item_print"), F.explode(_blocks(F.col("fingerprint"))).alias("block")
    )
    found = simhash(content, *window).withColumn("block", F.explode(_blocks(F.col("fingerprint"))))
    near = found.join(known, ["item", "block"])
    near = near.filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = near.select(*window, "total", "item_total").distinct()

    shared = content.join(of_item.select("item", "shingle"), ["item", "shingle"]).groupBy(*window).agg(F.sum("weight").alias("shared"))
    same = reduce(lambda x, y: x & y, [near[c].eqNullSafe(shared[c]) for c in window])
    likeness = F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared"))
    found = near.join(shared, same).select(*[near[c] for c in window if c != "item"], likeness.alias("similarity"))
    return found.filter(F.col("similarity") >= similarity - 1e-9)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the columns of ``docs``."""
    leaks = benchmark_passages(docs, benchmark).select(F.col("row").alias("_row")).distinct()
    return docs.join(leaks, F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_row"), "left_anti")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the documents that holds a benchmark item."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row")
