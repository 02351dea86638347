"""Ranks of a growing table from one stored sketch per batch.

Every upload batch keeps its point count and a quantile sketch of each column.
When rows arrive, only the batches they belong to are summarised again; a
batch's newest summary replaces its older ones.  Ranks of the whole table come
from the merged sketches, so old rows are not read again.  A sketch holds at most
a few times ``SKETCH_SIZE`` values however large its batch becomes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.streaming.keyed_log import KeyedLog

#: Values that sketches are built around: ranks are then off by about 0.04 per cent of the table, and merging adds nothing to that.
SKETCH_SIZE = 8192


class BatchSketches:
    """Summaries below ``root``, by ``batch_id`` and for the columns ``cols``."""

    def __init__(self, spark: SparkSession, root: str, cols: Sequence[str]):
        self.cols = list(cols)
        self.log = KeyedLog(spark, root, ["batch_id"])

    def refresh(self, update: int, points: DataFrame, batches: DataFrame) -> None:
        """Store new summaries of all ``batches`` from all their ``points``; a repeated ``update`` replaces itself.

        A batch without points gets an empty summary.  Partial sketches are built
        where the rows are, so a large batch is no task's burden.
        """
        sketches = [F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(c) for c in self.cols]
        found = points.groupBy("batch_id").agg(F.count("*").alias("n"), *sketches)
        self.log.write(update, batches.select("batch_id").distinct().join(found, "batch_id", "left").fillna(0, ["n"]))

    def count(self) -> int:
        stored = self.log.read()
        return 0 if stored is None else int(stored.agg(F.sum("n")).first()[0] or 0)

    def values_at_ranks(self, ranks: Sequence[int]) -> list[list[float]]:
        """For every column values near the 0-based ranks; each of them occurs in the table."""
        n = self.count()
        shares = F.array(*[F.lit((r + 0.5) / n) for r in ranks])
        merged = self.log.read().where("n > 0").agg(*[F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in self.cols])
        return [list(v) for v in merged.select(*[F.kll_sketch_get_quantile_double(c, shares).alias(c) for c in self.cols]).first()]
