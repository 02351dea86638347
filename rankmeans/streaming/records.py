"""Streaming upsert of record versions into the current-records table.

Each micro-batch is merged into a :class:`CurrentTable` under its own tag.
Lower versions never win, exact repeats change nothing, and a micro-batch that
is replayed after a stop is skipped, so the result is the same for any arrival
order, micro-batch split, stop or restart.  The table itself is all the state
there is: the stream keeps none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmeans.sources import records as R
from rankmeans.sources.current_table import CurrentTable


def read_record_stream(spark: SparkSession, folder: str, name_glob: str = "*", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(R.RECORD_SCHEMA).option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def upsert_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Merge all that has arrived into the table below ``out_dir``, then stop."""
    table = CurrentTable(stream.sparkSession, f"{out_dir}/current")
    q = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, tag=f"batch-{batch_id}") and None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return CurrentTable(spark, f"{out_dir}/current").read()
