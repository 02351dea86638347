"""A current-state table kept as Parquet buckets of records with a commit log.

Each merge writes new folders for the buckets that its records fall into, then
publishes them by creating one small commit file (creation fails if another
writer committed that version first).  A commit names the folder of every
bucket, so untouched buckets stay where they are, and readers take the highest
commit.  A crash before the commit leaves the previous version current, so
merges are all-or-nothing.  Commit files record a tag (an increment id, a stream batch
id), and a merge whose tag is already committed is skipped, which makes
replays harmless.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.session import list_names, read_small_text, write_small_text
from rankmeans.sources.records import RECORD_SCHEMA, merge_latest

LOG = "_commits"
BUCKET = "_bucket"


class CurrentTable:
    """``buckets`` counts for a new table; choose it so that one bucket is a comfortable unit to rewrite."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _commits(self) -> list[dict]:
        out = []
        for name in list_names(self.spark, f"{self.root}/{LOG}"):
            if name.endswith(".json"):
                out.append(json.loads(read_small_text(self.spark, f"{self.root}/{LOG}/{name}")))
        return sorted(out, key=lambda c: c["version"])

    def version(self) -> int:
        commits = self._commits()
        return commits[-1]["version"] if commits else 0

    def _rows(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(*folders) if folders else None

    def read(self) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        folders = sorted(commits[-1]["folders"].values())
        return self._rows(folders) if folders else self.spark.createDataFrame([], RECORD_SCHEMA)

    def merge(self, incoming: DataFrame, tag: str | None = None) -> bool:
        """Upsert ``incoming`` record versions; returns False when ``tag`` was already applied."""
        commits = self._commits()
        if tag is not None and any(c.get("tag") == tag for c in commits):
            return False
        last = commits[-1] if commits else {"version": 0, "buckets": self.buckets, "folders": {}}
        # The hash by which Spark deals records to shuffle partitions, so that a partition holds few buckets.
        bucket = F.pmod(F.hash("record_id"), F.lit(last["buckets"]))
        touched = [str(r[0]) for r in incoming.select(bucket).distinct().collect()]
        present = self._rows([last["folders"][b] for b in touched if b in last["folders"]])
        v = last["version"] + 1
        snap = f"{self.root}/v{v:06d}-{uuid.uuid4().hex[:8]}"
        merge_latest(present, incoming).withColumn(BUCKET, bucket).write.partitionBy(BUCKET).mode("errorifexists").parquet(snap)
        folders = last["folders"] | {b: f"{snap}/{BUCKET}={b}" for b in touched}
        commit = json.dumps({"version": v, "tag": tag, "buckets": last["buckets"], "folders": folders})
        write_small_text(self.spark, f"{self.root}/{LOG}/{v:06d}.json", commit)
        return True
