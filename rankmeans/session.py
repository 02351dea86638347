"""Session helpers: shared working folders and materialisation of reused data."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and restart state below this folder so that
    they survive the loss of any executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/rankmeans/{name}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame) -> DataFrame:
    """Cache a DataFrame that an iterative job scans once per round.

    Lost blocks are rebuilt from lineage, which for points is the short chain
    from the source scan, so a lost executor costs a recomputation, not the job.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a commit marker); fails if it already exists.

    The text is written under another name first, so a stop on the way never
    leaves a marker without its text.
    """
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    fs, p = _fs(spark, draft)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename(spark, draft, path)


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder this run wrote into place; fails if ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its store's scheme, as tasks need it that open files themselves."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with :func:`new_work_dir`."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
