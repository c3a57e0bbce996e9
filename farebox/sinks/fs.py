"""File-system helpers over Hadoop's FileSystem API, so paths may be local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``, from the file system's own summary."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def content_version(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file under ``path`` is added, removed or rewritten.

    Spark lists the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    known = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)).alias("files"), F.bit_xor(known).alias("digest")).first()
    return f"{row['files']}-{row['digest']}"


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern."""
    fs, hpath = _fs_and_path(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(hpath) or [])


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Give a file a new path on the same file system."""
    fs, source = _fs_and_path(spark, src)
    if not fs.rename(source, _fs_and_path(spark, dst)[1]):
        raise RuntimeError(f"could not name {src} as {dst}")
