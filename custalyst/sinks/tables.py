"""Versioned Parquet tables for merge-style jobs.

A table is a folder of numbered versions (``version=00000001`` ...).  A
merge reads the newest complete version, combines it with new rows and
writes the result as the next version, so readers never see a half
written table and a failed merge leaves the previous version in place.
Old versions are kept; pruning them is left to the operator of the
storage.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs_and_path(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def ensure_folder(spark: SparkSession, root: str) -> None:
    """Create ``root`` if it is missing, so that a table without rows can be read."""
    fs, path = _fs_and_path(spark, root)
    fs.mkdirs(path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root`` (those with a success marker)."""
    fs, path = _fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def next_number(spark: SparkSession, root: str, prefix: str) -> int:
    """The number after every folder of ``root``, so that one left by a stopped write is never in the way."""
    fs, path = _fs_and_path(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return max([int(n[len(prefix):]) for n in names if n.startswith(prefix)], default=0) + 1


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest complete version, or ``schema``-typed empty rows (None without a schema)."""
    versions = committed_versions(spark, root)
    if versions:
        return spark.read.parquet(version_path(root, versions[-1]))
    if schema is not None:
        return spark.createDataFrame([], schema)
    return None


def commit_version(spark: SparkSession, root: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table and return its folder."""
    target = version_path(root, next_number(spark, root, VERSION_PREFIX))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


DELTA_PREFIX = "delta="


def committed_deltas(spark: SparkSession, root: str) -> list[str]:
    """Folders of the complete deltas of an append-only log, oldest first."""
    fs, path = _fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(DELTA_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append((int(name[len(DELTA_PREFIX):]), status.getPath().toString()))
    return [p for _, p in sorted(found)]


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed delta of an append-only log, or None when it has none."""
    deltas = committed_deltas(spark, root)
    return spark.read.parquet(*deltas) if deltas else None


def append_delta(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Commit ``df`` as the next delta of an append-only log and return its folder."""
    target = f"{root.rstrip('/')}/{DELTA_PREFIX}{next_number(spark, root, DELTA_PREFIX):08d}"
    df.write.mode("errorifexists").parquet(target)
    return target
