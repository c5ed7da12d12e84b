"""Readers for landed text files: export lines and stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custalyst.operators.totals_lines import valid_totals
from custalyst.session import shared_dir


def scan_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files, one row per line: ``path string, value string``.

    ``path`` may be a file, a folder or a list of them.  The source file of
    each line comes from the scan's hidden metadata column, so lines of many
    files keep their origin without any per-file driver work.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("recursiveFileLookup", "true").text(paths)
    return raw.select(F.col("_metadata.file_path").alias("path"), "value")


def scan_ordered_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files keeping each line's zero-based position in its file.

    Large files are still read in parallel splits: a line belongs to the
    split in which it starts, rows of one split are read in order, so each
    line's index inside its split plus the number of lines in the earlier
    splits of the same file (a small per-split table) is its line number.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = (spark.read.option("recursiveFileLookup", "true").text(paths)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("_block"), "value")
           .withColumn("_id", F.monotonically_increasing_id()))
    shared_dir(spark)
    raw = raw.checkpoint(eager=True)
    splits = raw.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    lines = raw.join(splits, ["path", "_block"])
    return lines.select("path", (F.col("_off") + F.col("_id") - F.col("_first")).alias("line_no"), "value")


def scan_positional_csv(spark: SparkSession, path: str | list[str], positions: dict[str, int]) -> DataFrame:
    """Read comma-separated text files and pick fields by zero-based position.

    The split ignores quotes and keeps empty fields; a position past the
    end of a short line gives null.  Adds ``field_count`` so callers can
    apply a width rule, and keeps ``path`` and the raw ``value``.
    """
    lines = scan_text_lines(spark, path)
    fields = F.split(F.col("value"), ",", -1)
    return lines.select("path", "value", F.size(fields).alias("field_count"),
                        *[F.get(fields, i).alias(name) for name, i in positions.items()])


def scan_totals_tsv(spark: SparkSession, path: str | list[str], key: str = "key") -> DataFrame:
    """Read stored ``key<TAB>total`` files, dropping malformed lines (see ``totals_lines``)."""
    return valid_totals(scan_text_lines(spark, path)).select("path", F.col("key").alias(key), "total")
