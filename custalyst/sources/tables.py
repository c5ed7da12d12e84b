"""Readers for the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "profile_lines", "total_lines", "profiles", "branches", "site_visits",
    "campaign_contacts", "orders",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, read lazily (filters and columns reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The files of one table as a stream, whether the table is a folder or a single file."""
    schema = read_table(spark, data_dir, name).schema
    # A stream takes a single file only through a pattern.
    return spark.readStream.schema(schema).parquet(f"{table_path(data_dir, name)}*")
