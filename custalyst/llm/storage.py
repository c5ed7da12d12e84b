"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ..session import shared_dir


def work_folder(spark, label: str) -> str:
    """A new folder name below the shared folder; every call gives another one."""
    return f"{shared_dir(spark)}/custalyst-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later uses read the file instead of computing ``df`` again, survive the
    loss of executors, and give the planner the table's true size, so that
    it broadcasts a join side only when that side really is small.
    """
    folder = work_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """row_id and row: the rows of ``docs`` with a number each, growing in the order in which they are read.

    The numbers are stored with the rows, so they stay the same however often
    and wherever the result is read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "rows")


# A join side of at most this many narrow rows (tens of megabytes) is copied to every executor.
BROADCAST_ROWS = 2_000_000


def copied_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows and list entries, else unchanged.

    For joins against long texts: the texts then stay where they are
    scanned.  A larger side is joined by shuffling, with the same result.
    """
    entries = [F.greatest(F.size(name), F.lit(0)) for name, kind in df.dtypes if kind.startswith("array")]
    size = df.agg(F.sum(sum(entries, F.lit(1)))).first()[0] or 0
    return broadcast(df) if size <= max_rows else df
