"""Sessionization of event logs without sorting one user's events in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custalyst.session import shared_dir


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c).cast("timestamp"))


def with_session_numbers(df: DataFrame, user: str, ts: str, tiebreak: str,
                         gap_seconds: int, name: str = "session_no") -> DataFrame:
    """Number each user's sessions: a new one starts after more than ``gap_seconds`` idle.

    Events are ordered by (``ts``, ``tiebreak``) per user.  Instead of one
    window per user (which sorts a heavy user's whole history in one task)
    the log is range partitioned on (user, ts, tiebreak) into slices, the
    gaps are found inside each slice, and a small table with each slice's
    first and last event and break count links a slice to the previous
    slice of the same user and supplies session-number offsets.
    """
    gap = int(gap_seconds) * 1_000_000
    shared_dir(df.sparkSession)
    sliced = (df.orderBy(F.col(user).asc_nulls_first(), F.col(ts), F.col(tiebreak))
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_us", _micros(ts))
              .checkpoint(eager=True))
    w = Window.partitionBy(user, "_slice").orderBy("_us", tiebreak)
    prev = F.lag("_us").over(w)
    local = sliced.withColumn("_break", F.when(prev.isNotNull(), (F.col("_us") - prev) > gap))
    local = local.withColumn(
        "_cum", F.sum(F.coalesce(F.col("_break"), F.lit(False)).cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stats = local.groupBy(user, "_slice").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.count(F.when(F.col("_break"), 1)).alias("_inner"))
    by_user = Window.partitionBy(user).orderBy("_slice")
    prev_last = F.lag("_last").over(by_user)
    stats = stats.withColumn(
        "_first_break", F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > gap), 1).otherwise(0))
    stats = stats.withColumn("_breaks", F.col("_inner") + F.col("_first_break"))
    stats = stats.withColumn("_offset", F.coalesce(
        F.sum("_breaks").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(stats.select(user, "_slice", "_first_break", "_offset"), [user, "_slice"])
    number = (F.col("_offset") + F.col("_first_break") + F.col("_cum")).cast("int")
    return joined.withColumn(name, number).drop("_slice", "_us", "_break", "_cum", "_first_break", "_offset")
