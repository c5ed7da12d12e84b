"""As-of joins: the state that was in force at a row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custalyst.session import shared_dir


def with_latest_event(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str,
                      event_order: str, name: str = "event") -> DataFrame:
    """Add to each row the newest of its key's events that is not after the row's ``time``.

    ``name`` is a struct of the event's columns, null without such an event
    or without a key.  Events at the same time are decided by the greatest
    ``event_order``.  Rows and events are sorted together into slices and
    the newest event is carried forward within each slice.  A key with many
    rows or events spans several slices; the last event before a slice comes
    from a table with one row per slice at most.
    """
    event = F.struct(*events.columns)
    timeline = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"),
        F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType).alias("_event")
    ).unionByName(events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), event.alias("_event")), allowMissingColumns=True)
    # At equal times events come first, so that they count for the row.
    order = [F.col("_time"), F.col("_row").isNotNull(), F.col(f"_event.{event_order}")]
    shared_dir(rows.sparkSession)
    sliced = timeline.orderBy("_key", *order).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)

    newest = F.max_by("_event", F.when(F.col("_event").isNotNull(), F.struct("_time", f"_event.{event_order}")))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sliced.groupBy("_key", "_slice").agg(newest.alias("_newest"))
        .select("_key", "_slice", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
        .where("_carried IS NOT NULL"))
    so_far = Window.partitionBy("_key", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        sliced.withColumn("_found", F.last("_event", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
        # Slices are ranges of keys: only the first key of a slice can go on from the one before.
        .join(F.broadcast(carried), ["_key", "_slice"], "left")
        .select("_row.*", F.coalesce("_found", "_carried").alias(name)))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
