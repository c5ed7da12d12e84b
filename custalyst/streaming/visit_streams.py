"""Stream jobs over the web visit log.

A redelivered visit is an identical row.  The device counts accept files in
any order, however late, so they remember the id of every visit.  The hourly
conversion reads visits in ``ingested_at`` order and forgets them with their
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import safe_ratio
from custalyst.operators.visits import clean_device
from custalyst.plans import sql_snippets as _q
from custalyst.sinks.tables import commit_version, ensure_folder, read_current
from custalyst.sources import read_table, stream_table
from custalyst.streaming.export_feed import _run, run_folder

# Copies of a late visit arrive together; this bounds how long its id is remembered.
DEDUP_DELAY = "1 hour"
WINDOW = "1 hour"
# A visit counts for its hour only if it arrives at most this long after the hour ends.
LATENESS_MICROS = 2 * 3600 * 1_000_000
HOUR_MICROS = 3600 * 1_000_000
# Event-time watermark delay of the window aggregation: the lateness limit plus
# the hour itself and a margin for clock skew, so no counted visit is ever
# behind the watermark when it arrives.
WINDOW_STATE_DELAY = "4 hours"
WINDOW_SCHEMA = ("branch string, window_start timestamp, deadline timestamp, visits long, purchases long")


def device_counts_stream(visits: DataFrame) -> DataFrame:
    """Counts per device over different visits.

    Without a watermark no visit is too late; the state keeps one id per
    visit, on disk with the state store that ``build_session`` sets.
    """
    return visits.dropDuplicates(["visit_id"]).groupBy(clean_device().alias("device")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("purchased"), 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("purchased"), F.col("amount"))), F.lit(0.0)).alias("revenue"))


def publish_device_counts(visits: DataFrame, root: str, checkpoint: str) -> None:
    """Running visit, purchase and revenue counts per device, republished each batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        commit_version(batch.sparkSession, root, batch)

    _run(device_counts_stream(visits).writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def _with_deadline(visits: DataFrame) -> DataFrame:
    start = F.date_trunc("hour", F.col("started_at").cast("timestamp"))
    return (visits.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
            .withColumn("window_start", start)
            .withColumn("deadline", F.timestamp_micros(F.unix_micros(start) + F.lit(HOUR_MICROS + LATENESS_MICROS))))


def hourly_conversion_stream(visits: DataFrame) -> DataFrame:
    """Counted visits per branch and hour, closed by an event-time watermark.

    A visit counts when it arrives (``ingested_at``) no later than two hours
    after the end of its hour of ``started_at``.  Counted visits carry the
    window's deadline as event time: copies share it, so the dedup state and
    the window state are both dropped once the watermark passes the
    deadline, after which the window can no longer change.
    """
    counted = _with_deadline(visits).where(F.col("ingested_at") <= F.col("deadline"))
    return (counted.withWatermark("deadline", WINDOW_STATE_DELAY)
            .dropDuplicates(["visit_id", "deadline"])
            .groupBy("branch", "window_start", "deadline")
            .agg(F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("purchased"), 1)).alias("purchases")))


def late_visit_stream(visits: DataFrame) -> DataFrame:
    """Visits that arrived after their window's deadline, each once."""
    flagged = _with_deadline(visits)
    deduped = flagged.withWatermark("ingested_at", DEDUP_DELAY).dropDuplicates(["visit_id", "ingested_at"])
    return deduped.where(F.col("ingested_at") > F.col("deadline")).select("branch", "window_start")


def publish_hourly_conversion(visits: DataFrame, windows_root: str, late_root: str, checkpoint: str) -> None:
    """Run the two visit streams: closed windows with their counted visits, and late visits per window.

    A window is written once, when no further visit can count for it.  Each
    micro-batch writes into a folder of its own that a repeated batch
    replaces.
    """
    def write_windows(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{windows_root}/batch_id={batch_id}")

    def write_late(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("branch", "window_start").agg(F.count(F.lit(1)).alias("late_dropped"))
        counts.write.mode("overwrite").parquet(f"{late_root}/batch_id={batch_id}")

    for root in (windows_root, late_root):
        ensure_folder(visits.sparkSession, root)
    _run(hourly_conversion_stream(visits).writeStream.outputMode("append").foreachBatch(write_windows),
         f"{checkpoint}/windows")
    _run(late_visit_stream(visits).writeStream.foreachBatch(write_late), f"{checkpoint}/late")


def closed_windows(spark: SparkSession, windows_root: str) -> DataFrame:
    """The windows written so far."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(windows_root).drop("batch_id")


def last_windows(visits: DataFrame, closed: DataFrame) -> DataFrame:
    """The windows still open when the input has ended, from the visits of the last hours.

    Windows close in the order of their deadlines, so these are the ones
    after the newest in ``closed``.
    """
    newest = closed.agg(F.max("window_start")).first()[0]
    recent = visits if newest is None else visits.where(F.col("started_at") >= F.lit(newest) + F.expr("INTERVAL 1 HOUR"))
    return hourly_conversion_stream(recent)


def late_counts(spark: SparkSession, late_root: str) -> DataFrame:
    """Late visits per branch and window, over all batches."""
    written = spark.read.schema("branch string, window_start timestamp, late_dropped long").parquet(late_root)
    return written.groupBy("branch", "window_start").agg(F.sum("late_dropped").alias("late_dropped"))


def windowed_web_conversion_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly web conversion per branch by event time, dropping visits that arrive too late.

    The input ends with the table, so the windows that are open then are
    final too and are written to a folder of their own.
    """
    base = run_folder(spark, data_dir, "windowed_web_conversion_stream", out_dir)
    publish_hourly_conversion(stream_table(spark, data_dir, "site_visits"), f"{base}/windows", f"{base}/late",
                              f"{base}/checkpoint")
    closed = closed_windows(spark, f"{base}/windows")
    last_windows(read_table(spark, data_dir, "site_visits"), closed).write.mode("overwrite").parquet(f"{base}/last_windows")
    windows = closed.unionByName(closed_windows(spark, f"{base}/last_windows"))
    late = late_counts(spark, f"{base}/late")
    same = windows["branch"].eqNullSafe(late["branch"]) & windows["window_start"].eqNullSafe(late["window_start"])
    return windows.join(late, same, "left").select(
        windows["branch"], windows["window_start"], "visits", "purchases",
        safe_ratio("purchases", "visits").alias("conversion"), F.coalesce("late_dropped", F.lit(0)).alias("late_dropped"))


def device_visit_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visit, purchase and revenue counts per device type, kept current as visits stream in."""
    base = run_folder(spark, data_dir, "device_visit_counts_stream", out_dir)
    publish_device_counts(stream_table(spark, data_dir, "site_visits"), f"{base}/devices", f"{base}/checkpoint")
    return read_current(spark, f"{base}/devices", "device string, visits long, purchases long, revenue double").select("device", "visits", "purchases", "revenue")


# Checks in DuckDB SQL over the same tables (final results equal the batch answers).
DEVICE_VISIT_COUNTS_STREAM_SQL = (
    "WITH v AS (SELECT DISTINCT ON (visit_id) *, lower(" + _q.trim("device") + ") AS d FROM site_visits) "
    "SELECT CASE WHEN d IS NULL OR d = '' THEN 'unknown' ELSE d END AS device, count(*) AS visits, "
    "count(*) FILTER (WHERE purchased) AS purchases, coalesce(sum(amount) FILTER (WHERE purchased), 0.0) AS revenue "
    "FROM v GROUP BY 1"
)

WINDOWED_WEB_CONVERSION_STREAM_SQL = (
    "WITH v AS (SELECT DISTINCT ON (visit_id) *, date_trunc('hour', started_at) AS ws FROM site_visits), "
    "f AS (SELECT *, ingested_at <= ws + INTERVAL 3 HOUR AS counted FROM v), "
    "g AS (SELECT branch, ws AS window_start, count(*) FILTER (WHERE counted) AS visits, "
    "count(*) FILTER (WHERE counted AND purchased) AS purchases, count(*) FILTER (WHERE NOT counted) AS late_dropped "
    "FROM f GROUP BY 1, 2) SELECT branch, window_start, visits, purchases, "
    "CAST(purchases AS DOUBLE) / visits AS conversion, late_dropped FROM g WHERE visits > 0"
)
