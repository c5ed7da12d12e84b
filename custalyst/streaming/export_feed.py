"""Stream jobs over landing export lines.

Export files land as Parquet batches of lines (``path, branch, line_no,
value, landed_at``).  The jobs read the landing folder with Structured
Streaming, checkpoint their progress and write each micro-batch's output
idempotently (a replayed batch rewrites the same folder), so a restart
after a stop neither skips nor repeats a line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custalyst.operators.export_lines import (
    feed_reject_reason, is_usable_record, spend_records, typed_record_columns, with_fields,
)
from custalyst.operators.ranking import top_k_distinct_values
from custalyst.plans import sql_snippets as _q
from custalyst.session import output_dir
from custalyst.sinks.tables import commit_version, ensure_folder, read_current
from custalyst.sources import stream_table

RECORD_SCHEMA = (
    "path string, line_no long, landed_at timestamp_ntz, customer_id long, education string, "
    "spend_total double, web_purchases double, web_visits double, responded boolean")


def landing_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files as a stream (oldest files first); it may still have to be made."""
    ensure_folder(spark, landing)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_export_lines(lines: DataFrame, records_dir: str, quarantine_dir: str, checkpoint: str) -> None:
    """Append usable lines as typed records and unusable ones, with a reason, to quarantine.

    Each micro-batch writes ``batch_id=<n>`` folders with overwrite, so a
    batch replayed after a failure replaces its own output.  A line that
    lands again (same path and line number), in the same batch or a later
    one, gives one record.  ``<records_dir>-files`` lists the export files of
    every batch, so a batch reads only those earlier records that came with
    one of its own files, and none when all its files are new.  The lines are
    read again for each output: split into fields, they take many times the
    size of their files.
    """
    cols = typed_record_columns()
    files_dir = f"{records_dir}-files"
    ensure_folder(lines.sparkSession, files_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = with_fields(batch)
        usable = (parsed.where(is_usable_record())
                  .select("path", "line_no", "landed_at", *[c.alias(n) for n, c in cols.items()])
                  .dropDuplicates(["path", "line_no"]))
        earlier = (spark.read.schema("path string, batch_id long").parquet(files_dir).where(F.col("batch_id") < batch_id)
                   .join(batch.select("path").distinct(), "path", "left_semi").select("batch_id").distinct())
        folders = [f"{records_dir}/batch_id={row.batch_id}" for row in earlier.collect()]
        if folders:
            usable = usable.join(spark.read.schema("path string, line_no long").parquet(*folders), ["path", "line_no"], "left_anti")
        rejected = (parsed.withColumn("reason", feed_reject_reason()).where(F.col("reason").isNotNull())
                    .select("path", "line_no", "branch", "value", "landed_at", "reason"))
        written = f"{records_dir}/batch_id={batch_id}"
        usable.write.mode("overwrite").parquet(written)
        rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        (spark.read.schema("path string").parquet(written).distinct()
         .write.mode("overwrite").parquet(f"{files_dir}/batch_id={batch_id}"))

    ensure_folder(lines.sparkSession, records_dir)
    _run(lines.writeStream.foreachBatch(write_batch), checkpoint)


def run_folder(spark: SparkSession, data_dir: str, job: str, out_dir: str | None) -> str:
    """A new folder for the tables and checkpoint of one backfill."""
    return f"{output_dir(spark, job, out_dir, data_dir)}/run-{uuid.uuid4().hex[:12]}"


def profile_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed record table built incrementally from the landed export lines."""
    base = run_folder(spark, data_dir, "profile_feed_ingest", out_dir)
    ingest_export_lines(stream_table(spark, data_dir, "profile_lines"), f"{base}/records", f"{base}/quarantine",
                        f"{base}/checkpoint")
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{base}/records")
    return records.select("path", "line_no", F.col("landed_at").cast("timestamp"), "customer_id", "education",
                          "spend_total", "web_purchases", "web_visits", "responded")


def spend_totals_stream(lines: DataFrame) -> DataFrame:
    """Running spend totals and line counts per education over a line stream."""
    return spend_records(lines).groupBy("education").agg(
        F.sum("spend").alias("total"), F.count(F.lit(1)).alias("lines"))


def publish_spend_totals(lines: DataFrame, totals_root: str, checkpoint: str,
                         top_root: str | None = None, k: int = 3) -> None:
    """Keep per-education totals (and optionally the top ``k``) current as lines land.

    The aggregation state holds one row per education; in complete mode
    every micro-batch hands the whole (small) result to ``foreachBatch``,
    which publishes it as a new table version.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit_version(spark, totals_root, batch)
        if top_root:
            commit_version(spark, top_root, top_k_distinct_values(batch, "education", "total", k))

    _run(spend_totals_stream(lines).writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def streaming_spend_totals_by_education(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-education spend totals kept current as export files land."""
    base = run_folder(spark, data_dir, "streaming_spend_totals_by_education", out_dir)
    publish_spend_totals(stream_table(spark, data_dir, "profile_lines"), f"{base}/totals", f"{base}/checkpoint")
    return read_current(spark, f"{base}/totals", "education string, total double, lines long").select("education", "total", "lines")


def streaming_top_education_by_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current top three education levels by spend, republished after each batch."""
    base = run_folder(spark, data_dir, "streaming_top_education_by_spend", out_dir)
    publish_spend_totals(stream_table(spark, data_dir, "profile_lines"), f"{base}/totals", f"{base}/checkpoint",
                         top_root=f"{base}/top")
    return read_current(spark, f"{base}/top", "education string, total double").select("education", "total")


# Checks in DuckDB SQL over the same tables (final results equal the batch answers).
PROFILE_FEED_INGEST_SQL = (
    "WITH " + _q.EXPORT_LINES_CTE + ", u AS (SELECT DISTINCT ON (path, line_no) path, line_no, landed_at, "
    "CAST(" + _q.trim("fs[1]") + " AS BIGINT) AS customer_id, " + _q.trim("fs[3]") + " AS education, "
    + _q.spend_sum("fs") + " AS spend_total, " + _q.java_double_or_zero("fs[17]") + " AS web_purchases, "
    + _q.java_double_or_zero("fs[20]") + " AS web_visits, coalesce(" + _q.trim("fs[29]") + " = '1', false) AS responded "
    "FROM lines WHERE t <> '' AND NOT " + _q.is_header("t") + " AND len(fs) >= 29 "
    "AND regexp_full_match(" + _q.trim("fs[1]") + ", '[0-9]{1,18}') AND " + _q.trim("fs[3]") + " <> '') "
    "SELECT * FROM u"
)

STREAMING_SPEND_TOTALS_BY_EDUCATION_SQL = (
    "WITH " + _q.SPEND_RECORDS_CTE + " SELECT education, sum(spend) AS total, count(*) AS lines FROM recs GROUP BY 1"
)

STREAMING_TOP_EDUCATION_BY_SPEND_SQL = (
    "WITH " + _q.SPEND_TOTALS_CTE
    + ", d AS (SELECT total, max(education) AS education FROM totals GROUP BY total)"
    " SELECT education, total FROM d ORDER BY total DESC LIMIT 3"
)
