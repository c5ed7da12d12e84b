"""Merge-maintained tables: current profiles, profile history, contact states.

Each job merges a batch of delivered rows into a versioned table (see
``custalyst.sinks.tables``).  Merges are idempotent: a log of the version
keys seen so far keeps counts exact when rows are re-delivered, and late
rows never overwrite newer states.  The
``(spark, data_dir)`` entry points merge the whole delivered table and
return the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.operators.contacts import CONTACT_COLUMNS
from custalyst.operators.export_lines import is_usable_record, typed_record_columns, with_fields
from custalyst.operators.profiles import current_profiles, spend_total
from custalyst.plans import sql_snippets as _q
from custalyst.session import output_dir, shared_dir
from custalyst.operators.versions import latest_per_key, link_versions
from custalyst.sinks.tables import append_delta, commit_version, read_current, read_log
from custalyst.sources import read_table

SNAPSHOT_COLUMNS = ("customer_id", "branch", "education", "marital_status", "income", "dt_customer",
                    "mnt_wines", "mnt_fruits", "mnt_meat", "mnt_fish", "mnt_sweets", "mnt_gold",
                    "num_web_purchases", "num_web_visits_month", "response", "updated_at")


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, key: str, order_col: str,
                 seen_cols: list[str], count_name: str) -> DataFrame:
    """Merge ``batch`` into the table at ``root``: newest row per key plus a version count.

    Two stores live under ``root``: ``seen``, an append-only log of the
    distinct (key, ``seen_cols``) pairs merged so far, and ``current``, a
    versioned table of the newest row per key.  A merge appends only pairs
    not seen before, counts pairs per key from the log (a partial
    aggregation, so a key with many versions is combined per task) and
    commits the newest rows of the stored table and the batch, with the
    counts, as the next version.  Rows equal in key and ``order_col`` must
    be copies.  Merging the same batch again changes nothing, and an older
    row arriving late never replaces a newer one.
    """
    seen_root, current_root = f"{root}/seen", f"{root}/current"
    seen = read_log(spark, seen_root)
    current = read_current(spark, current_root)
    batch_seen = batch.select(key, *seen_cols).distinct()
    fresh = batch_seen if seen is None else batch_seen.join(seen, [key, *seen_cols], "left_anti")
    shared_dir(spark)
    fresh = fresh.checkpoint(eager=True)
    if current is not None and fresh.isEmpty():
        # Every version in the batch was merged before: the table stays as it is.
        return current
    counts = (fresh if seen is None else seen.unionByName(fresh)).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    rows = batch if current is None else current.drop(count_name).unionByName(batch)
    latest = latest_per_key(rows, key, order_col)
    merged = latest.join(counts, key, "left")
    committed = spark.read.parquet(commit_version(spark, current_root, merged))
    # The log comes last: after a stop in between, the next run merges the same batch again, with the same result.
    append_delta(spark, seen_root, fresh)
    return committed


def upsert_profile_snapshot(spark: SparkSession, root: str, profiles: DataFrame) -> DataFrame:
    """Merge delivered profile versions into the snapshot table; newest version wins."""
    batch = profiles.select(*SNAPSHOT_COLUMNS)
    return merge_latest(spark, root, batch, "customer_id", "updated_at", ["updated_at"], "version_count")


def profile_snapshot_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current typed profile per customer, with the number of distinct versions seen."""
    root = f"{output_dir(spark, 'profile_snapshot_upsert', out_dir, data_dir)}/snapshot"
    table = upsert_profile_snapshot(spark, root, read_table(spark, data_dir, "profiles"))
    return table.select(*[c for c in SNAPSHOT_COLUMNS if c != "updated_at"],
                        F.col("updated_at").cast("timestamp"), "version_count")


def upsert_contact_states(spark: SparkSession, root: str, contacts: DataFrame) -> DataFrame:
    """Merge recorded contact states; an older state arriving late never wins."""
    batch = contacts.select(*CONTACT_COLUMNS)
    return merge_latest(spark, root, batch, "contact_id", "recorded_at", ["recorded_at"], "states")


def contact_state_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current outcome of each contact, with the number of distinct states recorded."""
    root = f"{output_dir(spark, 'contact_state_upsert', out_dir, data_dir)}/contacts"
    table = upsert_contact_states(spark, root, read_table(spark, data_dir, "campaign_contacts"))
    return table.select(
        "contact_id", "customer_id", "campaign", "channel", F.col("contacted_at").cast("timestamp"),
        "accepted", "cost", "revenue", F.col("recorded_at").cast("timestamp"),
        "states")


def usable_line_records(lines: DataFrame) -> DataFrame:
    """Usable export lines (29+ fields, numeric id, education) as typed records."""
    cols = typed_record_columns()
    return (with_fields(lines).where(is_usable_record())
            .select("path", "line_no", "landed_at", *[c.alias(n) for n, c in cols.items()]))


def upsert_line_customers(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Merge usable export lines into the current-record table keyed by customer id.

    The winner is the line with the latest ``landed_at``, then greatest path,
    then greatest line number; versions are distinct source positions.
    """
    batch = usable_line_records(lines).select(
        "customer_id", "education", "spend_total", F.col("path").alias("source_path"), "line_no",
        F.struct("landed_at", "path", "line_no").alias("_order"))
    return merge_latest(spark, root, batch, "customer_id", "_order", ["source_path", "line_no"], "versions")


def line_customer_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current record per customer id merged from re-exported export lines."""
    root = f"{output_dir(spark, 'line_customer_latest', out_dir, data_dir)}/customers"
    lines = read_table(spark, data_dir, "profile_lines").select("path", "line_no", "landed_at", "value")
    table = upsert_line_customers(spark, root, lines)
    return table.select("customer_id", "education", "spend_total", "versions", "source_path")


def merge_profile_history(spark: SparkSession, root: str, profiles: DataFrame) -> DataFrame:
    """Add new profile versions to the history table and re-link validity intervals.

    Stored versions are never dropped; a version that gains a successor
    gets its ``valid_to`` set.  Copies of a version collapse to one row, and
    a delivery without new versions leaves the table as it is.
    """
    incoming = profiles.select(
        "customer_id", F.col("updated_at").cast("timestamp").alias("valid_from"), "education",
        spend_total().alias("spend_total"))
    current = read_current(spark, root)
    if current is not None and incoming.join(current, ["customer_id", "valid_from"], "left_anti").isEmpty():
        return current
    versions = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    versions = versions.dropDuplicates(["customer_id", "valid_from"])
    linked = link_versions(versions, "customer_id", "valid_from")
    linked = linked.select(
        "customer_id", F.col("version_no").cast("int"), "valid_from", F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"), "education", "spend_total")
    return spark.read.parquet(commit_version(spark, root, linked))


def profile_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full version history of each profile with validity intervals."""
    root = f"{output_dir(spark, 'profile_history', out_dir, data_dir)}/history"
    table = merge_profile_history(spark, root, read_table(spark, data_dir, "profiles"))
    return table.select("customer_id", "version_no", "valid_from", "valid_to", "is_current",
                        "education", "spend_total")


def snapshot_partitioned_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current profiles partitioned by branch and enrollment year; describe the folder.

    The folder is replaced on every run.  The returned rows count the
    profiles of each written partition, read back from the folder itself.
    """
    out = f"{output_dir(spark, 'snapshot_partitioned_export', out_dir, data_dir)}/profiles"
    current = current_profiles(read_table(spark, data_dir, "profiles"))
    current = current.withColumn("enrollment_year", F.year("dt_customer"))
    # Range partitioning keeps each partition folder to a few files while
    # splitting a busy branch over several writers.
    (current.repartitionByRange("branch", "enrollment_year", "customer_id")
     .write.mode("overwrite").partitionBy("branch", "enrollment_year").parquet(out))
    written = spark.read.parquet(out)
    return written.groupBy("branch", F.col("enrollment_year").cast("int").alias("enrollment_year")).agg(
        F.count(F.lit(1)).alias("customers"))


__all__ = [
    "contact_state_upsert", "line_customer_latest", "link_versions", "merge_latest", "merge_profile_history",
    "profile_history", "profile_snapshot_upsert", "snapshot_partitioned_export",
    "upsert_contact_states", "upsert_line_customers", "upsert_profile_snapshot",
]


# Checks in DuckDB SQL over the same tables (see ``sql_snippets``).
PROFILE_SNAPSHOT_UPSERT_SQL = (
    "WITH " + _q.CURRENT_PROFILES_CTE + ", vc AS (SELECT customer_id, count(DISTINCT updated_at) AS version_count "
    "FROM profiles GROUP BY 1) SELECT " + ", ".join(f"cur.{c}" for c in SNAPSHOT_COLUMNS)
    + ", vc.version_count FROM cur JOIN vc ON cur.customer_id = vc.customer_id"
)

CONTACT_STATE_UPSERT_SQL = (
    "WITH lc AS (SELECT * FROM campaign_contacts "
    "QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) = 1), "
    "s AS (SELECT contact_id, count(DISTINCT recorded_at) AS states FROM campaign_contacts GROUP BY 1) "
    "SELECT " + ", ".join(f"lc.{c}" for c in CONTACT_COLUMNS) + ", s.states FROM lc JOIN s USING (contact_id)"
)

LINE_CUSTOMER_LATEST_SQL = (
    "WITH " + _q.EXPORT_LINES_CTE + ", u AS (SELECT path, line_no, landed_at, CAST(" + _q.trim("fs[1]")
    + " AS BIGINT) AS customer_id, " + _q.trim("fs[3]") + " AS education, " + _q.spend_sum("fs")
    + " AS spend_total FROM lines WHERE t <> '' AND NOT " + _q.is_header("t") + " AND len(fs) >= 29 "
    "AND regexp_full_match(" + _q.trim("fs[1]") + ", '[0-9]{1,18}') AND " + _q.trim("fs[3]") + " <> ''), "
    "w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY customer_id "
    "ORDER BY landed_at DESC, path DESC, line_no DESC) = 1), "
    "v AS (SELECT customer_id, count(DISTINCT (path, line_no)) AS versions FROM u GROUP BY 1) "
    "SELECT w.customer_id, w.education, w.spend_total, v.versions, w.path AS source_path "
    "FROM w JOIN v USING (customer_id)"
)

PROFILE_HISTORY_SQL = (
    "WITH d AS (SELECT DISTINCT ON (customer_id, updated_at) * FROM profiles) "
    "SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version_no, updated_at AS valid_from, "
    "lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current, education, "
    + _q.PROFILE_SPEND + " AS spend_total FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)"
)

SNAPSHOT_PARTITIONED_EXPORT_SQL = (
    "WITH " + _q.CURRENT_PROFILES_CTE + " SELECT branch, CAST(year(dt_customer) AS INTEGER) AS enrollment_year, "
    "count(*) AS customers FROM cur GROUP BY 1, 2"
)
