"""Data-quality audits and typed views of landed export lines.

Each landed export file arrives as numbered lines (``path``, ``line_no``)
from a branch.  These jobs classify the lines the way the spend and
conversion jobs read them, so that bad feeds can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import comma_fields, is_lenient_dmy, is_strict_dmy, safe_ratio, trimmed
from custalyst.operators.export_lines import (
    EDUCATION_FIELD, ENROLLED_FIELD, FIELDS, RATE_MIN_FIELDS, RESPONDER_FLAG, RESPONSE_FIELD,
    SPEND_MIN_FIELDS, f, field_count, is_blank, is_header, line_kind, parse_export_lines,
    reject_export_lines, tf, with_fields,
)
from custalyst.plans import sql_snippets as _q
from custalyst.plans.profile_reports import CANONICAL_EDUCATION
from custalyst.session import output_dir
from custalyst.sources import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed export lines."""
    lines = read_table(spark, data_dir, "profile_lines")
    return lines


def profile_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records (trimmed text fields, Java-double measures) with their source position."""
    return parse_export_lines(_lines(spark, data_dir))


def profile_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine lines the jobs cannot use, with the first rule each fails.

    The quarantined lines are written to their own Parquet table (replacing
    an earlier run) and returned from it.
    """
    out = output_dir(spark, "profile_line_rejects", out_dir, data_dir)
    rejects = reject_export_lines(_lines(spark, data_dir))
    rejects.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _record_lines(lines: DataFrame, min_fields: int) -> DataFrame:
    return with_fields(lines).where(~is_blank() & ~is_header() & (field_count() >= min_fields))


def education_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw education value of record lines with its cleaned form and line count."""
    records = _record_lines(_lines(spark, data_dir), SPEND_MIN_FIELDS)
    raw = F.get(comma_fields("value"), EDUCATION_FIELD)
    counts = records.groupBy(raw.alias("raw")).agg(F.count(F.lit(1)).alias("lines"))
    t = trimmed("raw")
    case_match = F.lit(None).cast("string")
    for label in reversed(CANONICAL_EDUCATION):
        case_match = F.when(F.lower(t) == label.lower(), F.lit(label)).otherwise(case_match)
    return counts.select("raw", t.alias("trimmed"), "lines",
                         t.isin(*CANONICAL_EDUCATION).alias("canonical"), case_match.alias("case_match"))


def enrollment_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, record lines whose enrollment date is strict, lenient-only or unreadable."""
    records = _record_lines(_lines(spark, data_dir), RATE_MIN_FIELDS)
    strict = is_strict_dmy(f(ENROLLED_FIELD))
    lenient = ~strict & is_lenient_dmy(f(ENROLLED_FIELD))
    return records.groupBy("branch").agg(
        F.count(F.when(strict, 1)).alias("strict"),
        F.count(F.when(lenient, 1)).alias("lenient"),
        F.count(F.when(~strict & ~lenient, 1)).alias("bad"))


def response_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw response-flag spelling of full-width lines and whether it counts as a responder."""
    fields = comma_fields("value")
    flags = (_lines(spark, data_dir).select("value")
             .select(fields.alias(FIELDS))
             .where(field_count() >= RATE_MIN_FIELDS)
             .groupBy(f(RESPONSE_FIELD).alias("flag")).agg(F.count(F.lit(1)).alias("lines")))
    return flags.select("flag", "lines", F.coalesce(trimmed("flag") == RESPONDER_FLAG, F.lit(False)).alias("counted"))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fields(_lines(spark, data_dir)).withColumn("kind", line_kind())


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts by kind (blank, header, short, record) for every landed file."""
    kind = F.col("kind")
    out = _classified(spark, data_dir).groupBy("path").agg(
        F.any_value("branch").alias("branch"), F.any_value("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == "blank", 1)).alias("blank_lines"),
        F.count(F.when(kind == "header", 1)).alias("header_lines"),
        F.count(F.when(kind == "short", 1)).alias("short_lines"),
        F.count(F.when(kind == "record", 1)).alias("record_lines"),
        F.bool_or((F.col("line_no") == 0) & (kind == "header")).alias("first_is_header"))
    return out.select("path", "branch", F.col("landed_at").cast("timestamp"), "lines", "blank_lines",
                      "header_lines", "short_lines", "record_lines", "first_is_header")


def _file_day() -> F.Column:
    return F.try_to_date(F.regexp_extract("path", r"day=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def branch_feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable share of landed export volume per listed branch, with late files.

    Lines are counted per file and files per branch, so no line is sent on
    for the distinct counts.  A file without a day in its path is never late.
    """
    kind = F.col("kind")
    late = F.to_date("landed_at") > _file_day()
    per_file = _classified(spark, data_dir).groupBy("branch", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == "record", 1)).alias("record_lines"),
        F.count(F.when(kind == "header", 1)).alias("_headers"),
        F.bool_or(late).alias("_late"))
    per_branch = per_file.groupBy("branch").agg(
        F.count("path").alias("files"), F.sum("lines").alias("lines"), F.sum("record_lines").alias("record_lines"),
        F.sum("_headers").alias("_headers"), F.count(F.when(F.col("_late"), F.col("path"))).alias("late_files"))
    branches = read_table(spark, data_dir, "branches").select("branch_code", "branch_name", "region")
    out = branches.join(per_branch, branches["branch_code"] == per_branch["branch"], "left")
    usable = F.col("lines") - F.col("_headers")
    return out.select(
        "branch_code", "branch_name", "region",
        F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("record_lines", F.lit(0)).alias("record_lines"),
        safe_ratio("record_lines", usable, None).alias("record_share"),
        F.coalesce("late_files", F.lit(0)).alias("late_files"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Order-independent fingerprint of each path's set of distinct (line_no, value) pairs.

    Two 60-bit slices of a SHA-256 of every distinct pair are summed as
    decimals (no overflow), together with the pair count: equal sets give
    equal fingerprints, and unequal sets collide with negligible
    probability.  Repeats are dropped by digest, so the text itself is never
    shuffled, and no file is ever gathered into one row.
    """
    digest = F.sha2(F.concat_ws("\u0001", F.col("line_no").cast("string"), F.col("value")), 256)
    pairs = lines.select("path", F.substring(digest, 1, 30).alias("digest")).distinct()
    part1 = F.conv(F.substring("digest", 1, 15), 16, 10).cast("decimal(38,0)")
    part2 = F.conv(F.substring("digest", 16, 15), 16, 10).cast("decimal(38,0)")
    return pairs.groupBy("path").agg(
        F.count(F.lit(1)).alias("_pairs"), F.sum(part1).alias("_h1"), F.sum(part2).alias("_h2"))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths whose content repeats another path's, with the first path of each copy group."""
    prints = file_fingerprints(_lines(spark, data_dir))
    groups = prints.groupBy("_pairs", "_h1", "_h2").agg(
        F.min("path").alias("group_first"), F.count(F.lit(1)).alias("copies"))
    return (prints.join(groups.where(F.col("copies") >= 2), ["_pairs", "_h1", "_h2"])
            .select("path", "group_first", "copies"))


# Checks in DuckDB SQL over the same tables (see ``sql_snippets``).
_REC = ("WITH " + _q.EXPORT_LINES_CTE + ", rec AS (SELECT *, string_split(value, ',') AS rf FROM lines "
        "WHERE t <> '' AND NOT " + _q.is_header("t") + " AND len(fs) >= {n})")

PROFILE_LINE_PARSE_SQL = (
    _REC.format(n=15) + " SELECT path, line_no, CAST(len(fs) AS INTEGER) AS field_count, "
    + _q.trim("fs[1]") + " AS customer_ref, " + _q.trim("fs[3]") + " AS education, "
    + _q.trim("fs[8]") + " AS dt_text, "
    + ", ".join(f"{_q.java_double(f'fs[{i + 1}]')} AS spend_{n}" for n, i in
                zip(("wines", "fruits", "meat", "fish", "sweets", "gold"), range(9, 15)))
    + ", " + _q.java_double("fs[17]") + " AS web_purchases, " + _q.java_double("fs[20]") + " AS web_visits, "
    + _q.trim("fs[29]") + " AS response_text FROM rec"
)

PROFILE_LINE_REJECTS_SQL = (
    "WITH " + _q.EXPORT_LINES_CTE + ", r AS (SELECT path, line_no, branch, value, CASE "
    "WHEN t = '' THEN 'blank' WHEN " + _q.is_header("t") + " THEN 'header' "
    "WHEN len(fs) < 15 THEN 'short' WHEN " + _q.trim("fs[3]") + " = '' THEN 'no_education' "
    "WHEN len(fs) < 29 THEN 'short_for_rate' "
    "WHEN NOT regexp_matches(" + _q.trim("fs[8]") + ", '" + _q.LENIENT + "') THEN 'bad_date' END AS reason "
    "FROM lines) SELECT * FROM r WHERE reason IS NOT NULL"
)

EDUCATION_LABEL_AUDIT_SQL = (
    _REC.format(n=15) + ", c AS (SELECT rf[3] AS raw, count(*) AS lines FROM rec GROUP BY 1) "
    "SELECT raw, " + _q.trim("raw") + " AS trimmed, lines, "
    + _q.trim("raw") + " IN ('Graduation', 'PhD', 'Master', '2n Cycle', 'Basic') AS canonical, "
    "CASE lower(" + _q.trim("raw") + ") WHEN 'graduation' THEN 'Graduation' WHEN 'phd' THEN 'PhD' "
    "WHEN 'master' THEN 'Master' WHEN '2n cycle' THEN '2n Cycle' WHEN 'basic' THEN 'Basic' END AS case_match FROM c"
)

ENROLLMENT_DATE_AUDIT_SQL = (
    _REC.format(n=29) + ", k AS (SELECT branch, " + _q.trim("fs[8]") + " AS d FROM rec), "
    "c AS (SELECT branch, coalesce(regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "AND try_strptime(d, '%d-%m-%Y') IS NOT NULL, false) AS strict, "
    "coalesce(regexp_matches(d, '" + _q.LENIENT + "'), false) AS lenient FROM k) "
    "SELECT branch, count(*) FILTER (WHERE strict) AS strict, count(*) FILTER (WHERE NOT strict AND lenient) AS lenient, "
    "count(*) FILTER (WHERE NOT strict AND NOT lenient) AS bad FROM c GROUP BY 1"
)

RESPONSE_FLAG_AUDIT_SQL = (
    "WITH l AS (SELECT string_split(value, ',') AS rf FROM profile_lines), "
    "c AS (SELECT rf[29] AS flag, count(*) AS lines FROM l WHERE len(rf) >= 29 GROUP BY 1) "
    "SELECT flag, lines, coalesce(" + _q.trim("flag") + " = '1', false) AS counted FROM c"
)

_KINDS = ("WITH " + _q.EXPORT_LINES_CTE + ", k AS (SELECT *, CASE WHEN t = '' THEN 'blank' WHEN "
          + _q.is_header("t") + " THEN 'header' WHEN len(fs) < 29 THEN 'short' ELSE 'record' END AS kind FROM lines)")

FEED_FILE_QUALITY_SQL = (
    _KINDS + " SELECT path, any_value(branch) AS branch, any_value(landed_at) AS landed_at, count(*) AS lines, "
    "count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'header') AS header_lines, "
    "count(*) FILTER (WHERE kind = 'short') AS short_lines, count(*) FILTER (WHERE kind = 'record') AS record_lines, "
    "coalesce(bool_or(line_no = 0 AND kind = 'header'), false) AS first_is_header FROM k GROUP BY 1"
)

BRANCH_FEED_SCORECARD_SQL = (
    _KINDS + ", s AS (SELECT branch, count(DISTINCT path) AS files, count(*) AS lines, "
    "count(*) FILTER (WHERE kind = 'record') AS record_lines, count(*) FILTER (WHERE kind = 'header') AS headers, "
    "count(DISTINCT path) FILTER (WHERE CAST(landed_at AS DATE) > "
    "CAST(regexp_extract(path, 'day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS late_files FROM k GROUP BY 1) "
    "SELECT b.branch_code, b.branch_name, b.region, coalesce(files, 0) AS files, coalesce(lines, 0) AS lines, "
    "coalesce(record_lines, 0) AS record_lines, " + _q.ratio("record_lines", "lines - headers", "NULL")
    + " AS record_share, coalesce(late_files, 0) AS late_files FROM branches b LEFT JOIN s ON s.branch = b.branch_code"
)

RESENT_FILE_DETECTION_SQL = (
    "WITH p AS (SELECT DISTINCT path, line_no, value FROM profile_lines), "
    "f AS (SELECT path, list(line_no || ':' || value ORDER BY line_no, value) AS content FROM p GROUP BY 1), "
    "g AS (SELECT content, min(path) AS group_first, count(*) AS copies FROM f GROUP BY 1) "
    "SELECT f.path, g.group_first, g.copies FROM f JOIN g USING (content) WHERE g.copies >= 2"
)
