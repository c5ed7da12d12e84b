"""Three text reports from one reading of plain text export files."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import is_lenient_dmy, java_double_or_zero, key_total_line, lenient_dmy_date, rate_report_line, safe_ratio
from custalyst.operators.export_lines import (
    EDUCATION_FIELD, ENROLLED_FIELD, RATE_MIN_FIELDS, RESPONDER_FLAG, RESPONSE_FIELD, SPEND_MIN_FIELDS,
    WEB_PURCHASES_FIELD, WEB_VISITS_FIELD, f, field_count, is_blank, is_header, line_spend, tf, with_fields,
)
from custalyst.operators.ranking import top_k_distinct_values, with_global_position
from custalyst.session import shared_dir
from custalyst.sinks import sink_ordered_text
from custalyst.sources import scan_text_lines


def first_text_line(lines: DataFrame) -> str | None:
    """The first line of the first file of ``lines`` by path that has one; only the starts of files are read."""
    for file in sorted(lines.inputFiles(), key=unquote):
        start = lines.sparkSession.read.text(unquote(file)).where("_metadata.file_block_start = 0").first()
        if start is not None:
            return start["value"]
    return None


def line_measures(lines: DataFrame, header: str | None) -> DataFrame:
    """``education, year, spend, purchases, visits`` summed over all lines, from one split of each.

    ``education`` is null for lines that the spend reports skip, ``year`` for
    those that the conversion report skips.  ``header`` is a line whose
    copies are no records for the conversion report.
    """
    counts_spend = ~is_blank() & ~is_header() & (field_count() >= SPEND_MIN_FIELDS) & (tf(EDUCATION_FIELD) != "")
    counts_rate = (
        ~F.col("value").eqNullSafe(F.lit(header)) & (field_count() >= RATE_MIN_FIELDS)
        & (tf(RESPONSE_FIELD) == RESPONDER_FLAG) & is_lenient_dmy(f(ENROLLED_FIELD)))
    records = with_fields(lines).select(
        F.when(counts_spend, tf(EDUCATION_FIELD)).alias("education"), F.when(counts_spend, line_spend()).alias("spend"),
        F.when(counts_rate, F.year(lenient_dmy_date(f(ENROLLED_FIELD)))).alias("year"),
        F.when(counts_rate, java_double_or_zero(f(WEB_PURCHASES_FIELD))).alias("purchases"),
        F.when(counts_rate, java_double_or_zero(f(WEB_VISITS_FIELD))).alias("visits"))
    return (records.where("education IS NOT NULL OR year IS NOT NULL")
            .groupBy("education", "year").agg(*[F.sum(c).alias(c) for c in ("spend", "purchases", "visits")]))


def reports_from_text(spark: SparkSession, landing: str, out_dir: str, k: int = 3) -> DataFrame:
    """Write the top groups, the full spend ranking and the yearly conversion of a folder of export files.

        python -m custalyst plans.text_reports.reports_from_text /landing --out-dir /reports

    LF, CR and CRLF end a line.  The reports are the text folders ``top``,
    ``ranking`` and ``conversion`` below ``out_dir``, whose part files
    concatenate in report order; those of an earlier run are replaced.
    Returns the report lines with ``report, position, key, value``.
    """
    shared_dir(spark)
    # The folder is listed once for both.
    lines = scan_text_lines(spark, landing)
    measures = line_measures(lines.select("value"), first_text_line(lines)).checkpoint()
    totals = measures.where("education IS NOT NULL").groupBy("education").agg(F.sum("spend").alias("total"))
    rates = measures.where("year IS NOT NULL").groupBy("year").agg(
        F.sum("purchases").alias("purchases"), F.sum("visits").alias("visits")).withColumn("rate", safe_ratio("purchases", "visits"))

    by_total = [F.col("total").desc(), F.col("education").asc()]
    spend_line = key_total_line("education", "total")
    ordered = {
        "top": (top_k_distinct_values(totals, "education", "total", k), by_total, "education", "total", spend_line),
        "ranking": (totals, by_total, "education", "total", spend_line),
        "conversion": (rates, [F.col("year").asc()], "year", "rate", rate_report_line("year", "rate")),
    }
    reports = []
    for name, (rows, order, key, value, line) in ordered.items():
        report = with_global_position(rows, order).select(
            F.lit(name).alias("report"), F.col("position").cast("int"), F.col(key).cast("string").alias("key"),
            F.col(value).alias("value"), line.alias("line"))
        sink_ordered_text(report, f"{out_dir.rstrip('/')}/{name}", "line", ["position"], replace=True)
        reports.append(report)
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
