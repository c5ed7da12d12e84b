"""Web conversion of campaign responders per enrollment year, from export lines.

The job mirrors the export system's conversion report: the first line of
the landing (ordered by path and line number) is the header and every
exact copy of it is dropped; records need all 29 fields, a trimmed
response flag of exactly ``1`` and an enrollment date that starts with a
lenient day-month-year.  Purchases and visits are summed per year and the
rate is their ratio (0.0 when no visits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import rate_report_line, safe_ratio
from custalyst.operators.cleaning import (
    coerce_numeric, drop_header_by_first_line, drop_unparseable_dates, enrollment_year, filter_flag_equals,
    filter_min_fields, with_comma_fields,
)
from custalyst.operators.export_lines import (
    EDUCATION_FIELD, ENROLLED_FIELD, FIELDS, RATE_MIN_FIELDS, RESPONDER_FLAG, RESPONSE_FIELD,
    WEB_PURCHASES_FIELD, WEB_VISITS_FIELD, f, tf,
)
from custalyst.operators.metrics import grouped_multi_sum
from custalyst.plans import sql_snippets as _q
from custalyst.session import output_dir, shared_dir
from custalyst.sinks import sink_ordered_text
from custalyst.sources import read_table, scan_ordered_text_lines


def responder_records(lines: DataFrame) -> DataFrame:
    """``year, education, purchases, visits`` of every responder in header-free export lines."""
    wide = filter_min_fields(with_comma_fields(lines.select("value"), name=FIELDS), RATE_MIN_FIELDS, FIELDS)
    records = wide.select(
        f(RESPONSE_FIELD).alias("response"), f(ENROLLED_FIELD).alias("enrolled"),
        F.nullif(tf(EDUCATION_FIELD), F.lit("")).alias("education"),
        f(WEB_PURCHASES_FIELD).alias("purchases"), f(WEB_VISITS_FIELD).alias("visits"))
    responders = drop_unparseable_dates(filter_flag_equals(records, "response", RESPONDER_FLAG), "enrolled")
    return enrollment_year(coerce_numeric(responders, ["purchases", "visits"]), "enrolled")


def responder_rates(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, purchases, visits and rate from header-free export lines."""
    sums = grouped_multi_sum(responder_records(lines), keys, {c: F.col(c) for c in ("purchases", "visits")})
    return sums.withColumn("rate", safe_ratio("purchases", "visits"))


def conversion_report(spark: SparkSession, lines: DataFrame, out_path: str, replace: bool = True) -> DataFrame:
    """Run the conversion job on ``lines`` and write the ordered text report.

    ``replace=False`` makes the write fail when ``out_path`` exists.  Returns
    ``year int, rate double, report string``.
    """
    rates = responder_rates(drop_header_by_first_line(lines), ["year"])
    report = rates.select("year", "rate", rate_report_line("year", "rate").alias("report"))
    # One row per year: materialize once, then write and return the same rows.
    shared_dir(spark)
    report = report.checkpoint(eager=True)
    sink_ordered_text(report, out_path, "report", ["year"], replace=replace, single_file=True)
    return report


def web_conversion_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           replace: bool = True) -> DataFrame:
    """Responder web conversion per enrollment year as an ordered text report."""
    out = output_dir(spark, "web_conversion_by_year", out_dir, data_dir)
    lines = read_table(spark, data_dir, "profile_lines").select("path", "line_no", "value")
    return conversion_report(spark, lines, f"{out}/report", replace=replace)


def web_conversion_by_year_from_text(spark: SparkSession, landing: str, out_dir: str,
                                     replace: bool = True) -> DataFrame:
    """The same job reading landed export files as plain text."""
    return conversion_report(spark, scan_ordered_text_lines(spark, landing), f"{out_dir}/report", replace=replace)


def conversion_by_year_and_education_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responder web conversion per enrollment year and education, from export lines.

    Same line rules as ``web_conversion_by_year`` (first-line header copies
    dropped, 29 fields, flag exactly ``1``, lenient date), split further by
    the trimmed education label (empty becomes null) to show which groups
    drive the yearly rate.
    """
    lines = read_table(spark, data_dir, "profile_lines").select("path", "line_no", "value")
    return responder_rates(drop_header_by_first_line(lines), ["year", "education"])


# Check in DuckDB SQL over the same tables (see ``sql_snippets``).
_RATE_ROWS = (
    "r AS (SELECT CAST(year(" + _q.lenient_date("fs[8]") + ") AS INTEGER) AS year, "
    + _q.java_double_or_zero("fs[17]") + " AS p, " + _q.java_double_or_zero("fs[20]") + " AS v "
    "FROM l WHERE len(fs) >= 29 AND " + _q.trim("fs[29]") + " = '1')"
)

WEB_CONVERSION_BY_YEAR_SQL = (
    "WITH h AS (SELECT value AS hv FROM profile_lines ORDER BY path, line_no LIMIT 1), "
    "l AS (SELECT string_split(value, ',') AS fs FROM profile_lines "
    "WHERE value IS DISTINCT FROM (SELECT hv FROM h)), "
    + _RATE_ROWS + ", "
    "s AS (SELECT year, sum(p) AS p, sum(v) AS v FROM r WHERE year IS NOT NULL GROUP BY year), "
    "o AS (SELECT year, CASE WHEN v = 0 THEN 0.0 ELSE p / v END AS rate FROM s) "
    "SELECT year, rate, CAST(year AS VARCHAR) || chr(9) || " + _q.decimal4("rate")
    + " || chr(9) || '(' || " + _q.decimal4("rate * 100") + " || '%)' AS report FROM o"
)

CONVERSION_BY_YEAR_AND_EDUCATION_FROM_LINES_SQL = (
    "WITH h AS (SELECT value AS hv FROM profile_lines ORDER BY path, line_no LIMIT 1), "
    "l AS (SELECT string_split(value, ',') AS fs FROM profile_lines "
    "WHERE value IS DISTINCT FROM (SELECT hv FROM h)), "
    "r AS (SELECT CAST(year(" + _q.lenient_date("fs[8]") + ") AS INTEGER) AS year, "
    + _q.education_label("fs[3]") + " AS education, "
    + _q.java_double_or_zero("fs[17]") + " AS p, " + _q.java_double_or_zero("fs[20]") + " AS v "
    "FROM l WHERE len(fs) >= 29 AND " + _q.trim("fs[29]") + " = '1'), "
    "s AS (SELECT year, education, sum(p) AS purchases, sum(v) AS visits FROM r WHERE year IS NOT NULL GROUP BY 1, 2) "
    "SELECT year, education, purchases, visits, " + _q.ratio("purchases", "visits") + " AS rate FROM s"
)
