"""Spend jobs over raw export lines: totals per education, top groups, rankings.

The line rules are those of the export system: trim the line, skip blank
and header-like lines, split on every comma, need 15 fields and a
non-empty education (field 2, trimmed, case-sensitive), and add the six
spend fields read as Java doubles with unreadable text counting 0.
Repeated lines count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import key_total_line
from custalyst.operators.export_lines import spend_records
from custalyst.operators.metrics import grouped_sum
from custalyst.operators.ranking import top_k_distinct_values, with_global_position
from custalyst.operators.totals_lines import valid_totals
from custalyst.plans import sql_snippets as _q
from custalyst.session import output_dir, shared_dir
from custalyst.sinks import sink_totals_tsv
from custalyst.sources import read_table, scan_text_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of the export lines."""
    return read_table(spark, data_dir, "profile_lines").select("value")


def education_spend_totals(lines: DataFrame) -> DataFrame:
    """``education string, total double`` from export lines (column ``value``)."""
    return grouped_sum(spend_records(lines.select("value")), "education", "spend")


def read_stored_totals(spark: SparkSession, path: str, key: str = "education") -> DataFrame:
    """Valid ``key<TAB>total`` lines of a stored totals folder."""
    return valid_totals(scan_text_lines(spark, path)).select(F.col("key").alias(key), "total")


def spend_totals_from_lines(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Stage one of the spend job: per-education totals, also written as one TSV file.

    Replaces earlier output at ``out_path`` and returns ``education, total,
    line``.  The rows come from the totals themselves, because a name that
    holds a line break cannot be read back from text.
    """
    shared_dir(spark)
    totals = education_spend_totals(lines).checkpoint()
    sink_totals_tsv(totals, out_path, "education", "total", single_file=True, replace=True)
    return totals.select("education", "total", key_total_line("education", "total").alias("line"))


def spend_totals_by_education(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-education spend totals from raw export lines, stored as ``education<TAB>total``."""
    out = output_dir(spark, "spend_totals_by_education", out_dir, data_dir)
    return spend_totals_from_lines(spark, _lines(spark, data_dir), f"{out}/totals")


def top_groups_by_spend(spark: SparkSession, lines: DataFrame, out: str, k: int = 3) -> DataFrame:
    """The two-stage spend job: totals to TSV, then the top ``k`` distinct totals.

    Stage two keeps the ``k`` largest distinct totals; a tied total is shown
    once, with the greatest education.  Both stages are also written as
    ``education<TAB>total`` files, replacing earlier output.
    """
    totals = spend_totals_from_lines(spark, lines, f"{out}/totals")
    top = top_k_distinct_values(totals, "education", "total", k).select("education", "total")
    sink_totals_tsv(top, f"{out}/result", "education", "total", single_file=True, replace=True)
    return top


def top_education_by_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           k: int = 3) -> DataFrame:
    """Top ``k`` distinct education spend totals from the landed export lines."""
    out = output_dir(spark, "top_education_by_spend", out_dir, data_dir)
    return top_groups_by_spend(spark, _lines(spark, data_dir), out, k)


def top_education_by_spend_from_text(spark: SparkSession, landing: str, out_dir: str,
                                     k: int = 3) -> DataFrame:
    """The same job reading landed export files as plain text."""
    return top_groups_by_spend(spark, scan_text_lines(spark, landing), out_dir, k)


def spend_ranking(lines: DataFrame, out_path: str) -> DataFrame:
    """Every education of ``lines`` ranked by total spend (ties kept), written in rank order.

    ``position`` is the 1-based row number ordering by total descending and
    then education ascending; the ``education<TAB>total`` lines are written
    in that order over part files that concatenate in order.
    """
    totals = education_spend_totals(lines)
    ranked = with_global_position(totals, [F.col("total").desc(), F.col("education").asc()])
    ranked.select(key_total_line("education", "total").alias("value")) \
        .write.mode("overwrite").text(out_path)
    return ranked.select(F.col("position").cast("int"), "education", "total")


def education_spend_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full ranking of education levels by total spend from the landed export lines."""
    out = output_dir(spark, "education_spend_ranking", out_dir, data_dir)
    return spend_ranking(_lines(spark, data_dir), f"{out}/ranking")


def education_spend_ranking_from_text(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """The same job reading landed export files as plain text."""
    return spend_ranking(scan_text_lines(spark, landing), f"{out_dir}/ranking")


def top_education_by_spend_with_ties(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Ordinary top ``k``: educations by total descending, then name; ties are separate rows."""
    totals = education_spend_totals(_lines(spark, data_dir))
    return totals.orderBy(F.col("total").desc(), F.col("education").asc()).limit(k)


def branch_spend_totals(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Spend per branch and education of export lines (``branch, value``), with branch name and region.

    Lines are totalled before the join, so each branch brings a few rows; a
    branch missing from the list keeps its rows without name and region.
    """
    totals = (spend_records(lines.select("branch", "value"))
              .groupBy("branch", "education").agg(F.sum("spend").alias("total"), F.count(F.lit(1)).alias("lines")))
    names = branches.select(F.col("branch_code").alias("branch"), "branch_name", "region")
    return totals.join(names, "branch", "left").select("branch", "branch_name", "region", "education", "total", "lines")


def branch_spend_totals_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly spend report: per-branch, per-education totals of the landed export lines."""
    return branch_spend_totals(read_table(spark, data_dir, "profile_lines"), read_table(spark, data_dir, "branches"))


def sampled_spend_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                           seed: int | None = None) -> DataFrame:
    """Estimate total spend per education from a Bernoulli sample of lines, with its standard error.

    Each line is kept independently with probability ``fraction`` before any
    parsing, so the job reads every line but parses only the sample.  For
    ``p = fraction`` the estimate ``sum(y) / p`` is unbiased, and
    ``sum(y^2) (1 - p) / p^2`` over the kept lines is an unbiased estimate of
    its variance; ``std_error`` is its square root.
    """
    lines = read_table(spark, data_dir, "profile_lines").select("value")
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    p = float(fraction)
    return (spend_records(sample).groupBy("education").agg(
        (F.sum("spend") / F.lit(p)).alias("est_total"),
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sqrt(F.sum(F.col("spend") * F.col("spend")) * F.lit((1 - p) / (p * p))).alias("std_error")))


def sampled_spend_estimate_with_error(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                      seed: int | None = None) -> DataFrame:
    """``sampled_spend_estimate`` with the normal 95% interval, ``ci_low`` to ``ci_high``."""
    return sampled_spend_estimate(spark, data_dir, fraction, seed).withColumns({
        "ci_low": F.col("est_total") - F.lit(1.96) * F.col("std_error"),
        "ci_high": F.col("est_total") + F.lit(1.96) * F.col("std_error"),
    })


__all__ = [
    "branch_spend_totals", "branch_spend_totals_from_lines",
    "education_spend_ranking", "education_spend_ranking_from_text", "education_spend_totals", "read_stored_totals", "sampled_spend_estimate",
    "sampled_spend_estimate_with_error", "spend_totals_by_education", "spend_totals_from_lines",
    "top_education_by_spend", "top_education_by_spend_from_text", "top_education_by_spend_with_ties",
    "spend_ranking", "top_groups_by_spend",
]


# Checks in DuckDB SQL over the same tables (see ``sql_snippets``).
SPEND_TOTALS_BY_EDUCATION_SQL = (
    "WITH " + _q.SPEND_TOTALS_CTE
    + " SELECT education, total, education || chr(9) || " + _q.java_double_text("total")
    + " AS line FROM totals"
)

TOP_EDUCATION_BY_SPEND_SQL = (
    "WITH " + _q.SPEND_TOTALS_CTE
    + ", d AS (SELECT total, max(education) AS education FROM totals GROUP BY total)"
    " SELECT education, total FROM d ORDER BY total DESC LIMIT 3"
)

EDUCATION_SPEND_RANKING_SQL = (
    "WITH " + _q.SPEND_TOTALS_CTE
    + " SELECT CAST(row_number() OVER (ORDER BY total DESC, education) AS INTEGER) AS position,"
    " education, total FROM totals"
)

TOP_EDUCATION_BY_SPEND_WITH_TIES_SQL = (
    "WITH " + _q.SPEND_TOTALS_CTE
    + " SELECT education, total FROM totals ORDER BY total DESC, education LIMIT 3"
)
