"""Jobs over stored ``key<TAB>total`` lines: top-k, full ranking and rejects.

A stored line is trimmed; blank lines are skipped silently; the rest must
split on tabs (trailing empty parts dropped) into exactly two parts whose
second part, trimmed, is a Java double literal.  Lines are independent: a
key on several lines is not summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import key_total_line
from custalyst.operators.ranking import top_k_distinct_values, with_global_position
from custalyst.operators.totals_lines import rejected_totals, valid_totals
from custalyst.plans import sql_snippets as _q
from custalyst.session import output_dir
from custalyst.sinks import sink_totals_tsv
from custalyst.sources import read_table


def totals_top_k(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """The ``k`` largest distinct stored totals, one row each with the greatest key.

    Written as ``key<TAB>total`` lines to one file.
    """
    out = output_dir(spark, "totals_top_k", out_dir, data_dir)
    stored = valid_totals(read_table(spark, data_dir, "total_lines").select("value"))
    top = top_k_distinct_values(stored, "key", "total", k)
    sink_totals_tsv(top, f"{out}/result", "key", "total", single_file=True, replace=True)
    return top.select("key", "total")


def totals_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid stored line by total descending, then key, path and line.

    ``position`` is the 1-based row number in that order, computed without
    a single-task window; the ``key<TAB>total`` lines are written in order.
    """
    out = output_dir(spark, "totals_ranking", out_dir, data_dir)
    stored = valid_totals(read_table(spark, data_dir, "total_lines")).select("key", "total", "path", "line_no")
    order = [F.col("total").desc(), F.col("key").asc(), F.col("path").asc(), F.col("line_no").asc()]
    ranked = with_global_position(stored, order)
    ranked.select(key_total_line("key", "total").alias("value")).write.mode("overwrite").text(f"{out}/ranking")
    return ranked.select("position", "key", "total", "path", "line_no")


def totals_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines the ranking jobs skip, with reason ``bad_format`` or ``bad_number``."""
    lines = read_table(spark, data_dir, "total_lines")
    return rejected_totals(lines).select("path", "line_no", "value", "reason")



def stored_totals_key_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of the stored totals ranked by its summed total.

    The read side of a two-stage job: valid stored lines are summed per key
    (a key written by several runs counts once per line), then ranked by
    total descending and key ascending; ``position`` is the 1-based row
    number, computed without a single-task window.
    """
    stored = valid_totals(read_table(spark, data_dir, "total_lines").select("value"))
    per_key = stored.groupBy("key").agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("lines"))
    ranked = with_global_position(per_key, [F.col("total").desc_nulls_last(), F.col("key").asc()])
    return ranked.select("position", "key", "total", "lines")

# Checks in DuckDB SQL over the same tables (see ``sql_snippets``).
_VALID = "v AS (SELECT * FROM tv WHERE len(ps) = 2 AND total IS NOT NULL)"

TOTALS_TOP_K_SQL = (
    "WITH " + _q.totals_parts_cte() + ", " + _VALID
    + ", d AS (SELECT total, max(key) AS key FROM v GROUP BY total)"
    " SELECT key, total FROM d ORDER BY total DESC LIMIT 3"
)

TOTALS_RANKING_SQL = (
    "WITH " + _q.totals_parts_cte() + ", " + _VALID
    + " SELECT row_number() OVER (ORDER BY total DESC, key, path, line_no) AS position,"
    " key, total, path, line_no FROM v"
)

TOTALS_REJECTS_SQL = (
    "WITH " + _q.totals_parts_cte()
    + " SELECT path, line_no, t AS value,"
    " CASE WHEN len(ps) <> 2 THEN 'bad_format' ELSE 'bad_number' END AS reason"
    " FROM tv WHERE len(ps) <> 2 OR total IS NULL"
)

STORED_TOTALS_KEY_RANKING_SQL = (
    "WITH " + _q.totals_parts_cte() + ", " + _VALID
    + ", k AS (SELECT key, sum(total) AS total, count(*) AS lines FROM v GROUP BY key)"
    " SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, key) AS position, key, total, lines FROM k"
)
