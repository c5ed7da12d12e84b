"""Text sinks for reports and stored totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custalyst.functions.formats import key_total_line


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def sink_totals_tsv(df: DataFrame, path: str, key: str, total: str,
                    single_file: bool = True, replace: bool = True) -> None:
    """Write ``key<TAB>total`` lines, no header; totals print as Java doubles.

    ``single_file`` gathers the lines into one part file, which is meant for
    small aggregated outputs; large tables should keep their partitions.
    """
    lines = df.select(key_total_line(key, total).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(_mode(replace)).text(path)


def sink_ordered_text(df: DataFrame, path: str, line: Column | str,
                      order_by: list[Column | str], replace: bool = False,
                      single_file: bool = False) -> None:
    """Write lines sorted by ``order_by`` over part files that concatenate in order.

    The sort is a range exchange, so part ``i`` holds keys below part ``i+1``.
    ``single_file`` gathers the lines, which should be few, before it sorts them.
    By default the write fails when the folder exists; ``replace`` overwrites.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    ordered = df.repartition(1).sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    ordered.select(line_col.alias("value")).write.mode(_mode(replace)).text(path)


def sink_overwrite(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Replace earlier output at ``path`` so that a job can be rerun."""
    df.write.mode("overwrite").options(**options).format(fmt).save(path)
