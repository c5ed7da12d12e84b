"""Reading stored ``key<TAB>total`` lines written by earlier aggregation runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custalyst.functions import java_double, tab_parts, trimmed

TEXT = "_text"
PARTS = "_parts"


def with_parts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the trimmed line and its tab-separated parts (trailing empties dropped)."""
    text = trimmed(value)
    return lines.withColumns({TEXT: text, PARTS: tab_parts(text)})


def _number() -> Column:
    return java_double(F.get(F.col(PARTS), 1))


def totals_reason() -> Column:
    """Why a stored line is skipped: null for valid and for blank lines."""
    return (F.when(F.col(TEXT) == "", F.lit(None).cast("string"))
            .when(F.size(PARTS) != 2, "bad_format")
            .when(_number().isNull(), "bad_number"))


def valid_totals(lines: DataFrame, value: str = "value") -> DataFrame:
    """Valid stored lines as ``key`` (trimmed first part) and ``total``; other columns kept."""
    parsed = with_parts(lines, value)
    ok = (F.col(TEXT) != "") & (F.size(PARTS) == 2) & _number().isNotNull()
    return (parsed.where(ok)
            .withColumns({"key": trimmed(F.get(F.col(PARTS), 0)), "total": _number()})
            .drop(TEXT, PARTS))


def rejected_totals(lines: DataFrame, value: str = "value") -> DataFrame:
    """Skipped stored lines with ``reason``; ``value`` becomes the trimmed line."""
    parsed = with_parts(lines, value).withColumn("reason", totals_reason())
    return (parsed.where(F.col("reason").isNotNull())
            .withColumn(value, F.col(TEXT))
            .drop(TEXT, PARTS))
