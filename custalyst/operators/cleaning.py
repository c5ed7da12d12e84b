"""Cleaning transforms for delimited text records, by column name.

These are the building blocks of the export-line jobs, usable on any
DataFrame of text lines: trimming as the export system does (code points
U+0000..U+0020), header and width rules, key and flag filters, lenient
dates and numbers read as Java double literals.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custalyst.functions import (
    comma_fields, is_lenient_dmy, java_double_or_zero, lenient_dmy_date, starts_with_ci, trimmed,
)


def is_header(text: Column, prefix: str = "id,", marker: str = "Year_Birth") -> Column:
    """True when a trimmed line starts with ``prefix`` in any case or contains ``marker`` in exactly that case."""
    return starts_with_ci(text, prefix) | text.contains(marker)


def drop_blank_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop lines that are empty after trimming."""
    return df.where(trimmed(col) != "")


def drop_header_by_pattern(df: DataFrame, col: str = "value", prefix: str = "id,",
                           marker: str = "Year_Birth") -> DataFrame:
    """Drop every line that looks like a header (see :func:`is_header`), wherever it occurs."""
    return df.where(~is_header(trimmed(col), prefix, marker))


def first_line(df: DataFrame, col: str = "value", order: tuple[str, ...] = ("path", "line_no")) -> str | None:
    """Text of the first line by ``order``.

    The position is found without reading any text; the text then comes
    from a scan that skips all files and row groups without that position.
    """
    place = df.agg(F.min(F.struct(*order)).alias("place")).first()["place"]
    if place is None:
        return None
    at_place = reduce(and_, [F.col(c).eqNullSafe(place[c]) for c in order])
    return df.where(at_place).agg(F.min(col).alias("header")).first()["header"]


def drop_header_by_first_line(df: DataFrame, col: str = "value",
                              order: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Drop every exact copy of the first line (by ``order``), taken as the header.

    Input without lines is returned unchanged.  Note that input without a
    header loses all copies of its first record.
    """
    header = first_line(df, col, order)
    return df if header is None else df.where(F.col(col) != F.lit(header))


def with_comma_fields(df: DataFrame, col: str = "value", name: str = "fields") -> DataFrame:
    """Add the comma split of a line (no quote handling, empty fields kept)."""
    return df.withColumn(name, comma_fields(col))


def filter_min_fields(df: DataFrame, n: int, fields: str = "fields") -> DataFrame:
    """Keep rows whose split line has at least ``n`` fields (longer rows are kept)."""
    return df.where(F.size(fields) >= n)


def filter_nonempty_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or blank after trimming."""
    return df.where(F.coalesce(trimmed(key) != "", F.lit(False)))


def filter_flag_equals(df: DataFrame, col: str, value: str = "1") -> DataFrame:
    """Keep rows whose trimmed flag equals ``value`` as text (``1.0`` and ``01`` are not ``1``)."""
    return df.where(F.coalesce(trimmed(col) == value, F.lit(False)))


def drop_unparseable_dates(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose date text does not start with a lenient day-month-year."""
    return df.where(F.coalesce(is_lenient_dmy(col), F.lit(False)))


def trim_fields(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim U+0000..U+0020 from both ends of each named string column."""
    return df.withColumns({c: trimmed(c) for c in cols})


def coerce_numeric(df: DataFrame, cols: list[str], default: float = 0.0) -> DataFrame:
    """Read each named text column as a Java double literal; unreadable text becomes ``default``."""
    return df.withColumns({c: java_double_or_zero(c, default) for c in cols})


def enrollment_year(df: DataFrame, col: str, name: str = "year") -> DataFrame:
    """Add the calendar year of a leniently parsed day-month-year date (null when unreadable)."""
    return df.withColumn(name, F.year(lenient_dmy_date(col)))
