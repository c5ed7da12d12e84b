"""Number formats of the text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custalyst.functions.text import _col

# Report pattern: at most four decimals, half-even rounding, no trailing
# zeros and no grouping ("0.8518", "85.1807", "1").
RATE_PATTERN = "#.####"


def java_double_text(c: Column | str) -> Column:
    """A double printed the Java way: ``698626.0``, ``1.0E7`` from 10^7 up."""
    return _col(c).cast("string")


def decimal4(c: Column | str) -> Column:
    """A double printed with at most four decimals (half-even, no trailing zeros)."""
    return F.call_function("format_number", _col(c), F.lit(RATE_PATTERN))


def rate_report_line(key: Column | str, rate: Column | str) -> Column:
    """``key<TAB>rate<TAB>(percent%)``; the percent comes from the unrounded rate."""
    rate = _col(rate)
    return F.concat(
        _col(key).cast("string"), F.lit("\t"), decimal4(rate),
        F.lit("\t("), decimal4(rate * 100), F.lit("%)"),
    )


def key_total_line(key: Column | str, total: Column | str) -> Column:
    """``key<TAB>total`` with the total printed as a Java double."""
    return F.concat_ws("\t", _col(key), java_double_text(total))
