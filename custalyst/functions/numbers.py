"""Numeric parsing and arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custalyst.functions.text import _col, trimmed

# The only spellings of the special values in a Java double literal.  Spark's
# cast also reads "nan", "inf", "infinity" in any case; those are rejected.
JAVA_SPECIAL_SPELLINGS = ("NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity")


def java_double(c: Column | str) -> Column:
    """Read trimmed text as a Java double literal; null when it is not one.

    Accepts ``1e2``, ``12d``, ``0x1p3``, ``NaN`` and ``Infinity``; rejects
    ``nan``, ``inf``, ``n/a``, ``-`` and the empty string.  Spark's cast uses
    the same grammar plus lower-case special words, so only a NaN or
    infinite result needs its spelling checked (a finite result always
    came from digits); an overflow such as ``1e999`` is a genuine infinity.
    """
    text = trimmed(c)
    value = text.try_cast("double")
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    spelled = text.isin(*JAVA_SPECIAL_SPELLINGS) | text.rlike(r"\d")
    return F.when(~special | spelled, value)


def java_double_or_zero(c: Column | str, default: float = 0.0) -> Column:
    """``java_double`` with unreadable or missing text counted as ``default``."""
    return F.coalesce(java_double(c), F.lit(float(default)))


def zero_if_null(c: Column | str) -> Column:
    """A typed measure with null counted as 0 (keeps the column's type)."""
    return F.coalesce(_col(c), F.lit(0))


def sum_of(cols: list[Column]) -> Column:
    """Left-to-right sum of columns, starting from 0.0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + c
    return total


def safe_ratio(num: Column | str, den: Column | str, zero_value: float | None = 0.0) -> Column:
    """``num / den`` as double; ``zero_value`` when the denominator is 0 or null."""
    num, den = _col(num), _col(den)
    fallback = F.lit(zero_value).cast("double")
    return F.when((den == 0) | den.isNull(), fallback).otherwise(num.cast("double") / den.cast("double"))
