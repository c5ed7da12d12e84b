"""Web visit log helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custalyst.functions import trimmed


def distinct_visits(visits: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``visit_id``; redelivered copies are identical, so any copy is the row.

    With ``columns`` only those (and ``visit_id``) are read and the copies
    collapse with a hash aggregation on the whole narrow row, which dedups
    within each task before the shuffle.
    """
    if columns is None:
        return visits.dropDuplicates(["visit_id"])
    keep = ["visit_id"] + [c for c in columns if c != "visit_id"]
    return visits.select(*keep).distinct()


def utc_day(c: str) -> Column:
    return F.to_date(F.col(c))


def utc_month(c: str) -> Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def micros_between(start: str, end: str) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))


def clean_label(c: str) -> Column:
    """A free-text label trimmed of white space and control characters, lower-cased."""
    return F.lower(trimmed(c))


def clean_device(c: str = "device") -> Column:
    """Device type trimmed and lower-cased; missing or empty becomes ``unknown``."""
    t = clean_label(c)
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)
