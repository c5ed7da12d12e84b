"""Date parsing helpers for export-line enrollment dates (``dd-MM-yyyy``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custalyst.functions.text import _col, trimmed

# Start of a lenient day-month-year date: three runs of 1 to 4 digits joined
# by '-', not followed by another digit.  Trailing text (a time) is allowed.
LENIENT_DMY = r"^(\d{1,4})-(\d{1,4})-(\d{1,4})(?!\d)"
# Exactly two-digit day, two-digit month and four-digit year.
STRICT_DMY = r"^\d{2}-\d{2}-\d{4}$"


def lenient_dmy_date(c: Column | str) -> Column:
    """Parse a day-month-year date the way a lenient calendar does.

    Out-of-range parts roll over: the result is 1 January of the year, plus
    ``month - 1`` months, plus ``day - 1`` days (proleptic Gregorian), so
    ``32-12-2012`` is 2013-01-01 and ``00-01-2013`` is 2012-12-31.  Text
    that does not start with the pattern gives null.
    """
    text = trimmed(c)
    matched = text.rlike(LENIENT_DMY)
    day = F.regexp_extract(text, LENIENT_DMY, 1).cast("int")
    month = F.regexp_extract(text, LENIENT_DMY, 2).cast("int")
    year = F.regexp_extract(text, LENIENT_DMY, 3).cast("int")
    start = F.make_date(year, F.lit(1), F.lit(1))
    return F.when(matched, F.date_add(F.add_months(start, month - 1), day - 1))


def is_lenient_dmy(c: Column | str) -> Column:
    """True when the trimmed text starts with a lenient day-month-year date."""
    return trimmed(c).rlike(LENIENT_DMY)


def is_strict_dmy(c: Column | str) -> Column:
    """True when the trimmed text is exactly ``dd-MM-yyyy`` and a real date."""
    text = trimmed(c)
    return F.coalesce(
        text.rlike(STRICT_DMY) & F.try_to_date(text, "dd-MM-yyyy").isNotNull(),
        F.lit(False),
    )


def first_of_month(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
