"""Text column helpers shared by the export-line and totals-line jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped by the export system's trim: every code point from
# U+0000 to U+0020 (control characters and the plain space).  Spark's own
# ``trim`` strips only the space, so tabs and carriage returns would survive.
TRIM_CHARS = "".join(chr(code) for code in range(0x00, 0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends of a string column."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def comma_fields(c: Column | str) -> Column:
    """Split on every comma, ignoring quotes and keeping trailing empty fields."""
    return F.split(_col(c), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; null when the line is shorter."""
    return F.get(fields, index)


def tab_parts(c: Column | str) -> Column:
    """Split on tabs, dropping trailing empty parts (but keeping inner ones).

    A line such as ``D<TAB>20.0<TAB>`` therefore has two parts, while
    ``<TAB>7`` keeps its leading empty part and has two as well.
    """
    stripped = F.regexp_replace(_col(c), "\t+$", "")
    return F.when(stripped == "", F.array(F.lit(""))).otherwise(F.split(stripped, "\t", -1))


def starts_with_ci(c: Column, prefix: str) -> Column:
    """Case-insensitive prefix test (the whole text is lower-cased first)."""
    return F.lower(c).startswith(prefix.lower())
