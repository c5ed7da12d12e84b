"""Cleaning and parsing of raw customer export lines.

An export line is one comma-separated customer record in a fixed layout
(29 positions, no quoting).  Lines come with their landing file ``path``,
``line_no`` and ``branch``.  The spend jobs need 15 fields, the conversion
jobs all 29.  These transforms keep the raw ``value`` and add the columns
the rules below are stated on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custalyst.functions import (
    comma_fields, field, is_lenient_dmy, java_double, java_double_or_zero, sum_of, trimmed,
)
from custalyst.operators import cleaning

# Zero-based positions in an export line.
ID_FIELD = 0
EDUCATION_FIELD = 2
ENROLLED_FIELD = 7
SPEND_FIELDS = {"wines": 9, "fruits": 10, "meat": 11, "fish": 12, "sweets": 13, "gold": 14}
WEB_PURCHASES_FIELD = 16
WEB_VISITS_FIELD = 19
RESPONSE_FIELD = 28

# Widths: the spend jobs read up to field 14, the conversion jobs up to 28.
SPEND_MIN_FIELDS = 15
RATE_MIN_FIELDS = 29

# Responder flag as written by the export system.
RESPONDER_FLAG = "1"

TEXT = "_text"
FIELDS = "_fields"


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_text`` (the trimmed line) and ``_fields`` (its comma split)."""
    text = trimmed(value)
    return lines.withColumns({TEXT: text, FIELDS: comma_fields(text)})


def f(index: int) -> Column:
    """Field ``index`` of the split line (null when absent)."""
    return field(F.col(FIELDS), index)


def tf(index: int) -> Column:
    """Field ``index`` trimmed."""
    return trimmed(f(index))


def field_count() -> Column:
    return F.size(F.col(FIELDS))


def is_blank() -> Column:
    return F.col(TEXT) == ""


def is_header() -> Column:
    return cleaning.is_header(F.col(TEXT))


def spend_records(lines: DataFrame) -> DataFrame:
    """Lines the spend jobs count, with ``education`` and line ``spend``.

    They are not blank, not a header, and have 15 or more fields and an education.
    """
    records = cleaning.drop_header_by_pattern(cleaning.drop_blank_lines(lines))
    wide = cleaning.filter_min_fields(with_fields(records), SPEND_MIN_FIELDS, FIELDS)
    named = cleaning.filter_nonempty_key(wide.withColumn("education", f(EDUCATION_FIELD)), "education")
    return cleaning.trim_fields(named, ["education"]).withColumn("spend", line_spend())


def line_spend() -> Column:
    """Sum of the six spend fields read as Java doubles, unreadable text as 0."""
    return sum_of([java_double_or_zero(f(i)) for i in SPEND_FIELDS.values()])


def customer_id_text() -> Column:
    """Field 0 as a customer id when it is 1 to 18 ASCII digits, else null."""
    text = tf(ID_FIELD)
    return F.when(text.rlike(r"^[0-9]{1,18}$"), text.cast("long"))


def is_usable_record() -> Column:
    """Rule of the record feed: spend rule with all 29 fields and a numeric id."""
    return (~is_blank() & ~is_header() & (field_count() >= RATE_MIN_FIELDS)
            & customer_id_text().isNotNull() & (tf(EDUCATION_FIELD) != ""))


def typed_record_columns() -> dict[str, Column]:
    """Typed values of a usable export line."""
    return {
        "customer_id": customer_id_text(),
        "education": tf(EDUCATION_FIELD),
        "spend_total": line_spend(),
        "web_purchases": java_double_or_zero(f(WEB_PURCHASES_FIELD)),
        "web_visits": java_double_or_zero(f(WEB_VISITS_FIELD)),
        "responded": F.coalesce(tf(RESPONSE_FIELD) == RESPONDER_FLAG, F.lit(False)),
    }


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed view of every line the spend jobs can read (15+ fields, not header).

    Text columns are trimmed fields; measures are Java double literals and
    null when unreadable or absent.
    """
    cols = {
        "field_count": field_count(),
        "customer_ref": tf(ID_FIELD),
        "education": tf(EDUCATION_FIELD),
        "dt_text": tf(ENROLLED_FIELD),
    }
    cols.update({f"spend_{name}": java_double(f(i)) for name, i in SPEND_FIELDS.items()})
    cols.update({
        "web_purchases": java_double(f(WEB_PURCHASES_FIELD)),
        "web_visits": java_double(f(WEB_VISITS_FIELD)),
        "response_text": tf(RESPONSE_FIELD),
    })
    return (with_fields(lines)
            .where(~is_blank() & ~is_header() & (field_count() >= SPEND_MIN_FIELDS))
            .select("path", "line_no", *[c.alias(n) for n, c in cols.items()]))


def reject_reason() -> Column:
    """First rule a line fails for the spend and conversion jobs, or null."""
    return (F.when(is_blank(), "blank")
            .when(is_header(), "header")
            .when(field_count() < SPEND_MIN_FIELDS, "short")
            .when(tf(EDUCATION_FIELD) == "", "no_education")
            .when(field_count() < RATE_MIN_FIELDS, "short_for_rate")
            .when(~is_lenient_dmy(f(ENROLLED_FIELD)), "bad_date"))


def reject_export_lines(lines: DataFrame) -> DataFrame:
    """Lines the jobs cannot use, with the first failing rule as ``reason``."""
    return (with_fields(lines)
            .withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("path", "line_no", "branch", "value", "reason"))


def line_kind() -> Column:
    """Quality class of a line: blank, header, short (under 29 fields) or record."""
    return (F.when(is_blank(), "blank")
            .when(is_header(), "header")
            .when(field_count() < RATE_MIN_FIELDS, "short")
            .otherwise("record"))


def feed_reject_reason() -> Column:
    """Why a line cannot enter the typed record feed, or null when usable."""
    return (F.when(is_blank(), "blank")
            .when(is_header(), "header")
            .when(field_count() < RATE_MIN_FIELDS, "short")
            .when(customer_id_text().isNull(), "bad_id")
            .when(tf(EDUCATION_FIELD) == "", "no_education"))
