"""Column expressions: trimming, Java-style number and date reading, report formats."""

from custalyst.functions.dates import (
    first_of_month, is_lenient_dmy, is_strict_dmy, lenient_dmy_date,
)
from custalyst.functions.formats import (
    decimal4, java_double_text, key_total_line, rate_report_line,
)
from custalyst.functions.numbers import (
    java_double, java_double_or_zero, safe_ratio, sum_of, zero_if_null,
)
from custalyst.functions.text import (
    TRIM_CHARS, comma_fields, field, starts_with_ci, tab_parts, trimmed,
)

__all__ = [
    "TRIM_CHARS", "comma_fields", "decimal4", "field", "first_of_month",
    "is_lenient_dmy", "is_strict_dmy", "java_double", "java_double_or_zero",
    "java_double_text", "key_total_line", "lenient_dmy_date", "rate_report_line",
    "safe_ratio", "starts_with_ci", "sum_of", "tab_parts", "trimmed", "zero_if_null",
]
