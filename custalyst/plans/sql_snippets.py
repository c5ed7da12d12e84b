"""DuckDB SQL fragments that restate the column rules, for checking jobs.

Each job that can be stated in SQL carries a top-level ``*_SQL`` constant
beside its code; the tests run it in DuckDB over the same tables and
compare the rows.  These helpers keep the shared rules (trim, Java double
literals, lenient dates) written once.
"""

from __future__ import annotations

# Strip code points U+0000..U+0020 at both ends.
def trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def java_double(x: str) -> str:
    """A trimmed text read as a Java double literal, else NULL."""
    t = trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') "
        f"THEN CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def java_double_or_zero(x: str) -> str:
    return f"coalesce({java_double(x)}, 0.0)"


def field(fields: str, index: int) -> str:
    """Zero-based field of a DuckDB list (NULL when absent)."""
    return f"{fields}[{index + 1}]"


LENIENT = "^([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})([^0-9]|$)"


def lenient_date(x: str) -> str:
    t = trim(x)
    d = f"CAST(regexp_extract({t}, '{LENIENT}', 1) AS INTEGER)"
    m = f"CAST(regexp_extract({t}, '{LENIENT}', 2) AS INTEGER)"
    y = f"CAST(regexp_extract({t}, '{LENIENT}', 3) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({t}, '{LENIENT}') THEN "
            f"CAST(make_date({y}, 1, 1) + to_months({m} - 1) + to_days({d} - 1) AS DATE) END)")


def spend_sum(fields: str) -> str:
    return "(" + " + ".join(["0.0"] + [java_double_or_zero(field(fields, i)) for i in range(9, 15)]) + ")"


def is_header(text: str) -> str:
    return f"(starts_with(lower({text}), 'id,') OR contains({text}, 'Year_Birth'))"


# Export lines with their trimmed text and comma fields.
EXPORT_LINES_CTE = (
    "lines AS (SELECT *, " + trim("value") + " AS t, string_split(" + trim("value") + ", ',') AS fs "
    "FROM profile_lines)"
)

# Lines counted by the spend jobs, with education and spend.
SPEND_RECORDS_CTE = (
    EXPORT_LINES_CTE + ", recs AS (SELECT *, " + trim(field("fs", 2)) + " AS education, "
    + spend_sum("fs") + " AS spend FROM lines WHERE t <> '' AND NOT " + is_header("t")
    + " AND len(fs) >= 15 AND " + trim(field("fs", 2)) + " <> '')"
)

SPEND_TOTALS_CTE = SPEND_RECORDS_CTE + ", totals AS (SELECT education, sum(spend) AS total FROM recs GROUP BY education)"


def totals_parts_cte(source: str = "total_lines") -> str:
    """Stored totals lines with trimmed text, parts, key and number."""
    t = trim("value")
    parts = f"string_split(regexp_replace({t}, '\\t+$', ''), chr(9))"
    return (f"tl AS (SELECT path, line_no, {t} AS t, {parts} AS ps FROM {source}), "
            f"tv AS (SELECT *, {trim('ps[1]')} AS key, {java_double('ps[2]')} AS total FROM tl WHERE t <> '')")


def java_double_text(x: str) -> str:
    """A double printed the Java way (``698626.0``, ``1.0E7``) for 0 and 1e-3 <= |x| < 1e16."""
    r = f"CAST(abs({x}) AS VARCHAR)"
    ip = f"split_part({r}, '.', 1)"
    fp = f"split_part({r}, '.', 2)"
    digits = f"rtrim({ip} || {fp}, '0')"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || CAST(length({ip}) - 1 AS VARCHAR)")
    return f"(CASE WHEN abs({x}) >= 1e7 THEN {sci} ELSE CAST({x} AS VARCHAR) END)"


def decimal4(x: str) -> str:
    """At most four decimals, half-even, no trailing zeros."""
    return f"rtrim(rtrim(printf('%.4f', {x}), '0'), '.')"


# Current profiles: the newest version of each customer.
CURRENT_PROFILES_CTE = (
    "cur AS (SELECT * FROM profiles "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)"
)

PROFILE_SPEND = ("(0.0 + coalesce(mnt_wines, 0) + coalesce(mnt_fruits, 0) + coalesce(mnt_meat, 0)"
                 " + coalesce(mnt_fish, 0) + coalesce(mnt_sweets, 0) + coalesce(mnt_gold, 0))")


def education_label(x: str = "education") -> str:
    return f"nullif({trim(x)}, '')"


def ratio(num: str, den: str, zero: str = "0.0") -> str:
    return f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN {zero} ELSE CAST({num} AS DOUBLE) / ({den}) END)"
