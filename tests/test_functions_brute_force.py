"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from custalyst.functions import (
    decimal4, java_double, java_double_text, lenient_dmy_date, tab_parts, trimmed,
)

JAVA_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?")
JAVA_SPECIAL = {"NaN": math.nan, "+NaN": math.nan, "-NaN": math.nan,
                "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}


def py_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def py_java_double(s):
    t = py_trim(s)
    if t in JAVA_SPECIAL:
        return JAVA_SPECIAL[t]
    if JAVA_DECIMAL.fullmatch(t):
        return float(t.rstrip("fFdD"))
    return None


def py_lenient(s):
    m = re.match(r"(\d{1,4})-(\d{1,4})-(\d{1,4})(?!\d)", py_trim(s))
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    if y == 0:
        return "skip"
    month0 = mo - 1
    year, month = y + month0 // 12, month0 % 12 + 1
    try:
        return (dt.date(year, month, 1) + dt.timedelta(days=d - 1)).year
    except (ValueError, OverflowError):
        return "skip"


FIXED_NUMBERS = ["NaN", "+NaN", "-Infinity", "nan", "inf", "Inf", "infinity", "", " ", "-", "n/a", "1_000", "7 ",
                 "12d", "1e2", " 7 ", ".5", "5.", "+.5e-3d", "1e", "0x10", "1e999", "1f", "7\u00a0"]
FIXED_DATES = ["04-09-2012", "2012-09-04", "04/09/2012", "", "abc", "32-12-2012", "00-01-2013", "04-09-12",
               "1-13-2012", "12345-1-1", "04-09-2012 10:00", " 4-9-2012\t"]


def generated_numbers(rng: random.Random, n: int) -> list[str]:
    """Random number-like texts: digits, points, exponents, suffixes, signs, padding and junk."""
    out = []
    for _ in range(n):
        if rng.random() < 0.3:
            out.append("".join(rng.choice("0123456789.eE+-dfxNaIny \t") for _ in range(rng.randint(0, 7))))
            continue
        text = rng.choice(["", "+", "-"]) + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 5)))
        if rng.random() < 0.5:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 3)))
        if rng.random() < 0.3:
            text += rng.choice("eE") + rng.choice(["", "+", "-"]) + str(rng.randint(0, 40))
        if rng.random() < 0.2:
            text += rng.choice("fFdD")
        out.append(rng.choice(["", " ", "\t"]) + text + rng.choice(["", " ", "\r"]))
    return out


def generated_dates(rng: random.Random, n: int) -> list[str]:
    """Random day-month-year texts with 1 to 4 digit parts and some trailing text."""
    out = []
    for _ in range(n):
        parts = [str(rng.randint(0, 10 ** rng.randint(1, 4) - 1)) for _ in range(3)]
        sep = rng.choice(["-", "-", "-", "/"])
        out.append(sep.join(parts) + rng.choice(["", "", " 10:00", "x", "5"]))
    return out


def test_java_double_matches_the_java_grammar(spark):
    values = FIXED_NUMBERS + generated_numbers(random.Random(11), 400)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(java_double("v").alias("d")).collect()]
    for v, g in zip(values, got):
        want = py_java_double(v)
        if want is None or g is None:
            assert want is None and g is None, (v, g, want)
        elif math.isnan(want):
            assert math.isnan(g), v
        else:
            assert g == want, (v, g, want)


def test_lenient_dates_roll_over_like_a_lenient_calendar(spark):
    values = FIXED_DATES + generated_dates(random.Random(5), 400)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.y for r in df.select(F.year(lenient_dmy_date("v")).alias("y")).collect()]
    for v, g in zip(values, got):
        want = py_lenient(v)
        if want == "skip":
            continue
        assert g == want, (v, g, want)


def test_trim_and_tab_parts(spark):
    values = ["\x00\t a b \r\n", "  ", "x", "\x1fy\x20", "A\t50.0\t", "\t7", "a\t\tb", "G\t1\t2"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(trimmed("v").alias("t"), tab_parts(trimmed("v")).alias("p")).collect()
    for v, r in zip(values, rows):
        t = py_trim(v)
        assert r.t == t
        parts = t.split("\t")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        assert r.p == parts


def test_number_formats(spark):
    values = [698626.0, 1.0e7, 1.5e7, 123.5, 0.0, -5.0, 0.8518072289156626, 1.0, 1.0664, 2.5e-5, 12345678.9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(java_double_text("x").alias("j"), decimal4("x").alias("d")).collect()
    expected_java = ["698626.0", "1.0E7", "1.5E7", "123.5", "0.0", "-5.0", "0.8518072289156626", "1.0", "1.0664",
                     "2.5E-5", "1.23456789E7"]
    assert [r.j for r in rows] == expected_java
    assert [r.d for r in rows] == ["698626", "10000000", "15000000", "123.5", "0", "-5", "0.8518", "1", "1.0664",
                                   "0", "12345678.9"]
