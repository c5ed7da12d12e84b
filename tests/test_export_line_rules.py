"""Line rules of the spend and conversion jobs on small hand-built inputs.

The rows below are made up for the tests: a base record and variations that
each exercise one cleaning rule (width, header, padding, number and date
spellings, response flag).
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from custalyst.operators.cleaning import drop_header_by_first_line
from custalyst.operators.ranking import top_k_distinct_values
from custalyst.operators.totals_lines import rejected_totals, valid_totals
from custalyst.plans.conversion_jobs import (
    conversion_report, responder_rates, web_conversion_by_year_from_text,
)
from custalyst.plans.spend_jobs import (
    education_spend_ranking_from_text, education_spend_totals, top_education_by_spend_from_text, top_groups_by_spend,
)

HEADER = "ID,Year_Birth,Education" + ",c" * 26


def base_fields():
    f = [""] * 29
    f[0], f[2], f[7] = "1", "A", "04-09-2012"
    for i, v in zip(range(9, 15), range(1, 7)):
        f[i] = str(v)
    f[16], f[19], f[28] = "3", "4", "1"
    return f


CASES = [
    ("base", {}, None, ("A", 21.0), (2012, 0.75)),
    ("blank line", {}, 0, None, None),
    ("14 fields", {}, 14, None, None),
    ("15 fields", {}, 15, ("A", 21.0), None),
    ("28 fields", {}, 28, ("A", 21.0), None),
    ("30 fields", {}, 30, ("A", 21.0), (2012, 0.75)),
    ("header prefix", {0: "Id"}, None, None, (2012, 0.75)),
    ("header marker", {3: "Year_Birth"}, None, None, (2012, 0.75)),
    ("lower-case marker", {3: "year_birth"}, None, ("A", 21.0), (2012, 0.75)),
    ("blank key", {2: " "}, None, None, (2012, 0.75)),
    ("padded key", {2: "\t A "}, None, ("A", 21.0), (2012, 0.75)),
    ("quoted comma", {2: '"A,B"'}, None, ('"A', 15.0), None),
    ("bad amounts", {9: "", 10: "n/a"}, None, ("A", 18.0), (2012, 0.75)),
    ("nan and inf words", {9: "nan", 10: "inf"}, None, ("A", 18.0), (2012, 0.75)),
    ("exponent, suffix", {9: "1e2", 10: "-2d"}, None, ("A", 116.0), (2012, 0.75)),
    ("flag 0", {28: "0"}, None, ("A", 21.0), None),
    ("flag 1.0", {28: "1.0"}, None, ("A", 21.0), None),
    ("padded flag", {28: " 1 "}, None, ("A", 21.0), (2012, 0.75)),
    ("zero visits", {19: "0"}, None, ("A", 21.0), (2012, 0.0)),
    ("bad purchases", {16: "x"}, None, ("A", 21.0), (2012, 0.0)),
    ("unpadded date", {7: "4-9-2012"}, None, ("A", 21.0), (2012, 0.75)),
    ("day overflow", {7: "32-12-2012"}, None, ("A", 21.0), (2013, 0.75)),
    ("month overflow", {7: "01-13-2012"}, None, ("A", 21.0), (2013, 0.75)),
    ("day zero", {7: "00-01-2013"}, None, ("A", 21.0), (2012, 0.75)),
    ("trailing time", {7: "04-09-2012 10:00"}, None, ("A", 21.0), (2012, 0.75)),
    ("two-digit year", {7: "04-09-12"}, None, ("A", 21.0), (12, 0.75)),
    ("ISO date", {7: "2012-09-04"}, None, ("A", 21.0), (10, 0.75)),
    ("slashes", {7: "04/09/2012"}, None, ("A", 21.0), None),
]


def case_line(overrides, width):
    f = base_fields()
    for i, v in overrides.items():
        f[i] = v
    if width is not None:
        f = (f + [""] * width)[:width]
    return ",".join(f) if f else ""


@pytest.mark.parametrize("name,overrides,width,q1,q2", CASES, ids=[c[0] for c in CASES])
def test_line_case(spark, name, overrides, width, q1, q2):
    lines = spark.createDataFrame(
        [("f.csv", 0, HEADER), ("f.csv", 1, case_line(overrides, width))], "path string, line_no long, value string")
    totals = [(r.education, r.total) for r in education_spend_totals(lines).collect()]
    assert totals == ([] if q1 is None else [q1])
    rates = [(r.year, r.rate) for r in responder_rates(drop_header_by_first_line(lines), ["year"]).collect()]
    assert rates == ([] if q2 is None else [q2])


# Six made-up customers whose totals and rates give round report figures.
SMALL_INPUT = [
    ("1", "Graduation", "04-09-2012", [600000, 0, 0, 0, 0, 0], 700, 800, "1"),
    ("2", "Graduation", "31-12-2012", [90000, 8000, 600, 20, 5, 1], 7, 30, "1"),
    ("3", "PhD", "01-01-2013", [300000, 20000, 6000, 700, 90, 1], 787, 738, "1"),
    ("4", "Master", "15-06-2014", [200000, 20000, 6000, 300, 50, 9], 5, 0, "1"),
    ("5", "2n Cycle", "16-06-2014", [100, 0, 0, 0, 0, 0], 0, 5, "1"),
    ("6", "Basic", "17-06-2014", [10, 0, 0, 0, 0, 0], 99, 1, "0"),
]


def small_lines():
    out = [HEADER]
    for cid, edu, dt, spends, purchases, visits, response in SMALL_INPUT:
        f = [""] * 29
        f[0], f[2], f[7] = cid, edu, dt
        for i, v in zip(range(9, 15), spends):
            f[i] = str(v)
        f[16], f[19], f[28] = str(purchases), str(visits), response
        out.append(",".join(f))
    return out


def read_parts(folder):
    text = ""
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            text += fh.read()
    return text


def test_reports_are_byte_exact(spark, scratch):
    lines = spark.createDataFrame([("f.csv", i, v) for i, v in enumerate(small_lines())],
                                  "path string, line_no long, value string")
    top_groups_by_spend(spark, lines, f"{scratch}/spend", k=3)
    assert read_parts(f"{scratch}/spend/result") == "Graduation\t698626.0\nPhD\t326791.0\nMaster\t226359.0\n"
    conversion_report(spark, lines, f"{scratch}/rates")
    assert read_parts(f"{scratch}/rates") == "2012\t0.8518\t(85.1807%)\n2013\t1.0664\t(106.6396%)\n2014\t1\t(100%)\n"


def test_conversion_report_refuses_existing_output_unless_replaced(spark, scratch):
    lines = spark.createDataFrame([("f.csv", i, v) for i, v in enumerate(small_lines())],
                                  "path string, line_no long, value string")
    conversion_report(spark, lines, f"{scratch}/rates", replace=False)
    with pytest.raises(Exception):
        conversion_report(spark, lines, f"{scratch}/rates", replace=False)
    conversion_report(spark, lines, f"{scratch}/rates", replace=True)
    assert read_parts(f"{scratch}/rates").count("\n") == 3


def test_spend_job_over_landed_text_files(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/branch=BR01", exist_ok=True)
    rows = small_lines()
    with open(f"{landing}/branch=BR01/a.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(rows[:4]) + "\n")
    with open(f"{landing}/branch=BR01/b.csv", "w", encoding="utf-8") as fh:
        fh.write("\r\n".join([rows[0]] + rows[4:]) + "\r\n")
    got = top_education_by_spend_from_text(spark, landing, f"{scratch}/out").collect()
    assert [(r.education, r.total) for r in got] == [
        ("Graduation", 698626.0), ("PhD", 326791.0), ("Master", 226359.0)]
    # A second run replaces the first one's output.
    again = top_education_by_spend_from_text(spark, landing, f"{scratch}/out").collect()
    assert again == got


def test_ranking_and_conversion_over_landed_text_files(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    rows = small_lines()
    for name, part in (("a.csv", rows[:4]), ("b.csv", [rows[0]] + rows[4:])):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(part) + "\n")
    ranked = education_spend_ranking_from_text(spark, landing, f"{scratch}/out").orderBy("position").collect()
    assert [(r.position, r.education, r.total) for r in ranked][:3] == [
        (1, "Graduation", 698626.0), (2, "PhD", 326791.0), (3, "Master", 226359.0)]
    assert read_parts(f"{scratch}/out/ranking").startswith("Graduation\t698626.0\nPhD\t326791.0\n")
    table = spark.createDataFrame([("a", i, line) for i, line in enumerate(rows)], "path string, line_no long, value string")
    expected = conversion_report(spark, table, f"{scratch}/expected").orderBy("year").collect()
    got = web_conversion_by_year_from_text(spark, landing, f"{scratch}/out").orderBy("year").collect()
    assert got == expected and got
    assert read_parts(f"{scratch}/out/report") == "".join(r.report + "\n" for r in got)


# Stored totals lines, made up to hit each reject rule and a tie.
TOTALS_LINES = ["A\t50.0", "B\t50.0", "C\t1.0E7", "D\t20.0\t", " E \t -5 ", "", "F", "G\t1\t2", "H\tx", "\t7"]


def test_stored_totals_rules(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(TOTALS_LINES)], "line_no long, value string")
    valid = valid_totals(lines)
    top = [(r.key, r.total) for r in top_k_distinct_values(valid, "key", "total", 3).collect()]
    assert top == [("C", 10000000.0), ("B", 50.0), ("D", 20.0)]
    ordered = [(r.key, r.total) for r in valid.orderBy(F.desc("total"), "key").collect()]
    assert ordered == [("C", 1e7), ("A", 50.0), ("B", 50.0), ("D", 20.0), ("E", -5.0)]
    rejects = sorted((r.value, r.reason) for r in rejected_totals(lines).collect())
    assert rejects == [("7", "bad_format"), ("F", "bad_format"), ("G\t1\t2", "bad_format"), ("H\tx", "bad_number")]
