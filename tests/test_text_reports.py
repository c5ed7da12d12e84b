"""The three text reports from small export files written by the test."""

from __future__ import annotations

import glob
import os

import pytest

from custalyst.__main__ import main
from custalyst.plans import text_reports
from custalyst.sources import scan_text_lines


def record(education: str, spend: str, enrolled: str = "04-09-2012", purchases: str = "2", visits: str = "4", response: str = "1") -> str:
    fields = ["7", "1970", education, "Single", "100", "0", "0", enrolled, "5", spend, "0", "0", "0", "0", "0", "1", purchases,
              "1", "1", visits, "0", "0", "0", "0", "0", "0", "3", "11", response]
    return ",".join(fields)


def written(folder: str) -> list[str]:
    parts = sorted(glob.glob(f"{folder}/part-*"))
    return "".join(open(part, encoding="utf-8").read() for part in parts).splitlines()


def land(folder: str, ending: str) -> None:
    header = "ID,Year_Birth,Education"
    first = [header, record("PhD", "100"), record(" Master ", "70"), header, ""]
    second = [record("Basic", "70", "32-12-2012"), record("Basic", "x", "2012/01/01"), record("Graduation", "5", response="0"), "7,1970,short",
              record("Graduation", "15000000", visits="1")]
    os.makedirs(f"{folder}/b")
    for name, lines in (("a.csv", first), ("b/c.csv", second)):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + ending for line in lines))
    # An empty file that sorts first has no header to give.
    open(f"{folder}/0.csv", "w").close()


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n"])
def test_reports_are_written_in_order_and_replaced(spark, scratch, ending):
    land(f"{scratch}/in", ending)
    for _ in range(2):
        main(["plans.text_reports.reports_from_text", f"{scratch}/in", "--out-dir", f"{scratch}/out", "--save", f"{scratch}/rows"])
    assert written(f"{scratch}/out/top") == ["Graduation\t1.5000005E7", "PhD\t100.0", "Master\t70.0"]
    assert written(f"{scratch}/out/ranking") == ["Graduation\t1.5000005E7", "PhD\t100.0", "Basic\t70.0", "Master\t70.0"]
    assert written(f"{scratch}/out/conversion") == ["2012\t0.6667\t(66.6667%)", "2013\t0.5\t(50%)"]
    rows = spark.read.parquet(f"{scratch}/rows").orderBy("report", "position").collect()
    assert [(r.report, r.position, r.key) for r in rows[:2]] == [("conversion", 1, "2012"), ("conversion", 2, "2013")]
    assert [r.line for r in rows if r.report == "ranking"] == written(f"{scratch}/out/ranking")


def test_folder_without_lines(spark, scratch):
    os.makedirs(f"{scratch}/in")
    open(f"{scratch}/in/a.csv", "w").close()
    assert text_reports.reports_from_text(spark, f"{scratch}/in", f"{scratch}/out").count() == 0


def test_landing_folder_is_listed_once(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.csv", "w") as out:
        out.write("ID,Year_Birth\n")
    listed = []

    def scan(spark, path):
        listed.append(path)
        return scan_text_lines(spark, path)

    monkeypatch.setattr(text_reports, "scan_text_lines", scan)
    text_reports.reports_from_text(spark, f"{scratch}/landing", f"{scratch}/reports")
    assert listed == [f"{scratch}/landing"]
