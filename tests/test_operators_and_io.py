"""Cleaning operators, text sources and sinks on small rows built here.

All lines below are made up for the tests.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from custalyst.operators import cleaning as c
from custalyst.operators.ranking import (
    sort_by_key_asc, sort_by_value_desc, with_global_position, with_group_prefix_sum, with_group_rank,
)
from custalyst.sinks import sink_ordered_text, sink_overwrite, sink_totals_tsv
from custalyst.sources import scan_ordered_text_lines, scan_positional_csv, scan_text_lines, scan_totals_tsv


def _values(df, col="value"):
    return sorted(r[col] for r in df.collect())


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_blank_and_header_rules(spark):
    df = _lines(spark, ["", " \t", "a", "ID,x", " id,y", "a,Year_Birth", "a,year_birth", "x\r"])
    assert _values(c.drop_blank_lines(df)) == sorted(["a", "ID,x", " id,y", "a,Year_Birth", "a,year_birth", "x\r"])
    assert _values(c.drop_header_by_pattern(c.drop_blank_lines(df))) == sorted(["a", "a,year_birth", "x\r"])


def test_first_line_header(spark):
    df = spark.createDataFrame([("b.csv", 0, "H"), ("a.csv", 1, "r1"), ("a.csv", 0, "H2"), ("b.csv", 1, "H2")],
                               "path string, line_no long, value string")
    assert _values(c.drop_header_by_first_line(df)) == ["H", "r1"]
    empty = spark.createDataFrame([], "path string, line_no long, value string")
    assert c.drop_header_by_first_line(empty).count() == 0


def test_width_key_flag_and_date_filters(spark):
    df = c.with_comma_fields(_lines(spark, ["a,b,c", "a,b", "a,b,c,d,"]))
    assert _values(c.filter_min_fields(df, 3)) == ["a,b,c", "a,b,c,d,"]
    keys = spark.createDataFrame([("A",), (" ",), (None,), ("\tB ",)], "k string")
    assert sorted(r.k for r in c.filter_nonempty_key(keys, "k").collect()) == ["\tB ", "A"]
    flags = spark.createDataFrame([(" 1 ",), ("1.0",), ("01",), (None,), ("1",)], "f string")
    assert sorted(r.f for r in c.filter_flag_equals(flags, "f").collect()) == [" 1 ", "1"]
    dates = spark.createDataFrame([("04-09-2012",), ("4/9/2012",), ("",), (None,), ("32-12-2012 10:00",)], "d string")
    kept = c.drop_unparseable_dates(dates, "d")
    assert sorted(r.d for r in kept.collect()) == ["04-09-2012", "32-12-2012 10:00"]
    years = sorted(r.year for r in c.enrollment_year(kept, "d").collect())
    assert years == [2012, 2013]


def test_trim_and_coerce(spark):
    df = spark.createDataFrame([("\t a \r", " 1e2 "), ("b ", "n/a"), (" c", "12d")], "k string, n string")
    out = c.coerce_numeric(c.trim_fields(df, ["k"]), ["n"]).collect()
    assert sorted((r.k, r.n) for r in out) == [("a", 100.0), ("b ", 0.0), ("c", 12.0)]


def test_text_sources(spark, scratch):
    os.makedirs(f"{scratch}/in", exist_ok=True)
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write("1,x,A,,\n2,y,B\r\n\n")
    with open(f"{scratch}/in/t.tsv", "w", encoding="utf-8") as fh:
        fh.write("A\t5.0\nB\tx\n\nC\t1.0E7\t\n")
    lines = scan_text_lines(spark, f"{scratch}/in/a.csv")
    assert sorted(r.value for r in lines.collect()) == ["", "1,x,A,,", "2,y,B"]
    picked = scan_positional_csv(spark, f"{scratch}/in/a.csv", {"id": 0, "edu": 2, "extra": 4})
    rows = sorted((r.id, r.edu, r.extra, r.field_count) for r in picked.where(F.col("value") != "").collect())
    assert rows == [("1", "A", "", 5), ("2", "B", None, 3)]
    totals = scan_totals_tsv(spark, f"{scratch}/in/t.tsv")
    assert sorted((r.key, r.total) for r in totals.collect()) == [("A", 5.0), ("C", 1e7)]
    ordered = scan_ordered_text_lines(spark, f"{scratch}/in/a.csv")
    assert [(r.line_no, r.value) for r in ordered.orderBy("line_no").collect()] == [
        (0, "1,x,A,,"), (1, "2,y,B"), (2, "")]


def test_sinks_round_trip_and_overwrite(spark, scratch):
    df = spark.createDataFrame([("A", 698626.0), ("B", 1.0e7), ("C", -5.0)], "k string, t double")
    sink_totals_tsv(df, f"{scratch}/totals", "k", "t")
    parts = glob.glob(f"{scratch}/totals/part-*")
    assert len(parts) == 1
    assert sorted(open(parts[0], encoding="utf-8").read().splitlines()) == ["A\t698626.0", "B\t1.0E7", "C\t-5.0"]
    back = scan_totals_tsv(spark, f"{scratch}/totals")
    assert sorted((r.key, r.total) for r in back.collect()) == [("A", 698626.0), ("B", 1e7), ("C", -5.0)]
    sink_overwrite(df.limit(1), f"{scratch}/table")
    sink_overwrite(df, f"{scratch}/table")
    once = f"{scratch}/table_once"
    sink_overwrite(df, once)
    assert sorted(spark.read.parquet(f"{scratch}/table").collect()) == sorted(spark.read.parquet(once).collect())


def test_ordered_text_concatenates_in_order(spark, scratch):
    df = spark.range(0, 500).select(F.col("id").cast("int").alias("year"), (F.col("id") % 7).alias("r"))
    sink_ordered_text(df.repartition(8), f"{scratch}/ordered", F.col("year").cast("string"), ["year"])
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/ordered/part-*")))
    assert [int(x) for x in text.split()] == list(range(500))


def test_sorts_ranks_and_positions_match_brute_force(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate(
        [("a", 5.0), ("a", 5.0), ("a", 1.0), ("b", 7.0), (None, 2.0), (None, 2.0), ("a", None), ("b", 0.0)])]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    assert [r.id for r in sort_by_value_desc(df.where(F.col("v").isNotNull()), "id", "v").collect()][:2] == [3, 0]
    assert [r.id for r in sort_by_key_asc(df, "id").collect()] == list(range(8))
    ranked = {r.id: r.rank for r in with_group_rank(df, ["g"], "v", descending=True).collect()}
    assert ranked == {0: 1, 1: 1, 2: 3, 6: 4, 3: 1, 7: 2, 4: 1, 5: 1}
    pos = [r.id for r in with_global_position(df, [F.col("id").desc()]).orderBy("position").collect()]
    assert pos == list(range(7, -1, -1))
    ones = df.withColumn("one", F.lit(1))
    pref = {r.id: r.before for r in with_group_prefix_sum(ones, ["g"], [F.col("id")], "one", "before").collect()}
    assert pref == {0: 0, 1: 1, 2: 2, 6: 3, 3: 0, 7: 1, 4: 0, 5: 1}


def test_results_do_not_depend_on_partitioning(spark):
    from conftest import data_root
    from custalyst.plans.spend_jobs import education_spend_totals
    from custalyst.sources import read_table
    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "profile_lines").select("value")
    one = sorted(education_spend_totals(lines.repartition(1)).collect())
    many = sorted(education_spend_totals(lines.repartition(13)).collect())
    assert one == many
    ranked_one = with_global_position(lines.repartition(1).withColumn("n", F.length("value")),
                                      [F.col("n").desc(), F.col("value")])
    ranked_many = with_global_position(lines.repartition(7).withColumn("n", F.length("value")),
                                       [F.col("n").desc(), F.col("value")])
    assert [(r.position, r.n) for r in ranked_one.orderBy("position").collect()] == \
        [(r.position, r.n) for r in ranked_many.orderBy("position").collect()]


def test_ordered_lines_across_many_splits(spark, scratch):
    os.makedirs(f"{scratch}/big", exist_ok=True)
    expected = {}
    for name, n in (("a.txt", 300), ("b.txt", 17)):
        rows = [f"{name}-line-{i:04d}," + "x" * (i % 13) for i in range(n)]
        with open(f"{scratch}/big/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
        expected[name] = rows
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = scan_ordered_text_lines(spark, f"{scratch}/big").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.path), {})[r.line_no] = r.value
    for name, rows in expected.items():
        assert by_file[name] == dict(enumerate(rows))
