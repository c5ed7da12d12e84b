"""Stream jobs: final results equal the batch answers, and a restart changes nothing."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from custalyst.sinks.tables import read_current
from custalyst.sources import read_table, stream_table
from custalyst.streaming import export_feed as ef
from custalyst.streaming import visit_streams as vs
from landing import land_slices, slice_bounds
from oracle import assert_same_rows

CASES = [
    (ef.profile_feed_ingest, ef.PROFILE_FEED_INGEST_SQL),
    (ef.streaming_spend_totals_by_education, ef.STREAMING_SPEND_TOTALS_BY_EDUCATION_SQL),
    (ef.streaming_top_education_by_spend, ef.STREAMING_TOP_EDUCATION_BY_SPEND_SQL),
    (vs.device_visit_counts_stream, vs.DEVICE_VISIT_COUNTS_STREAM_SQL),
    (vs.windowed_web_conversion_stream, vs.WINDOWED_WEB_CONVERSION_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_result_matches_sql(spark, scratch, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir, out_dir=scratch), data_dir, sql)


def test_restart_equals_one_run(spark, scratch, sf001):
    """Landing in three steps with a stop after each equals one run over everything."""
    lines = read_table(spark, sf001, "profile_lines")
    bounds = slice_bounds(lines, "landed_at", 6)
    staged, whole = f"{scratch}/staged", f"{scratch}/whole"
    for first, last in ((0, 1), (2, 3), (4, 5)):
        land_slices(lines, f"{staged}/landing", "landed_at", bounds, first, last)
        ef.ingest_export_lines(ef.landing_stream(spark, f"{staged}/landing", lines.schema),
                               f"{staged}/records", f"{staged}/quarantine", f"{staged}/checkpoint")
    land_slices(lines, f"{whole}/landing", "landed_at", bounds)
    ef.ingest_export_lines(ef.landing_stream(spark, f"{whole}/landing", lines.schema),
                           f"{whole}/records", f"{whole}/quarantine", f"{whole}/checkpoint")
    cols = ["path", "line_no", "customer_id", "spend_total"]
    a = spark.read.parquet(f"{staged}/records").select(*cols)
    b = spark.read.parquet(f"{whole}/records").select(*cols)
    assert a.count() == b.count() == a.distinct().count()
    assert a.exceptAll(b).count() == 0
    qa = spark.read.parquet(f"{staged}/quarantine").drop("batch_id")
    qb = spark.read.parquet(f"{whole}/quarantine").drop("batch_id")
    assert qa.count() == qb.count() and qa.exceptAll(qb).count() == 0
    # Running again with nothing new changes nothing.
    ef.ingest_export_lines(ef.landing_stream(spark, f"{staged}/landing", lines.schema),
                           f"{staged}/records", f"{staged}/quarantine", f"{staged}/checkpoint")
    assert spark.read.parquet(f"{staged}/records").count() == a.count()


def test_line_landing_again_in_a_later_batch_gives_one_record(spark, scratch, sf0001):
    lines = read_table(spark, sf0001, "profile_lines")
    for _ in range(2):
        lines.write.mode("append").parquet(f"{scratch}/landing")
        ef.ingest_export_lines(ef.landing_stream(spark, f"{scratch}/landing", lines.schema),
                               f"{scratch}/records", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    records = spark.read.parquet(f"{scratch}/records").select("path", "line_no")
    assert records.count() == records.distinct().count() > 0


def test_a_batch_reads_only_records_of_its_own_files(spark, scratch, sf0001):
    lines = read_table(spark, sf0001, "profile_lines")
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    first, second = lines.where(lines.path <= paths[len(paths) // 2]), lines.where(lines.path > paths[len(paths) // 2])

    def land(part):
        part.write.mode("append").parquet(f"{scratch}/landing")
        ef.ingest_export_lines(ef.landing_stream(spark, f"{scratch}/landing", lines.schema),
                               f"{scratch}/records", f"{scratch}/quarantine", f"{scratch}/checkpoint")

    land(first)
    # Without the records of the first batch, a batch of new files must still work.
    os.rename(f"{scratch}/records/batch_id=0", f"{scratch}/aside")
    land(second)
    os.rename(f"{scratch}/aside", f"{scratch}/records/batch_id=0")
    land(lines)
    records = spark.read.parquet(f"{scratch}/records")
    keys = records.select("path", "line_no")
    assert keys.count() == keys.distinct().count() > 0
    assert {r.batch_id for r in records.select("batch_id").distinct().collect()} == {0, 1}


@pytest.mark.parametrize("job", [
    ef.profile_feed_ingest, ef.streaming_spend_totals_by_education, ef.streaming_top_education_by_spend])
def test_empty_export_gives_an_empty_result(spark, scratch, sf0001, job):
    read_table(spark, sf0001, "profile_lines").limit(0).write.parquet(f"{scratch}/data/profile_lines.parquet")
    assert job(spark, f"{scratch}/data", out_dir=f"{scratch}/out").count() == 0


def test_windows_are_written_once_when_they_close(spark, scratch, sf001):
    visits = read_table(spark, sf001, "site_visits")
    bounds = slice_bounds(visits, "ingested_at", 4)
    landing, written = f"{scratch}/landing", []
    for first, last in ((0, 1), (2, 3)):
        land_slices(visits, landing, "ingested_at", bounds, first, last)
        vs.publish_hourly_conversion(ef.landing_stream(spark, landing, visits.schema), f"{scratch}/windows",
                                     f"{scratch}/late", f"{scratch}/checkpoint")
        written.append(vs.closed_windows(spark, f"{scratch}/windows").collect())
    # Later batches add windows and never write one again.
    assert written[0] and len({(r.branch, r.window_start) for r in written[1]}) == len(written[1])
    assert set(written[0]) < set(written[1])
    # Stopping in between gives the result of one run over everything, and the last windows follow at the end.
    vs.publish_hourly_conversion(stream_table(spark, sf001, "site_visits"), f"{scratch}/whole", f"{scratch}/whole_late",
                                 f"{scratch}/whole_checkpoint")
    assert set(vs.closed_windows(spark, f"{scratch}/whole").collect()) == set(written[1])
    assert sorted(vs.late_counts(spark, f"{scratch}/late").collect()) == sorted(vs.late_counts(spark, f"{scratch}/whole_late").collect())
    last = vs.last_windows(visits, vs.closed_windows(spark, f"{scratch}/windows")).collect()
    assert last and min(r.window_start for r in last) > max(r.window_start for r in written[1])


def test_device_counts_do_not_depend_on_the_order_of_files(spark, scratch, sf001):
    visits = read_table(spark, sf001, "site_visits")
    bounds = slice_bounds(visits, "ingested_at", 3)
    landing = f"{scratch}/data/site_visits.parquet"
    # The newest third lands first, and a part of it once more at the end.
    for part in (2, 0, 1):
        land_slices(visits, landing, "ingested_at", bounds, part, part)
        vs.publish_device_counts(ef.landing_stream(spark, landing, visits.schema), f"{scratch}/devices", f"{scratch}/checkpoint")
    visits.where("visit_id % 3 = 0").write.mode("append").parquet(landing)
    vs.publish_device_counts(ef.landing_stream(spark, landing, visits.schema), f"{scratch}/devices", f"{scratch}/checkpoint")
    assert_same_rows(read_current(spark, f"{scratch}/devices").select("device", "visits", "purchases", "revenue"), sf001,
                     vs.DEVICE_VISIT_COUNTS_STREAM_SQL)


def test_ingest_does_not_hold_split_lines(spark, sf0001, scratch, monkeypatch):
    held = []
    kind = type(spark.range(1))
    monkeypatch.setattr(kind, "persist", lambda df, *level: held.append(df) or df)
    monkeypatch.setattr(kind, "unpersist", lambda df, *blocking: df)
    assert ef.profile_feed_ingest(spark, sf0001, scratch).count() > 0
    assert not held
