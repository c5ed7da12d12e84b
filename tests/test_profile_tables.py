"""Merge-maintained tables: results, idempotent reruns and late batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from custalyst.operators.profiles import current_profiles
from custalyst.plans import profile_tables as pt
from custalyst.sources import read_table
from oracle import assert_same_rows

CASES = [
    (pt.profile_snapshot_upsert, pt.PROFILE_SNAPSHOT_UPSERT_SQL),
    (pt.contact_state_upsert, pt.CONTACT_STATE_UPSERT_SQL),
    (pt.line_customer_latest, pt.LINE_CUSTOMER_LATEST_SQL),
    (pt.profile_history, pt.PROFILE_HISTORY_SQL),
    (pt.snapshot_partitioned_export, pt.SNAPSHOT_PARTITIONED_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_and_rerun_is_idempotent(spark, scratch, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    first = job(spark, data_dir, out_dir=scratch)
    assert_same_rows(first, data_dir, sql)
    again = job(spark, data_dir, out_dir=scratch)
    assert_same_rows(again, data_dir, sql)


def test_late_contact_states_never_win(spark, scratch, sf001):
    contacts = read_table(spark, sf001, "campaign_contacts")
    cut = contacts.agg(F.percentile_approx(F.unix_micros(F.col("recorded_at").cast("timestamp")), 0.5)).first()[0]
    t = F.unix_micros(F.col("recorded_at").cast("timestamp"))
    root = f"{scratch}/contacts"
    pt.upsert_contact_states(spark, root, contacts.where(t >= cut))
    late_first = pt.upsert_contact_states(spark, root, contacts.where(t < cut))
    other = f"{scratch}/contacts_once"
    once = pt.upsert_contact_states(spark, other, contacts)
    cols = [c for c in once.columns]
    assert sorted(late_first.select(*cols).collect()) == sorted(once.select(*cols).collect())


def test_snapshot_ignores_older_versions(spark, scratch, sf001):
    profiles = read_table(spark, sf001, "profiles")
    latest = current_profiles(profiles).select("customer_id", "updated_at")
    older = profiles.join(latest, ["customer_id", "updated_at"], "left_anti")
    root = f"{scratch}/snapshot"
    pt.upsert_profile_snapshot(spark, root, profiles.join(latest, ["customer_id", "updated_at"], "left_semi"))
    merged = pt.upsert_profile_snapshot(spark, root, older)
    got = {r.customer_id: r.updated_at for r in merged.select("customer_id", "updated_at").collect()}
    want = {r.customer_id: r.updated_at for r in latest.collect()}
    assert got == want


def test_partitioned_export_reads_back_as_current_profiles(spark, scratch, sf001):
    pt.snapshot_partitioned_export(spark, sf001, out_dir=scratch)
    back = spark.read.parquet(f"{scratch}/profiles")
    want = current_profiles(read_table(spark, sf001, "profiles")).withColumn(
        "enrollment_year", F.year("dt_customer"))
    cols = ["customer_id", "branch", "updated_at", "mnt_wines", "education", "enrollment_year"]
    assert sorted(back.select(*cols).collect()) == sorted(want.select(*cols).collect())
