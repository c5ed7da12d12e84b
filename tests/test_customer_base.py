"""The customer base by month: SQL over the tables and a small history by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from conftest import data_root
from custalyst.operators.profiles import current_profiles, spend_total
from custalyst.operators.metrics import SPEND_COLUMNS
from custalyst.plans import customer_base
from custalyst.sources import read_table
from oracle import assert_same_rows
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(customer_base.customer_base_by_month(spark, data_dir), data_dir, customer_base.CUSTOMER_BASE_BY_MONTH_SQL)


def test_last_month_describes_the_current_profiles(spark, sf001):
    rows = customer_base.customer_base_by_month(spark, sf001).collect()
    last = max(r.month for r in rows)
    current = current_profiles(read_table(spark, sf001, "profiles")).groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"), F.sum(spend_total()).alias("spend")).collect()
    assert sorted((r.branch, r.customers, r.spend) for r in rows if r.month == last) == sorted(map(tuple, current))


def test_moves_gaps_and_amounts(spark):
    rows = [
        (1, datetime(2015, 1, 31, 23, 59), "A", 0.1), (1, datetime(2015, 1, 5), "B", 9.0), (1, datetime(2015, 4, 1), "B", 0.3),
        (2, datetime(2015, 2, 10), "A", 0.2), (2, datetime(2015, 2, 10), "A", 0.2), (2, datetime(2015, 5, 2), "A", None),
    ]
    profiles = spark.createDataFrame(rows, "customer_id long, updated_at timestamp, branch string, mnt_wines double")
    profiles = profiles.withColumns({c: F.lit(None).cast("double") for c in SPEND_COLUMNS if c != "mnt_wines"})
    found = sorted(map(tuple, customer_base.customers_by_month(profiles).collect()))
    assert found == [
        (date(2015, 1, 1), "A", 1, 0.1), (date(2015, 2, 1), "A", 2, 0.3), (date(2015, 3, 1), "A", 2, 0.3),
        (date(2015, 4, 1), "A", 1, 0.2), (date(2015, 4, 1), "B", 1, 0.3), (date(2015, 5, 1), "A", 1, 0.0),
        (date(2015, 5, 1), "B", 1, 0.3)]
    assert customer_base.customers_by_month(profiles.limit(0)).count() == 0
