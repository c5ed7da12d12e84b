"""Purchase attribution: SQL over the tables, ties by hand, and a busy customer over many slices."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from conftest import data_root
from custalyst.operators.asof import with_latest_event
from custalyst.plans import campaign_sales
from oracle import assert_same_rows

VISITS = "visit_id long, customer_id long, started_at timestamp, purchased boolean, amount double"
CONTACTS = "contact_id long, customer_id long, campaign int, contacted_at timestamp, recorded_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(campaign_sales.campaign_purchase_attribution(spark, data_dir), data_dir,
                     campaign_sales.CAMPAIGN_PURCHASE_ATTRIBUTION_SQL)


def test_ties_missing_customers_and_repeats(spark):
    noon = datetime(2016, 5, 1, 12)
    day = timedelta(days=1)
    visits = spark.createDataFrame([
        (1, 7, noon, True, 10.0), (1, 7, noon, True, 10.0), (2, 7, noon - 3 * day, True, None), (3, None, noon, True, 5.0),
        (4, 8, noon, True, 1.0), (5, 7, noon, False, None), (6, 7, noon + day - timedelta(microseconds=1), True, 2.0)], VISITS)
    contacts = spark.createDataFrame([
        (20, 7, 1, noon, noon), (21, 7, 2, noon, noon), (21, 7, 3, noon, noon + day), (22, 7, 4, noon + day, noon + day),
        (23, None, 5, noon - day, noon), (24, 8, 6, noon + day, noon + day)], CONTACTS)
    rows = campaign_sales.attributed_purchases(visits, contacts).collect()
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in rows) == [
        (1, 21, 3, 0), (2, None, None, None), (3, None, None, None), (4, None, None, None), (6, 21, 3, 0)]
    assert sum(r.amount or 0 for r in rows) == 18.0


def test_one_customer_spans_many_slices(spark):
    draw = random.Random(4)
    events = sorted((1 if k < 300 else draw.randrange(5), draw.randrange(3000), k) for k in range(400))
    rows = [(1 if k < 5000 else draw.randrange(5), draw.randrange(3000), k) for k in range(6000)]
    found = with_latest_event(
        spark.createDataFrame(rows, "c int, t int, id int"), spark.createDataFrame(events, "c int, at int, n int"), "c", "t", "at", "n")
    slices = found.sparkSession.conf.get("spark.sql.shuffle.partitions")
    assert int(slices) > 1
    want = {(c, t, k): max(((at, n) for ec, at, n in events if ec == c and at <= t), default=None) for c, t, k in rows}
    assert {(r.c, r.t, r.id): (r.event.at, r.event.n) if r.event else None for r in found.collect()} == want
