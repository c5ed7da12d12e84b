"""Visit-log reports: exact ones against DuckDB, sketches against their error laws."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from custalyst.plans import visit_reports as vr
from oracle import assert_same_rows, duck_rows

CASES = [
    (vr.visit_log_dedup, vr.VISIT_LOG_DEDUP_SQL),
    (vr.daily_web_conversion_by_branch, vr.DAILY_WEB_CONVERSION_BY_BRANCH_SQL),
    (vr.order_amount_median_by_branch, vr.ORDER_AMOUNT_MEDIAN_BY_BRANCH_SQL),
    (vr.web_sessions, vr.WEB_SESSIONS_SQL),
    (vr.monthly_active_web_customers, vr.MONTHLY_ACTIVE_WEB_CUSTOMERS_SQL),
    (vr.late_arrival_report, vr.LATE_ARRIVAL_REPORT_SQL),
    (vr.visit_reconciliation_with_profiles, vr.VISIT_RECONCILIATION_WITH_PROFILES_SQL),
    (vr.revenue_by_region_month, vr.REVENUE_BY_REGION_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_visitors_within_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {(r.branch, r.day): (r.approx_visitors, r.visits)
           for r in vr.approx_distinct_visitors_daily(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, (
        "SELECT branch, CAST(started_at AS DATE), count(DISTINCT customer_id), count(DISTINCT visit_id) "
        "FROM site_visits WHERE customer_id IS NOT NULL GROUP BY 1, 2"))
    assert len(got) == len(exact)
    for branch, day, n, visits in exact:
        approx, v = got[(branch, day)]
        assert v == visits
        if n < 100:
            assert approx == n
        else:
            assert abs(approx - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_frequent_visitors_law(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.customer_id: r.est_visits for r in vr.approx_frequent_visitors(spark, data_dir).collect()}
    _, counts = duck_rows(data_dir, (
        "SELECT customer_id, count(*) FROM site_visits WHERE customer_id IS NOT NULL GROUP BY 1"))
    total = sum(c for _, c in counts)
    exact = dict(counts)
    for cid, c in exact.items():
        if c >= 0.0005 * total:
            assert cid in got
        if c < 0.0004 * total:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.0001 * total
