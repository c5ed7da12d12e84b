"""Physical plans: no Python evaluation, pruned scans, partial aggregation, bounded top-k."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

from conftest import data_root
from custalyst.plans import contact_reports, profile_reports, spend_jobs, visit_reports
from custalyst.sources import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _dir():
    return os.path.join(data_root(), "sf0.01")


def test_spend_totals_scan_reads_only_the_text_and_aggregates_partially(spark):
    plan = plan_text(spend_jobs.education_spend_totals(read_table(spark, _dir(), "profile_lines")))
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_sum" in plan
    assert "EvalPython" not in plan


def test_ordinary_top_three_is_a_bounded_top_k(spark):
    plan = plan_text(spend_jobs.top_education_by_spend_with_ties(spark, _dir()))
    assert "TakeOrderedAndProject" in plan


def test_profile_reports_prune_columns_before_the_version_merge(spark):
    plan = plan_text(profile_reports.category_spend_by_education(spark, _dir()))
    assert "income" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan


def test_visit_reports_push_filters_to_the_scan(spark):
    plan = plan_text(contact_reports.customer_value_summary(spark, _dir()))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "EvalPython" not in plan


def test_daily_visit_report_reads_only_needed_columns(spark):
    plan = plan_text(visit_reports.daily_web_conversion_by_branch(spark, _dir()))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "landing_url" not in schema and "device" not in schema
