"""Contact reports against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from custalyst.plans import contact_reports as cr
from oracle import assert_same_rows

CASES = [
    (cr.campaign_acceptance_by_education, cr.CAMPAIGN_ACCEPTANCE_BY_EDUCATION_SQL),
    (cr.campaign_roi_by_channel, cr.CAMPAIGN_ROI_BY_CHANNEL_SQL),
    (cr.contact_frequency_violations, cr.CONTACT_FREQUENCY_VIOLATIONS_SQL),
    (cr.customer_value_summary, cr.CUSTOMER_VALUE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
