"""Profile reports against their DuckDB statements, on clean-ish and odd data."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from custalyst.plans import profile_reports as pr
from oracle import assert_same_rows

CASES = [
    (pr.typed_top_education_by_spend, pr.TYPED_TOP_EDUCATION_BY_SPEND_SQL),
    (pr.typed_education_spend_ranking, pr.TYPED_EDUCATION_SPEND_RANKING_SQL),
    (pr.typed_web_conversion_by_year, pr.TYPED_WEB_CONVERSION_BY_YEAR_SQL),
    (pr.category_spend_by_education, pr.CATEGORY_SPEND_BY_EDUCATION_SQL),
    (pr.spend_cube_education_marital, pr.SPEND_CUBE_EDUCATION_MARITAL_SQL),
    (pr.spend_rollup_region_branch, pr.SPEND_ROLLUP_REGION_BRANCH_SQL),
    (pr.conversion_by_branch_and_year, pr.CONVERSION_BY_BRANCH_AND_YEAR_SQL),
    (pr.response_rate_by_education, pr.RESPONSE_RATE_BY_EDUCATION_SQL),
    (pr.campaign_acceptance_rates, pr.CAMPAIGN_ACCEPTANCE_RATES_SQL),
    (pr.branch_enrollment_growth, pr.BRANCH_ENROLLMENT_GROWTH_SQL),
    (pr.top_customers_per_education, pr.TOP_CUSTOMERS_PER_EDUCATION_SQL),
    (pr.customer_spend_percentile, pr.CUSTOMER_SPEND_PERCENTILE_SQL),
    (pr.enrollment_cohorts_monthly, pr.ENROLLMENT_COHORTS_MONTHLY_SQL),
    (pr.income_band_spend, pr.INCOME_BAND_SPEND_SQL),
    (pr.age_band_conversion, pr.AGE_BAND_CONVERSION_SQL),
    (pr.channel_mix_by_education, pr.CHANNEL_MIX_BY_EDUCATION_SQL),
    (pr.rfm_segments, pr.RFM_SEGMENTS_SQL),
    (pr.complaint_rate_by_branch, pr.COMPLAINT_RATE_BY_BRANCH_SQL),
    (pr.household_spend_profile, pr.HOUSEHOLD_SPEND_PROFILE_SQL),
    (pr.spend_change_between_versions, pr.SPEND_CHANGE_BETWEEN_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
