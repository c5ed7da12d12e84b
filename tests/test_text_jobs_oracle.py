"""Text jobs (export lines, stored totals) against their DuckDB statements."""

from __future__ import annotations

import pytest

from custalyst.plans import conversion_jobs, spend_jobs, totals_jobs
from oracle import assert_same_rows

CASES = [
    (spend_jobs.spend_totals_by_education, spend_jobs.SPEND_TOTALS_BY_EDUCATION_SQL, False),
    (spend_jobs.top_education_by_spend, spend_jobs.TOP_EDUCATION_BY_SPEND_SQL, False),
    (spend_jobs.education_spend_ranking, spend_jobs.EDUCATION_SPEND_RANKING_SQL, True),
    (spend_jobs.top_education_by_spend_with_ties, spend_jobs.TOP_EDUCATION_BY_SPEND_WITH_TIES_SQL, False),
    (totals_jobs.totals_top_k, totals_jobs.TOTALS_TOP_K_SQL, False),
    (totals_jobs.totals_ranking, totals_jobs.TOTALS_RANKING_SQL, True),
    (totals_jobs.totals_rejects, totals_jobs.TOTALS_REJECTS_SQL, False),
    (conversion_jobs.web_conversion_by_year, conversion_jobs.WEB_CONVERSION_BY_YEAR_SQL, False),
    (conversion_jobs.conversion_by_year_and_education_from_lines,
     conversion_jobs.CONVERSION_BY_YEAR_AND_EDUCATION_FROM_LINES_SQL, False),
    (totals_jobs.stored_totals_key_ranking, totals_jobs.STORED_TOTALS_KEY_RANKING_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, ordered, folder):
    import os
    from conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
