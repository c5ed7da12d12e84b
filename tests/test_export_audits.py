"""Export-line audits against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from custalyst.plans import export_audits as ea
from oracle import assert_same_rows

CASES = [
    (ea.profile_line_parse, ea.PROFILE_LINE_PARSE_SQL),
    (ea.profile_line_rejects, ea.PROFILE_LINE_REJECTS_SQL),
    (ea.education_label_audit, ea.EDUCATION_LABEL_AUDIT_SQL),
    (ea.enrollment_date_audit, ea.ENROLLMENT_DATE_AUDIT_SQL),
    (ea.response_flag_audit, ea.RESPONSE_FLAG_AUDIT_SQL),
    (ea.feed_file_quality, ea.FEED_FILE_QUALITY_SQL),
    (ea.branch_feed_scorecard, ea.BRANCH_FEED_SCORECARD_SQL),
    (ea.resent_file_detection, ea.RESENT_FILE_DETECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
