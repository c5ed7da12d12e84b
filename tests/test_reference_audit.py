"""Values without a match: SQL over the tables and a few rows by hand."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from custalyst.plans import reference_audit
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = reference_audit.missing_reference_audit(spark, data_dir)
    assert found.count() == len(reference_audit.REFERENCES)
    assert_same_rows(found, data_dir, reference_audit.MISSING_REFERENCE_AUDIT_SQL)


def test_repeats_nulls_case_and_spaces(spark):
    codes = ["A"] * 500 + ["a", "A ", "B", "B", None, None, ""]
    rows = spark.createDataFrame([(c,) for c in codes], "branch string").repartition(4)
    known = spark.createDataFrame([("A",), ("A",), ("C",), (None,)], "branch_code string")
    counts = reference_audit.unmatched_counts
    assert tuple(counts(rows, "branch", known, "branch_code").first()) == (507, 2, 5, 4)
    assert tuple(counts(rows, "branch", known.limit(0), "branch_code").first()) == (507, 2, 505, 5)
    assert tuple(counts(rows.limit(0), "branch", known, "branch_code").first()) == (0, 0, 0, 0)
