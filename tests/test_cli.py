"""The command-line runner resolves jobs by module path and saves results."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from custalyst.__main__ import main, resolve
from custalyst.plans import spend_jobs


def test_resolve_finds_jobs_and_rejects_unknown_names():
    assert resolve("plans.spend_jobs.top_education_by_spend") is spend_jobs.top_education_by_spend
    with pytest.raises(SystemExit):
        resolve("plans.spend_jobs.no_such_job")
    with pytest.raises(SystemExit):
        resolve("top_education_by_spend")


def test_main_saves_the_result(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    main(["plans.profile_reports.typed_top_education_by_spend", data_dir, "--save", f"{scratch}/out"])
    saved = spark.read.parquet(f"{scratch}/out")
    assert saved.columns == ["education", "total"] and saved.count() == 3
