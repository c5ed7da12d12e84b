"""Spend jobs on names with odd characters, long trimming, and table writes that were stopped."""

from __future__ import annotations

import math
import os

from custalyst.plans import customer_models, profile_tables, spend_jobs
from custalyst.sinks import tables


def _line(education: str, spend: int) -> str:
    # An export line made up for the test: only the education and the first spend field matter.
    fields = ["1", "1970", education, "Single", "1", "0", "0", "01-01-2013", "0", str(spend), "0", "0", "0", "0", "0"]
    return ",".join(fields)


def test_names_with_inner_control_characters_keep_their_totals(spark, scratch):
    names = ["A\tB", "C\rD", "E\u0085F", "G H"]
    lines = spark.createDataFrame([(_line(n, 100 - i),) for i, n in enumerate(names)], "value string")
    top = spend_jobs.top_groups_by_spend(spark, lines, scratch, k=4).collect()
    assert {r.education: r.total for r in top} == {n: 100.0 - i for i, n in enumerate(names)}
    assert os.path.isdir(f"{scratch}/result")


def test_branch_totals_keep_branches_missing_from_the_list(spark):
    lines = spark.createDataFrame(
        [("B1", _line("PhD", 5)), ("B1", _line("PhD", 7)), ("B2", _line("PhD", 1)), ("B2", "too,short")], "branch string, value string")
    branches = spark.createDataFrame([("B1", "Main", "North")], "branch_code string, branch_name string, region string")
    rows = spend_jobs.branch_spend_totals(lines, branches).collect()
    assert {tuple(r) for r in rows} == {("B1", "Main", "North", "PhD", 12.0, 2), ("B2", None, None, "PhD", 1.0, 1)}


def test_trimming_goes_on_until_a_round_removes_nobody(spark):
    # Each value dwarfs all smaller ones, so every round removes just the largest.
    values = [0.0] * 20 + [4.0 ** k for k in range(110)]
    left, removed, number = dict(enumerate(values)), {}, 0
    while True:
        mean = sum(left.values()) / len(left)
        sd = math.sqrt(sum((v - mean) ** 2 for v in left.values()) / len(left))
        out = [k for k, v in left.items() if abs(v - mean) > 3 * sd]
        if not out:
            break
        number += 1
        for k in out:
            removed[k] = number
            del left[k]
    assert number > 100
    rows = spark.createDataFrame(list(enumerate(values)), "customer_id long, spend double").coalesce(1)
    got = customer_models.trimmed_outliers(rows).collect()
    assert {r.customer_id: r.outlier_round for r in got if r.outlier_round} == removed
    assert got[0].final_mean == mean == 0


def test_folder_of_a_stopped_write_is_passed_over(spark, scratch):
    tables.commit_version(spark, scratch, spark.range(2))
    os.makedirs(tables.version_path(scratch, 2))
    tables.commit_version(spark, scratch, spark.range(3))
    assert tables.read_current(spark, scratch).count() == 3


def test_merge_stopped_before_its_log_is_complete_after_the_next_run(spark, scratch, monkeypatch):
    batch = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 10, "c")], "id int, at int, x string")

    def stopped(*_):
        raise KeyboardInterrupt

    merge = lambda: profile_tables.merge_latest(spark, scratch, batch, "id", "at", ["at"], "versions")
    with monkeypatch.context() as patched:
        patched.setattr(profile_tables, "append_delta", stopped)
        try:
            merge()
        except KeyboardInterrupt:
            pass
    for _ in range(2):
        assert {(r.id, r.x, r.versions) for r in merge().collect()} == {(1, "b", 2), (2, "c", 1)}
