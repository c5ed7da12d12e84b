"""Pairwise correlations: SQL over the tables and numpy over rows with gaps."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from conftest import data_root
from custalyst.plans import measure_correlations
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = measure_correlations.profile_measure_correlations(spark, data_dir)
    assert found.count() == 78
    assert_same_rows(found, data_dir, measure_correlations.PROFILE_MEASURE_CORRELATIONS_SQL)


def test_gaps_constants_and_single_rows(spark):
    draw = np.random.default_rng(4)
    columns = {"x": draw.normal(1e6, 1, 300), "y": draw.normal(0, 5, 300), "same": np.full(300, 0.1), "once": np.full(300, np.nan)}
    columns["z"] = -2 * columns["x"] + 7
    columns["once"][8] = 3.0
    for name in "xyz":
        columns[name][draw.integers(10, 300, 40)] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    found = {(r.measure_a, r.measure_b): (r.customers, r.correlation) for r in measure_correlations.pairwise_correlations(table).collect()}
    assert set(found) == set(combinations(sorted(columns), 2))
    for (a, b), (customers, correlation) in found.items():
        both = ~np.isnan(columns[a]) & ~np.isnan(columns[b])
        assert customers == both.sum()
        if {"same", "once"} & {a, b}:
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef(columns[a][both], columns[b][both])[0, 1], abs=1e-7)
    empty = measure_correlations.pairwise_correlations(table.limit(0)).collect()
    assert len(empty) == 10 and all(r.customers == 0 and r.correlation is None for r in empty)
