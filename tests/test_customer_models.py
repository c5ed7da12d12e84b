"""Sketches and models checked against brute-force answers and held-out accuracy."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from custalyst.operators.profiles import current_profiles, education_label, spend_total
from custalyst.plans import customer_models as cm
from custalyst.sources import read_table


def _current_spends(spark, data_dir):
    cur = current_profiles(read_table(spark, data_dir, "profiles"))
    return cur.select("customer_id", education_label().alias("education"), spend_total().alias("spend"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.education: r for r in cm.approx_spend_quantiles_by_education(spark, data_dir).collect()}
    groups = {}
    for r in _current_spends(spark, data_dir).where(F.col("education").isNotNull()).collect():
        groups.setdefault(r.education, []).append(r.spend)
    assert set(got) == set(groups)
    for edu, spends in groups.items():
        n = len(spends)
        assert got[edu].customers == n
        for q, value in ((0.5, got[edu].median), (0.9, got[edu].p90)):
            assert value in spends
            at_most = sum(1 for s in spends if s <= value)
            assert math.floor((q - 0.01) * n) <= at_most <= math.ceil((q + 0.01) * n)


def _assert_trimmed(rows, spend):
    left, removed, number = dict(spend), {}, 0
    while True:
        number += 1
        values = np.array(list(left.values()))
        mean, sd = values.mean(), values.std()
        out = [c for c, s in left.items() if abs(s - mean) > 3 * sd]
        if not out:
            break
        for c in out:
            removed[c] = number
            del left[c]
    assert len(rows) == len(spend)
    for r in rows:
        assert r.outlier_round == removed.get(r.customer_id)
        assert math.isclose(r.final_mean, mean, rel_tol=1e-9)
        assert math.isclose(r.final_sd, sd, rel_tol=1e-9, abs_tol=1e-9)
    return number


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outlier_trimming_matches_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    spend = {r.customer_id: r.spend for r in _current_spends(spark, data_dir).collect()}
    _assert_trimmed(cm.spend_outlier_trimming(spark, data_dir).collect(), spend)


@pytest.mark.parametrize("slice_bits", [0, 3, 14])
def test_outlier_trimming_over_many_slices(spark, slice_bits):
    # Long tails on both sides, many equal spends and both ends of the range inside slices.
    draw = np.random.default_rng(4)
    values = np.round(np.concatenate([draw.normal(500, 20, 900), draw.pareto(1.2, 200) * 300, -draw.pareto(1.5, 100) * 90, np.full(150, 510.0)]), 2)
    spend = dict(enumerate(values.tolist()))
    rows = cm.trimmed_outliers(spark.createDataFrame(list(spend.items()), "customer_id long, spend double"), slice_bits=slice_bits).collect()
    assert _assert_trimmed(rows, spend) > 5


def test_outlier_trimming_of_equal_spends_and_of_none(spark):
    equal = {i: 0.1 for i in range(7)}
    _assert_trimmed(cm.trimmed_outliers(spark.createDataFrame(list(equal.items()), "customer_id long, spend double")).collect(), equal)
    assert cm.trimmed_outliers(spark.createDataFrame([], "customer_id long, spend double")).count() == 0


def test_clusters_assign_nearest_centre(spark, scratch, sf001):
    out = cm.customer_spend_clusters(spark, sf001, out_dir=scratch)
    model = PipelineModel.load(f"{scratch}/model")
    centres = np.array(model.stages[-1].clusterCenters())
    assert centres.shape == (4, 6)
    scaled = model.transform(cm._spend_features(current_profiles(read_table(spark, sf001, "profiles"))))
    feats = {r.customer_id: r.features.toArray() for r in scaled.select("customer_id", "features").collect()}
    rows = out.collect()
    assert len(rows) == len(feats)
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    for r in rows:
        d = np.linalg.norm(centres - feats[r.customer_id], axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
        assert math.isclose(r.distance, d[r.cluster], rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_propensity_holdout_auc(spark, scratch, folder):
    data_dir = os.path.join(data_root(), folder)
    scores = cm.response_propensity_scores(spark, data_dir, out_dir=scratch)
    cur = current_profiles(read_table(spark, data_dir, "profiles")).select("customer_id", "response")
    assert scores.count() == cur.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    held = (scores.join(cur, "customer_id")
            .where((F.col("customer_id") % 5 == 0) & F.col("response").isNotNull())
            .withColumn("label", F.col("response").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.68
    assert PipelineModel.load(f"{scratch}/model") is not None


def test_regression_matches_least_squares(spark, scratch, sf001):
    out = cm.spend_regression(spark, sf001, out_dir=scratch)
    cur = current_profiles(read_table(spark, sf001, "profiles")).select(
        "customer_id", spend_total().alias("spend"), "income", "kidhome", "teenhome", "year_birth").collect()
    x, y = [], []
    for r in cur:
        if r.income is None or r.year_birth is None or not (0 <= 2016 - r.year_birth <= 115):
            continue
        if r.customer_id % 5 == 0:
            continue
        x.append([1.0, r.income, r.kidhome or 0, r.teenhome or 0, 2016 - r.year_birth])
        y.append(r.spend)
    beta, *_ = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)
    lookup = {r.customer_id: r for r in cur}
    for r in out.limit(200).collect():
        c = lookup[r.customer_id]
        pred = beta @ np.array([1.0, c.income, c.kidhome or 0, c.teenhome or 0, 2016 - c.year_birth])
        assert math.isclose(r.predicted_spend, pred, rel_tol=1e-4, abs_tol=1e-3)


def test_sampled_estimate_is_unbiased_and_reproducible(spark, sf0001):
    from custalyst.operators.export_lines import spend_records
    from custalyst.plans.spend_jobs import sampled_spend_estimate
    data_dir = os.path.join(data_root(), "sf0.1")
    exact = {r.education: (r.total, r.n) for r in spend_records(read_table(spark, data_dir, "profile_lines"))
             .groupBy("education").agg(F.sum("spend").alias("total"), F.count("*").alias("n")).collect()}
    big = [e for e, (_, n) in exact.items() if n >= 20000]
    assert big
    runs = 20
    sums = {e: 0.0 for e in big}
    for seed in range(runs):
        rows = {r.education: r for r in sampled_spend_estimate(spark, data_dir, seed=seed).collect()}
        for e in big:
            sums[e] += rows[e].est_total
    for e in big:
        assert abs(sums[e] / runs - exact[e][0]) <= 0.06 * exact[e][0]
    a = sorted(sampled_spend_estimate(spark, data_dir, seed=3).collect())
    b = sorted(sampled_spend_estimate(spark, data_dir, seed=3).collect())
    assert a == b


def test_sample_error_bars_match_the_formula_and_cover(spark):
    from custalyst.operators.export_lines import spend_records
    from custalyst.plans.spend_jobs import sampled_spend_estimate_with_error
    data_dir = os.path.join(data_root(), "sf0.1")
    exact = {r.education: r.total for r in spend_records(read_table(spark, data_dir, "profile_lines"))
             .groupBy("education").agg(F.sum("spend").alias("total")).collect()}
    big = [e for e, t in exact.items() if t > 0.2 * sum(exact.values())]
    covered = runs = 0
    # Seeds far apart, so that the per-partition random streams of different runs do not overlap.
    for seed in range(0, 40 * 1_000_003, 1_000_003):
        rows = {r.education: r for r in sampled_spend_estimate_with_error(spark, data_dir, seed=seed).collect()}
        for e in big:
            r = rows[e]
            assert r.ci_low <= r.est_total <= r.ci_high and r.std_error > 0
            runs += 1
            covered += r.ci_low <= exact[e] <= r.ci_high
    # Independent simulation of these spends gives about 93% coverage for the
    # normal interval (the spend distribution is skewed); allow 3 standard errors.
    assert covered >= 0.85 * runs
    # The error formula on one sample, recomputed from the kept lines.
    lines = read_table(spark, data_dir, "profile_lines").select("value")
    kept = spend_records(lines.sample(withReplacement=False, fraction=0.01, seed=3))
    ys = {}
    for r in kept.select("education", "spend").collect():
        ys.setdefault(r.education, []).append(r.spend)
    got = {r.education: r for r in sampled_spend_estimate_with_error(spark, data_dir, seed=3).collect()}
    for e, values in ys.items():
        se = math.sqrt(sum(v * v for v in values) * 0.99 / 0.0001)
        assert math.isclose(got[e].std_error, se, rel_tol=1e-9)
        assert math.isclose(got[e].est_total, sum(values) / 0.01, rel_tol=1e-9)
