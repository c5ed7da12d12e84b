"""Statistics and learned models over current customer profiles.

Quantiles use a mergeable sketch; outlier trimming sums the sorted spends once
and looks its rounds up there; clustering, response propensity and the spend
regression use Spark ML estimators, which train with distributed passes
over the data and keep the fitted model for later scoring.
"""

from __future__ import annotations

import uuid
from functools import cache

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custalyst.operators.metrics import SPEND_COLUMNS
from custalyst.operators.profiles import current_profiles, education_label, spend_total, zero
from custalyst.plans.profile_reports import AGE_AS_OF_YEAR
from custalyst.session import output_dir, shared_dir
from custalyst.sources import read_table

# Rank accuracy of the quantile sketch: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
SIGMA_LIMIT = 3.0
# A slice of the sorted spends has at most 2 to this power different values (16,384).
SLICE_BITS = 14
CLUSTERS = 4
SEED = 7
# Profiles whose customer id is divisible by this are held out from training.
HOLDOUT_MOD = 5


def _current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_profiles(read_table(spark, data_dir, "profiles"), columns)


def approx_spend_quantiles_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of customer spend per education.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    task and merges them, so a large education is never sorted; with an
    accuracy of 10,000 the rank error is at most 0.01% of the group.
    """
    cur = (_current(spark, data_dir, ["education", *SPEND_COLUMNS])
           .select(education_label().alias("education"), spend_total().alias("spend"))
           .where(F.col("education").isNotNull()))
    out = cur.groupBy("education").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("spend", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return out.select("education", "customers", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


def spend_outlier_trimming(spark: SparkSession, data_dir: str, sigmas: float = SIGMA_LIMIT) -> DataFrame:
    """Flag spend outliers by repeated three-sigma clipping until a round removes nobody."""
    return trimmed_outliers(_current(spark, data_dir, list(SPEND_COLUMNS)).select("customer_id", spend_total().alias("spend")), sigmas)


def spend_slices(spends: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """slice, spend and n: how many rows of ``spends`` have each spend, in sorted slices of bounded size."""
    counts = (spends.groupBy("spend").agg(F.count(F.lit(1)).alias("n")).orderBy("spend")
              .select(F.shiftright(F.monotonically_increasing_id(), slice_bits).alias("slice"), "spend", "n"))
    folder = f"{shared_dir(spends.sparkSession)}/custalyst/spend-slices-{uuid.uuid4().hex}"
    counts.write.parquet(folder)
    return spends.sparkSession.read.schema(counts.schema).parquet(folder)


def clipping_rounds(slices: DataFrame, sigmas: float = SIGMA_LIMIT) -> tuple[list[tuple[float, float]], float | None, float | None]:
    """Least and greatest spend left after each clipping round, and the mean and deviation of the last one.

    ``slices`` come from :func:`spend_slices`.  A round keeps the spends
    around the mean, so it adds up whole slices by their totals and reads the
    values of the two slices at most in which its range ends.
    """
    mean = slices.agg(F.sum(F.col("spend") * F.col("n")) / F.sum("n")).first()[0]
    if mean is None:
        return [], None, None
    # Distances within a slice stay exact however far the largest spends lie from it.
    off = F.col("spend") - F.min("spend").over(Window.partitionBy("slice"))
    totals = slices.withColumn("off", off).groupBy("slice").agg(
        F.min("spend").alias("low"), F.max("spend").alias("high"), F.sum("n").alias("n"),
        F.sum(F.col("off") * F.col("n")).alias("off"), F.sum(F.col("off") * F.col("off") * F.col("n")).alias("square")).orderBy("low").toArrow()
    number, lows, highs, sizes, offs, squares = (totals[name].to_numpy() for name in totals.column_names)
    means, spreads = lows + offs / sizes, np.maximum(squares - offs ** 2 / sizes, 0.0)

    @cache
    def slice_values(k: int) -> tuple[np.ndarray, np.ndarray]:
        # The range of spends lets the scan skip the other slices.
        rows = slices.where((F.col("slice") == int(number[k])) & F.col("spend").between(float(lows[k]), float(highs[k])))
        table = rows.select("spend", "n").toArrow()
        return table["spend"].to_numpy(), table["n"].to_numpy()

    def left_after(inside) -> tuple[int, float, float, float, float]:
        first, last = inside(lows), inside(highs)
        whole = first & last
        parts = list(zip(sizes[whole], means[whole], spreads[whole]))
        ends = [*lows[whole][:1], *highs[whole][-1:]]
        for k in np.flatnonzero(~whole & (first | last | ((lows <= mean) & (mean <= highs)))).tolist():
            values, counts = slice_values(k)
            kept = inside(values)
            values, counts = values[kept], counts[kept]
            if len(values):
                middle = np.average(values, weights=counts)
                parts.append((counts.sum(), middle, ((values - middle) ** 2 * counts).sum()))
                ends += [values.min(), values.max()]
        n, middles, spread = (np.array(x) for x in zip(*parts))
        middle = np.average(middles, weights=n)
        sd = np.sqrt((spread.sum() + ((middles - middle) ** 2 * n).sum()) / n.sum())
        return int(n.sum()), float(middle), float(sd), min(ends), max(ends)

    n, mean, sd, low, high = left_after(np.isfinite)
    bounds = []
    # Equal spends have no outliers, whatever rounding leaves of their deviation.
    while low < high and sd > 0:
        after = left_after(lambda v: (np.abs(v - mean) <= sigmas * sd) & (low <= v) & (v <= high))
        if after[0] == n:
            break
        n, mean, sd, low, high = after
        bounds.append((float(low), float(high)))
    return bounds, float(mean), sd


def trimmed_outliers(spends: DataFrame, sigmas: float = SIGMA_LIMIT, slice_bits: int = SLICE_BITS) -> DataFrame:
    """``spends`` (customer_id, spend) with outlier_round, final_mean and final_sd.

    A round removes the customers whose spend lies more than ``sigmas``
    population deviations from the mean of those left.  However many rounds
    it takes, the customers are read twice: to count their spends and to
    mark them.
    """
    shared_dir(spends.sparkSession)
    spends = spends.checkpoint()
    bounds, mean, sd = clipping_rounds(spend_slices(spends, slice_bits), sigmas)
    # The ranges are nested: a customer leaves in the round after those that keep them.
    outlier_round = F.lit(None).cast("int")
    if bounds:
        ranges = F.array(*[F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")) for low, high in bounds])
        survived = F.size(F.filter(ranges, lambda b: F.col("spend").between(b["low"], b["high"])))
        outlier_round = F.when(survived < len(bounds), survived + 1)
    return spends.select(
        "customer_id", "spend", outlier_round.alias("outlier_round"),
        F.lit(mean).cast("double").alias("final_mean"), F.lit(sd).cast("double").alias("final_sd"))


def _spend_features(df: DataFrame) -> DataFrame:
    return df.select("customer_id", *[zero(c).cast("double").alias(c) for c in SPEND_COLUMNS])


def customer_spend_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS, seed: int = SEED,
                            out_dir: str | None = None) -> DataFrame:
    """Four customer segments by the six category spends (k-means on standardized spends).

    Returns ``customer_id, cluster, spend, distance`` where ``distance`` is
    the Euclidean distance to the assigned centre in standardized units.
    The fitted pipeline is saved for later scoring.
    """
    data = _spend_features(_current(spark, data_dir, list(SPEND_COLUMNS)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SPEND_COLUMNS), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(data)
    model.write().overwrite().save(f"{output_dir(spark, 'customer_spend_clusters', out_dir, data_dir)}/model")
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(data)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("features")
    diff = F.transform(F.arrays_zip(feats.alias("a"), F.element_at(center_col, F.col("cluster") + 1).alias("b")),
                       lambda p: (p["a"] - p["b"]) * (p["a"] - p["b"]))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return scored.select("customer_id", F.col("cluster").cast("int"), spend_total().alias("spend"),
                         distance.alias("distance"))


def _profile_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Response-model inputs of a profile (``response`` itself is never an input).

    Recency, log income and log total spend, earlier campaign acceptances
    (count and one flag per campaign), web purchases and visits and a PhD
    flag, with missing-value flags where a measure may be null.
    """
    cols = {
        "recency": zero("recency").cast("double"),
        "recency_missing": F.col("recency").isNull().cast("double"),
        "log_income": F.log1p(F.greatest(F.coalesce("income", F.lit(0.0)), F.lit(0.0))),
        "income_missing": F.col("income").isNull().cast("double"),
        "accepted_before": F.coalesce(F.size(F.array_distinct("accepted_campaigns")), F.lit(0)).cast("double"),
        "log_spend": F.log1p(spend_total()),
        "web_purchases": zero("num_web_purchases").cast("double"),
        "web_visits": zero("num_web_visits_month").cast("double"),
        "phd": F.coalesce((F.lower(education_label()) == "phd").cast("double"), F.lit(0.0)),
    }
    for campaign in range(1, 6):
        cols[f"accepted_{campaign}"] = F.coalesce(
            F.array_contains("accepted_campaigns", F.lit(campaign)), F.lit(False)).cast("double")
    return df.select("customer_id", "response", *[c.alias(n) for n, c in cols.items()]), list(cols)


def train_response_model(profiles: DataFrame) -> PipelineModel:
    """Logistic regression of ``response`` on standardized profile features."""
    features, names = _profile_features(profiles)
    train = features.where(F.col("response").isNotNull()).withColumn("label", F.col("response").cast("double"))
    stages = [
        VectorAssembler(inputCols=names, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200),
    ]
    return Pipeline(stages=stages).fit(train)


def response_propensity_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Response propensity in [0, 1] for every current customer.

    The model is trained on current profiles with a known response whose
    customer id is not divisible by ``HOLDOUT_MOD`` (the rest are held out
    for evaluation), saved under the job's folder, loaded back and applied
    to every current profile.
    """
    current = _current(spark, data_dir, [
        "response", "recency", "income", "accepted_campaigns", "num_web_purchases", "num_web_visits_month",
        "education", *SPEND_COLUMNS])
    training = current.where((F.col("customer_id") % HOLDOUT_MOD != 0) & F.col("response").isNotNull())
    model_path = f"{output_dir(spark, 'response_propensity_scores', out_dir, data_dir)}/model"
    train_response_model(training).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(_profile_features(current)[0])
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))


REGRESSION_FEATURES = ("income", "kidhome", "teenhome", "age")


def spend_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear model of total spend from income, household and age, with predictions for everyone.

    Trained on current profiles with a known income and a plausible birth
    year whose customer id is not divisible by ``HOLDOUT_MOD``; returns
    ``customer_id, spend, predicted_spend, residual, held_out`` for every
    current profile with those inputs.
    """
    current = _current(spark, data_dir, ["income", "kidhome", "teenhome", "year_birth", *SPEND_COLUMNS])
    data = current.select(
        "customer_id", spend_total().alias("spend"), F.col("income").cast("double").alias("income"),
        zero("kidhome").cast("double").alias("kidhome"), zero("teenhome").cast("double").alias("teenhome"),
        (F.lit(AGE_AS_OF_YEAR) - F.col("year_birth")).cast("double").alias("age"),
    ).where(F.col("income").isNotNull() & F.col("age").between(0, AGE_AS_OF_YEAR - 1901))
    assembler = VectorAssembler(inputCols=list(REGRESSION_FEATURES), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="spend", predictionCol="predicted_spend")
    held_out = (F.col("customer_id") % HOLDOUT_MOD) == 0
    model = Pipeline(stages=[assembler, lr]).fit(data.where(~held_out))
    model.write().overwrite().save(f"{output_dir(spark, 'spend_regression', out_dir, data_dir)}/model")
    scored = model.transform(data)
    return scored.select("customer_id", "spend", "predicted_spend",
                         (F.col("spend") - F.col("predicted_spend")).alias("residual"), held_out.alias("held_out"))
