"""How the measures of a customer profile go together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.operators.metrics import SPEND_COLUMNS
from custalyst.operators.profiles import current_profiles, spend_total
from custalyst.plans.sql_snippets import CURRENT_PROFILES_CTE, PROFILE_SPEND
from custalyst.sources import read_table

MEASURES = (
    "year_birth", "income", "kidhome", "teenhome", "recency", "num_deals_purchases", "num_web_purchases",
    "num_catalog_purchases", "num_store_purchases", "num_web_visits_month", "complain", "response",
)


def pairwise_correlations(rows: DataFrame) -> DataFrame:
    """``measure_a, measure_b, customers, correlation`` for every two columns of ``rows``, all of them numbers.

    Each pair counts the rows where both columns have a value.  The
    correlation is null when these are fewer than two or one of the columns
    is the same in all of them.  All pairs are summed up in one reading, and
    each task passes on one row per pair.  An empty table has every pair,
    with no customers.
    """
    names = sorted(rows.columns)
    values = rows.select(*[F.col(c).cast("double").alias(c) for c in names])
    # A row without any value keeps all pairs when the table is empty.
    values = values.unionByName(rows.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(c) for c in names]))
    pairs = values.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(a).alias("a"), F.col(b).alias("b"))
        for a, b in combinations(names, 2)])))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    spread = F.col("sd_a") * F.col("sd_b")
    return (
        pairs.groupBy("measure_a", "measure_b")
        .agg(F.count_if(both).alias("customers"), F.covar_pop("a", "b").alias("together"),
             F.stddev_pop(F.when(both, F.col("a"))).alias("sd_a"), F.stddev_pop(F.when(both, F.col("b"))).alias("sd_b"))
        .select("measure_a", "measure_b", "customers",
                F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("together") / spread))).alias("correlation")))


def profile_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two measures over the current profiles: which traits go with spend, web use and response."""
    current = current_profiles(read_table(spark, data_dir, "profiles"), [*MEASURES, *SPEND_COLUMNS])
    return pairwise_correlations(current.select(*MEASURES, spend_total().alias("spend")))


PROFILE_MEASURE_CORRELATIONS_SQL = f"""
WITH {CURRENT_PROFILES_CTE},
measures AS (SELECT customer_id, {PROFILE_SPEND} AS spend, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MEASURES)} FROM cur),
long AS (UNPIVOT measures ON COLUMNS(* EXCLUDE customer_id) INTO NAME measure VALUE v)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS customers, corr(a.v, b.v) AS correlation
FROM long a JOIN long b ON a.customer_id = b.customer_id AND a.measure < b.measure
GROUP BY ALL
"""
