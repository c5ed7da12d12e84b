"""How the customer base develops from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custalyst.operators.metrics import SPEND_COLUMNS
from custalyst.operators.profiles import spend_total
from custalyst.operators.versions import latest_per_key
from custalyst.operators.visits import utc_month
from custalyst.session import shared_dir
from custalyst.sources import read_table

# Amounts leave a branch exactly as they entered it.
AMOUNT = "decimal(38,4)"


def monthly_changes(profiles: DataFrame) -> DataFrame:
    """``branch, month, customers, spend``: what each month adds to and takes from a branch.

    Of a customer's versions in one month only the last counts.  It adds the
    customer to its branch in that month and takes them away again in the
    month of their next version, so a customer brings two rows per month
    with an update, however long they stay.
    """
    versions = profiles.select("customer_id", "updated_at", "branch", *SPEND_COLUMNS).select(
        "customer_id", "updated_at", "branch", spend_total().cast(AMOUNT).alias("spend"), utc_month("updated_at").alias("month"))
    states = latest_per_key(versions, ["customer_id", "month"], "updated_at")
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    change = F.explode(F.array(
        F.struct(F.col("month"), F.lit(1).alias("customers"), F.col("spend")),
        F.struct(F.col("following").alias("month"), F.lit(-1).alias("customers"), (-F.col("spend")).cast(AMOUNT).alias("spend"))))
    return (
        states.withColumn("following", following).select("branch", change.alias("change")).select("branch", "change.*")
        .where("month IS NOT NULL")
        .groupBy("branch", "month").agg(F.sum("customers").alias("customers"), F.sum("spend").alias("spend")))


def customers_by_month(profiles: DataFrame) -> DataFrame:
    """Customers and spend per branch as they stood at each month's end, for every month of the data."""
    shared_dir(profiles.sparkSession)
    changes = monthly_changes(profiles).checkpoint()
    month = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    calendar = (
        changes.groupBy("branch").agg(F.min("month").alias("first"))
        .withColumn("last", changes.agg(F.max("month")).scalar()).select("branch", month))
    so_far = Window.partitionBy("branch").orderBy("month")
    return (
        calendar.join(changes, ["branch", "month"], "left")
        .select("month", "branch", F.sum(F.coalesce("customers", F.lit(0))).over(so_far).alias("customers"),
                F.sum(F.coalesce("spend", F.lit(0))).over(so_far).cast("double").alias("spend"))
        .where("customers > 0"))


def customer_base_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and their spend per branch at each month's end."""
    return customers_by_month(read_table(spark, data_dir, "profiles"))


CUSTOMER_BASE_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM profiles),
s AS (SELECT DISTINCT ON (month, customer_id) month, branch,
             coalesce(mnt_wines, 0) + coalesce(mnt_fruits, 0) + coalesce(mnt_meat, 0)
             + coalesce(mnt_fish, 0) + coalesce(mnt_sweets, 0) + coalesce(mnt_gold, 0) AS spend
      FROM m JOIN profiles ON updated_at < month + INTERVAL 1 MONTH
      ORDER BY month, customer_id, updated_at DESC)
SELECT month, branch, count(*) AS customers, sum(spend) AS spend FROM s GROUP BY month, branch
"""
