"""Reports over marketing contact records.

A contact is recorded once when made (pending: ``accepted`` and
``revenue`` null) and again when its outcome is known; reports use each
contact's latest recorded state unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import safe_ratio
from custalyst.operators.contacts import contacts_in_window, latest_contact_states
from custalyst.operators.profiles import current_profiles, education_label
from custalyst.operators.visits import clean_label, distinct_visits
from custalyst.plans import sql_snippets as _q
from custalyst.sources import read_table

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
VIOLATION_CONTACTS = 3


def _latest_contacts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of each contact's latest state; no others are read or shuffled."""
    return latest_contact_states(
        read_table(spark, data_dir, "campaign_contacts").select("contact_id", "recorded_at", *columns))


def campaign_acceptance_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance rate of decided contacts per campaign and the customer's education."""
    decided = _latest_contacts(spark, data_dir, "customer_id", "campaign", "accepted").where(F.col("accepted").isNotNull())
    profiles = current_profiles(read_table(spark, data_dir, "profiles"), ["education"]).select(
        "customer_id", education_label().alias("education"))
    joined = decided.join(profiles, "customer_id", "left")
    out = joined.groupBy("campaign", "education").agg(
        F.count(F.lit(1)).alias("contacts"), F.count(F.when(F.col("accepted") == 1, 1)).alias("accepted"))
    return out.withColumn("rate", safe_ratio("accepted", "contacts", None))


def campaign_roi_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, outcomes, cost, revenue and return per campaign and channel."""
    latest = _latest_contacts(spark, data_dir, "campaign", "channel", "accepted", "cost", "revenue").withColumn(
        "channel", clean_label("channel"))
    out = latest.groupBy("campaign", "channel").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(F.col("accepted").isNull(), 1)).alias("pending"),
        F.count(F.when(F.col("accepted") == 1, 1)).alias("accepted"),
        F.sum("cost").alias("cost"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    decided = F.col("contacts") - F.col("pending")
    return out.select(
        "campaign", "channel", "contacts", "pending", "accepted",
        safe_ratio("accepted", decided, None).alias("acceptance_rate"), "cost", "revenue",
        safe_ratio(F.col("revenue") - F.col("cost"), "cost", None).alias("roi"))


def contact_frequency_violations(spark: SparkSession, data_dir: str,
                                 window_micros: int = WEEK_MICROS,
                                 threshold: int = VIOLATION_CONTACTS) -> DataFrame:
    """Customers contacted ``threshold`` or more times within seven days, with their worst week."""
    contacts = (read_table(spark, data_dir, "campaign_contacts")
                .groupBy("contact_id").agg(F.any_value("customer_id").alias("customer_id"),
                                           F.min("contacted_at").alias("contacted_at"))
                .select("customer_id", "contact_id",
                        F.unix_micros(F.col("contacted_at").cast("timestamp")).alias("_t")))
    counted = contacts_in_window(contacts, window_micros)
    # Largest count first, then the earliest start: one aggregate per customer.
    worst = counted.groupBy("customer_id").agg(
        F.max(F.struct(F.col("in_window"), (-F.col("_t")).alias("_neg"))).alias("_w"))
    out = worst.select("customer_id", F.col("_w.in_window").alias("max_in_week"),
                       F.timestamp_micros(-F.col("_w._neg")).alias("worst_week_start"))
    return out.where(F.col("max_in_week") >= threshold)


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web order revenue and campaign revenue and cost per customer, in one view."""
    visits = distinct_visits(read_table(spark, data_dir, "site_visits").where(F.col("customer_id").isNotNull()),
                             ["customer_id", "purchased", "amount"])
    web = visits.groupBy("customer_id").agg(
        F.count(F.when(F.col("purchased"), 1)).alias("web_orders"),
        F.coalesce(F.sum(F.when(F.col("purchased"), F.col("amount"))), F.lit(0.0)).alias("web_revenue"))
    campaign = _latest_contacts(spark, data_dir, "customer_id", "revenue", "cost").groupBy("customer_id").agg(
        F.sum(F.coalesce("revenue", F.lit(0.0))).alias("campaign_revenue"),
        F.sum("cost").alias("campaign_cost"))
    out = web.join(campaign, "customer_id", "full_outer")
    out = out.select(
        "customer_id",
        F.coalesce("web_orders", F.lit(0)).alias("web_orders"),
        F.coalesce("web_revenue", F.lit(0.0)).alias("web_revenue"),
        F.coalesce("campaign_revenue", F.lit(0.0)).alias("campaign_revenue"),
        F.coalesce("campaign_cost", F.lit(0.0)).alias("campaign_cost"))
    return out.withColumn("value", F.col("web_revenue") + F.col("campaign_revenue") - F.col("campaign_cost"))


# Checks in DuckDB SQL over the same tables.
_LATEST_CONTACTS = (
    "lc AS (SELECT * FROM campaign_contacts "
    "QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) = 1)"
)

CAMPAIGN_ACCEPTANCE_BY_EDUCATION_SQL = (
    "WITH " + _LATEST_CONTACTS + ", " + _q.CURRENT_PROFILES_CTE + ", "
    "j AS (SELECT lc.campaign, " + _q.education_label("cur.education") + " AS education, lc.accepted "
    "FROM lc LEFT JOIN cur ON lc.customer_id = cur.customer_id WHERE lc.accepted IS NOT NULL) "
    "SELECT campaign, education, count(*) AS contacts, count(*) FILTER (WHERE accepted = 1) AS accepted, "
    "count(*) FILTER (WHERE accepted = 1) / count(*) AS rate FROM j GROUP BY 1, 2"
)

CAMPAIGN_ROI_BY_CHANNEL_SQL = (
    "WITH " + _LATEST_CONTACTS + ", s AS (SELECT campaign, lower(" + _q.trim("channel") + ") AS channel, "
    "count(*) AS contacts, count(*) FILTER (WHERE accepted IS NULL) AS pending, "
    "count(*) FILTER (WHERE accepted = 1) AS accepted, sum(cost) AS cost, coalesce(sum(revenue), 0.0) AS revenue "
    "FROM lc GROUP BY 1, 2) SELECT campaign, channel, contacts, pending, accepted, "
    + _q.ratio("accepted", "contacts - pending", "NULL") + " AS acceptance_rate, cost, revenue, "
    + _q.ratio("revenue - cost", "cost", "NULL") + " AS roi FROM s"
)

CONTACT_FREQUENCY_VIOLATIONS_SQL = (
    "WITH c AS (SELECT contact_id, any_value(customer_id) AS customer_id, min(contacted_at) AS t "
    "FROM campaign_contacts GROUP BY 1), "
    "w AS (SELECT a.customer_id, a.t, (SELECT count(*) FROM c b WHERE b.customer_id = a.customer_id "
    "AND b.t >= a.t AND b.t < a.t + INTERVAL 7 DAY) AS n FROM c a), "
    "m AS (SELECT customer_id, max(n) AS max_in_week FROM w GROUP BY 1) "
    "SELECT m.customer_id, m.max_in_week, min(w.t) AS worst_week_start FROM m "
    "JOIN w ON w.customer_id = m.customer_id AND w.n = m.max_in_week "
    "WHERE m.max_in_week >= 3 GROUP BY 1, 2"
)

CUSTOMER_VALUE_SUMMARY_SQL = (
    "WITH v AS (SELECT DISTINCT ON (visit_id) * FROM site_visits WHERE customer_id IS NOT NULL), "
    "web AS (SELECT customer_id, count(*) FILTER (WHERE purchased) AS web_orders, "
    "coalesce(sum(amount) FILTER (WHERE purchased), 0.0) AS web_revenue FROM v GROUP BY 1), "
    + _LATEST_CONTACTS + ", cam AS (SELECT customer_id, sum(coalesce(revenue, 0.0)) AS campaign_revenue, "
    "sum(cost) AS campaign_cost FROM lc GROUP BY 1), "
    "j AS (SELECT coalesce(web.customer_id, cam.customer_id) AS customer_id, coalesce(web_orders, 0) AS web_orders, "
    "coalesce(web_revenue, 0.0) AS web_revenue, coalesce(campaign_revenue, 0.0) AS campaign_revenue, "
    "coalesce(campaign_cost, 0.0) AS campaign_cost FROM web FULL OUTER JOIN cam ON web.customer_id = cam.customer_id) "
    "SELECT *, web_revenue + campaign_revenue - campaign_cost AS value FROM j"
)
