"""Reports over the web-shop visit log.

The log is append-only and some visits are delivered twice (identical
rows); reports that count visits first keep one row per ``visit_id``.
Days and months are UTC calendar days and months of ``started_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.functions import safe_ratio
from custalyst.operators.profiles import current_profiles
from custalyst.operators.ranking import with_group_row_number
from custalyst.operators.sessions import with_session_numbers
from custalyst.operators.visits import distinct_visits, micros_between, utc_day, utc_month
from custalyst.plans import sql_snippets as _q
from custalyst.sources import read_table

VISIT_COLUMNS = ("visit_id", "customer_id", "branch", "started_at", "ingested_at", "pages",
                 "purchased", "amount", "device", "landing_url")
SESSION_GAP_SECONDS = 30 * 60
# The visit log spans two full years.
LOG_MONTHS = 24
# Theta sketches with 2^14 nominal entries count exactly up to 16384
# distinct values and have a relative standard error near 0.8% beyond.
THETA_LG_ENTRIES = 14
# Heavy-visitor thresholds as shares of all known-customer visits.
HEAVY_SHARE = 0.0005
LIGHT_SHARE = 0.0004
FREQUENT_ITEMS_TRACKED = 200_000

MICROS_PER_HOUR = 3_600 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_visits")


def visit_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with the number of copies delivered."""
    visits = _visits(spark, data_dir)
    others = [c for c in VISIT_COLUMNS if c != "visit_id"]
    out = visits.groupBy("visit_id").agg(
        F.any_value(F.struct(*others)).alias("_v"), F.count(F.lit(1)).alias("copies"))
    return out.select("visit_id", *[F.col(f"_v.{c}").alias(c) for c in others], "copies") \
        .withColumns({"started_at": F.col("started_at").cast("timestamp"),
                      "ingested_at": F.col("ingested_at").cast("timestamp")})


def daily_web_conversion_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, purchases, revenue, conversion and known customers per branch and day."""
    visits = distinct_visits(_visits(spark, data_dir), ["customer_id", "branch", "started_at", "purchased", "amount"])
    out = visits.groupBy("branch", utc_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("purchased"), 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("purchased"), F.col("amount"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct("customer_id").alias("known_customers"))
    return out.select("branch", "day", "visits", "purchases", "revenue",
                      safe_ratio("purchases", "visits").alias("conversion"), "known_customers")


def order_amount_median_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median and largest order value per branch and year.

    The median is the amount at 1-based position ``ceil(n / 2)``.  Positions
    come from a range-partitioned row numbering, so a busy branch is spread
    over many tasks; the per-group counts and maxima are plain aggregations.
    """
    orders = (distinct_visits(_visits(spark, data_dir), ["branch", "started_at", "purchased", "amount"])
              .where(F.col("purchased") & F.col("amount").isNotNull())
              .select("branch", F.year("started_at").alias("year"), "amount"))
    numbered = with_group_row_number(orders, ["branch", "year"], [F.col("amount").asc()], "_pos")
    stats = orders.groupBy("branch", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.max("amount").alias("max_amount"))
    middle = numbered.join(stats, ["branch", "year"]).where(
        F.col("_pos") == F.ceil(F.col("orders") / 2))
    return middle.select("branch", "year", "orders", F.col("amount").alias("median_amount"), "max_amount")


def web_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Known customers' visits grouped into sessions split by more than 30 idle minutes."""
    visits = distinct_visits(_visits(spark, data_dir).where(F.col("customer_id").isNotNull()),
                             ["customer_id", "started_at", "pages", "purchased"])
    numbered = with_session_numbers(visits, "customer_id", "started_at", "visit_id", gap_seconds)
    out = numbered.groupBy("customer_id", "session_no").agg(
        F.min("started_at").alias("session_start"), F.max("started_at").alias("session_end"),
        F.count(F.lit(1)).alias("visits"), F.sum(F.col("pages").cast("long")).alias("pages"),
        F.bool_or("purchased").alias("purchased"))
    return out.select("customer_id", "session_no", F.col("session_start").cast("timestamp"),
                      F.col("session_end").cast("timestamp"), "visits", "pages", "purchased")


def monthly_active_web_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and buying known customers per month, retention from the month before."""
    visits = _visits(spark, data_dir)
    known = visits.where(F.col("customer_id").isNotNull())
    per_customer = known.groupBy(utc_month("started_at").alias("month"), "customer_id").agg(
        F.bool_or("purchased").alias("bought"))
    prev = per_customer.select(F.add_months("month", 1).alias("month"), "customer_id")
    retained = per_customer.join(prev, ["month", "customer_id"], "left_semi") \
        .groupBy("month").agg(F.count(F.lit(1)).alias("retained"))
    monthly = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("bought"), 1)).alias("buyers"))
    anonymous = (visits.where(F.col("customer_id").isNull())
                 .groupBy(utc_month("started_at").alias("month"))
                 .agg(F.count_distinct("visit_id").alias("anonymous_visits")))
    out = monthly.join(retained, "month", "left").join(anonymous, "month", "left")
    return out.select("month", "active", "buyers",
                      F.coalesce("retained", F.lit(0)).alias("retained"),
                      F.coalesce("anonymous_visits", F.lit(0)).alias("anonymous_visits"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of visit start: delay buckets of arrival, clock-skew rows and the worst delay."""
    visits = distinct_visits(_visits(spark, data_dir), ["started_at", "ingested_at"]).withColumn(
        "_delay", micros_between("started_at", "ingested_at"))
    d = F.col("_delay")
    out = visits.groupBy(utc_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(d < 0, 1)).alias("skewed"),
        F.count(F.when((d >= 0) & (d < MICROS_PER_HOUR), 1)).alias("on_time"),
        F.count(F.when((d >= MICROS_PER_HOUR) & (d < MICROS_PER_DAY), 1)).alias("late_hour"),
        F.count(F.when(d >= MICROS_PER_DAY, 1)).alias("late_day"),
        F.max(d).alias("_max"))
    return out.select("day", "visits", "skewed", "on_time", "late_hour", "late_day",
                      F.floor(F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


def visit_reconciliation_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported monthly web visits of current customers against visits actually logged."""
    cur = current_profiles(read_table(spark, data_dir, "profiles"), ["num_web_visits_month"]).select(
        "customer_id", F.col("num_web_visits_month").alias("reported"))
    logged = (distinct_visits(_visits(spark, data_dir).where(F.col("customer_id").isNotNull()), ["customer_id"])
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("logged_visits")))
    out = cur.join(logged, "customer_id", "left").fillna(0, ["logged_visits"])
    observed = F.col("logged_visits") / F.lit(float(LOG_MONTHS))
    return out.select("customer_id", "reported", "logged_visits", observed.alias("observed_monthly"),
                      (observed - F.col("reported")).alias("gap"))


def revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly web revenue per region and country (branch list joined; unknown branches dropped)."""
    visits = distinct_visits(_visits(spark, data_dir), ["branch", "started_at", "purchased", "amount"])
    branches = read_table(spark, data_dir, "branches").select("branch_code", "region", "country_code")
    joined = visits.join(branches, visits["branch"] == branches["branch_code"], "inner")
    paid = F.col("purchased") & F.col("amount").isNotNull()
    out = joined.groupBy("region", "country_code", utc_month("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("purchased"), 1)).alias("orders"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0.0)).alias("revenue"),
        F.count(F.when(paid, 1)).alias("_paid"))
    return out.select("region", "country_code", "month", "visits", "orders", "revenue",
                      safe_ratio("revenue", "_paid", None).alias("avg_order"))


def approx_distinct_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct known customers per branch and day, with exact visit counts.

    A theta sketch per group is exact for small groups and mergeable, so
    partial sketches combine across tasks in bounded memory.
    """
    visits = distinct_visits(_visits(spark, data_dir).where(F.col("customer_id").isNotNull()),
                             ["customer_id", "branch", "started_at"])
    out = visits.groupBy("branch", utc_day("started_at").alias("day")).agg(
        F.theta_sketch_agg("customer_id", THETA_LG_ENTRIES).alias("_sketch"),
        F.count(F.lit(1)).alias("visits"))
    return out.select("branch", "day", F.theta_sketch_estimate("_sketch").cast("long").alias("approx_visitors"),
                      "visits")


def approx_frequent_visitors(spark: SparkSession, data_dir: str,
                             heavy_share: float = HEAVY_SHARE, light_share: float = LIGHT_SHARE) -> DataFrame:
    """Customers with an outsized share of known-customer visit rows, from one sketch pass.

    A frequent-items sketch tracking ``FREQUENT_ITEMS_TRACKED`` items bounds
    each estimate's error by a small multiple of ``T / tracked`` (far below
    the gap between the two shares); customers are reported when their
    estimate reaches the midpoint of ``light_share`` and ``heavy_share``.
    At most ``1 / light_share`` customers can pass, which bounds the list.
    """
    known = _visits(spark, data_dir).where(F.col("customer_id").isNotNull()).select("customer_id")
    k = int(1 / light_share) * 2
    summary = known.agg(
        F.count(F.lit(1)).alias("_t"),
        F.expr(f"approx_top_k(customer_id, {k}, {FREQUENT_ITEMS_TRACKED})").alias("_top"))
    cutoff = F.col("_t") * F.lit((heavy_share + light_share) / 2)
    items = summary.select("_t", F.explode("_top").alias("_e")).select(
        "_t", F.col("_e.item").alias("customer_id"), F.col("_e.count").alias("est_visits"))
    return items.where(F.col("est_visits") >= cutoff).select("customer_id", F.col("est_visits").cast("long"))


# Checks in DuckDB SQL over the same tables.
_DISTINCT_VISITS = "v AS (SELECT DISTINCT ON (visit_id) * FROM site_visits)"

VISIT_LOG_DEDUP_SQL = (
    "SELECT visit_id, any_value(customer_id) AS customer_id, any_value(branch) AS branch, "
    "any_value(started_at) AS started_at, any_value(ingested_at) AS ingested_at, any_value(pages) AS pages, "
    "any_value(purchased) AS purchased, any_value(amount) AS amount, any_value(device) AS device, "
    "any_value(landing_url) AS landing_url, count(*) AS copies FROM site_visits GROUP BY visit_id"
)

DAILY_WEB_CONVERSION_BY_BRANCH_SQL = (
    "WITH " + _DISTINCT_VISITS + " SELECT branch, CAST(started_at AS DATE) AS day, count(*) AS visits, "
    "count(*) FILTER (WHERE purchased) AS purchases, "
    "coalesce(sum(amount) FILTER (WHERE purchased), 0.0) AS revenue, "
    "count(*) FILTER (WHERE purchased) / count(*) AS conversion, "
    "count(DISTINCT customer_id) AS known_customers FROM v GROUP BY 1, 2"
)

ORDER_AMOUNT_MEDIAN_BY_BRANCH_SQL = (
    "WITH " + _DISTINCT_VISITS + ", o AS (SELECT branch, CAST(year(started_at) AS INTEGER) AS year, amount "
    "FROM v WHERE purchased AND amount IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY branch, year ORDER BY amount) AS rn, "
    "count(*) OVER (PARTITION BY branch, year) AS n, max(amount) OVER (PARTITION BY branch, year) AS mx FROM o) "
    "SELECT branch, year, n AS orders, amount AS median_amount, mx AS max_amount FROM r "
    "WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)"
)

WEB_SESSIONS_SQL = (
    "WITH v AS (SELECT DISTINCT ON (visit_id) * FROM site_visits WHERE customer_id IS NOT NULL), "
    "g AS (SELECT *, CASE WHEN lag(started_at) OVER w IS NULL "
    "OR started_at - lag(started_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS b FROM v "
    "WINDOW w AS (PARTITION BY customer_id ORDER BY started_at, visit_id)), "
    "s AS (SELECT *, CAST(sum(b) OVER (PARTITION BY customer_id ORDER BY started_at, visit_id "
    "ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no FROM g) "
    "SELECT customer_id, session_no, min(started_at) AS session_start, max(started_at) AS session_end, "
    "count(*) AS visits, CAST(sum(pages) AS BIGINT) AS pages, bool_or(purchased) AS purchased FROM s GROUP BY 1, 2"
)

MONTHLY_ACTIVE_WEB_CUSTOMERS_SQL = (
    "WITH k AS (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, customer_id, "
    "bool_or(purchased) AS bought FROM site_visits WHERE customer_id IS NOT NULL GROUP BY 1, 2), "
    "m AS (SELECT month, count(*) AS active, count(*) FILTER (WHERE bought) AS buyers FROM k GROUP BY 1), "
    "r AS (SELECT a.month, count(*) AS retained FROM k a JOIN k b ON a.customer_id = b.customer_id "
    "AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE) GROUP BY 1), "
    "an AS (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, "
    "count(DISTINCT visit_id) AS anonymous_visits FROM site_visits WHERE customer_id IS NULL GROUP BY 1) "
    "SELECT m.month, active, buyers, coalesce(retained, 0) AS retained, "
    "coalesce(anonymous_visits, 0) AS anonymous_visits FROM m LEFT JOIN r USING (month) LEFT JOIN an USING (month)"
)

LATE_ARRIVAL_REPORT_SQL = (
    "WITH v AS (SELECT DISTINCT ON (visit_id) *, epoch_us(ingested_at) - epoch_us(started_at) AS d "
    "FROM site_visits) SELECT CAST(started_at AS DATE) AS day, count(*) AS visits, "
    "count(*) FILTER (WHERE d < 0) AS skewed, count(*) FILTER (WHERE d >= 0 AND d < 3600000000) AS on_time, "
    "count(*) FILTER (WHERE d >= 3600000000 AND d < 86400000000) AS late_hour, "
    "count(*) FILTER (WHERE d >= 86400000000) AS late_day, "
    "CAST(floor(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds FROM v GROUP BY 1"
)

VISIT_RECONCILIATION_WITH_PROFILES_SQL = (
    "WITH " + _q.CURRENT_PROFILES_CTE + ", l AS (SELECT customer_id, count(DISTINCT visit_id) AS logged_visits "
    "FROM site_visits WHERE customer_id IS NOT NULL GROUP BY 1) "
    "SELECT c.customer_id, c.num_web_visits_month AS reported, coalesce(l.logged_visits, 0) AS logged_visits, "
    "coalesce(l.logged_visits, 0) / 24.0 AS observed_monthly, "
    "coalesce(l.logged_visits, 0) / 24.0 - c.num_web_visits_month AS gap FROM cur c LEFT JOIN l USING (customer_id)"
)

REVENUE_BY_REGION_MONTH_SQL = (
    "WITH " + _DISTINCT_VISITS + ", j AS (SELECT v.*, b.region, b.country_code FROM v "
    "JOIN branches b ON v.branch = b.branch_code) "
    "SELECT region, country_code, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS visits, "
    "count(*) FILTER (WHERE purchased) AS orders, "
    "coalesce(sum(amount) FILTER (WHERE purchased), 0.0) AS revenue, "
    "CASE WHEN count(amount) FILTER (WHERE purchased) = 0 THEN NULL ELSE "
    "coalesce(sum(amount) FILTER (WHERE purchased), 0.0) / count(amount) FILTER (WHERE purchased) END AS avg_order "
    "FROM j GROUP BY 1, 2, 3"
)
