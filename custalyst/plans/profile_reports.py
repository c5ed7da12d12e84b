"""Reports over typed customer profiles.

``profiles`` holds one row per delivered record version.  The typed spend
jobs count every row, as the text jobs count every line; all other
reports first reduce the table to current profiles (the newest version
of each customer).  Education labels are trimmed of U+0000..U+0020 and
compared case-sensitively; an empty label is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custalyst.functions import rate_report_line, safe_ratio, trimmed
from custalyst.operators.metrics import SPEND_COLUMNS
from custalyst.operators.profiles import (
    current_profiles, education_label, spend_total, zero, zero_sum,
)
from custalyst.operators.ranking import (
    top_k_distinct_values, top_k_per_group_with_ties, with_global_position, with_group_rank,
)
from custalyst.operators.versions import link_versions
from custalyst.plans import sql_snippets as _q
from custalyst.session import shared_dir
from custalyst.sources import read_table

CATEGORY_NAMES = ("wines", "fruits", "meat", "fish", "sweets", "gold")
# Canonical education labels of the customer system.
CANONICAL_EDUCATION = ("Graduation", "PhD", "Master", "2n Cycle", "Basic")
# Ages are taken as of this year, the last year covered by the data.
AGE_AS_OF_YEAR = 2016
EARLIEST_BIRTH_YEAR = 1901


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles")


def _current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_profiles(_profiles(spark, data_dir), columns)


# ---------------------------------------------------------------- typed spend


def typed_education_totals(profiles: DataFrame, trim_labels: bool = True) -> DataFrame:
    """Total spend per education over every row (repeats included).

    ``trim_labels`` trims labels and drops empty ones; without it labels
    are taken as they are and only nulls are dropped.
    """
    label = education_label() if trim_labels else F.col("education")
    return (profiles
            .select(label.alias("education"), spend_total().alias("spend"))
            .where(F.col("education").isNotNull())
            .groupBy("education").agg(F.sum("spend").alias("total")))


def top_groups_by_typed_spend(customers: DataFrame, k: int = 3, trim_labels: bool = True) -> DataFrame:
    """Top ``k`` distinct education totals of typed customer rows (``education``, ``mnt_*``)."""
    return top_k_distinct_values(typed_education_totals(customers, trim_labels), "education", "total", k)


def typed_top_education_by_spend(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` distinct education totals on typed rows (ties show the greatest label)."""
    return top_groups_by_typed_spend(_profiles(spark, data_dir), k)


def typed_education_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every education by total descending, then label; ``position`` from 1."""
    totals = typed_education_totals(_profiles(spark, data_dir))
    ranked = with_global_position(totals, [F.col("total").desc(), F.col("education").asc()])
    return ranked.select(F.col("position").cast("int"), "education", "total")


def responder_conversion_by_year(rows: DataFrame, with_report: bool = False) -> DataFrame:
    """Web conversion per enrollment year of typed responder rows.

    ``rows`` has ``response`` (1 = responded), ``dt_customer`` (date or
    timestamp), ``num_web_purchases`` and ``num_web_visits_month``; nulls in
    the measures count 0, rows without a date are dropped.  The rate is the
    ratio of the sums (0.0 without visits).  ``with_report`` adds the text
    line ``year<TAB>rate<TAB>(percent%)``.
    """
    kept = rows.where((F.col("response") == 1) & F.col("dt_customer").isNotNull())
    sums = (kept.groupBy(F.year("dt_customer").alias("year"))
            .agg(zero_sum("num_web_purchases").alias("purchases"),
                 zero_sum("num_web_visits_month").alias("visits")))
    out = sums.withColumn("rate", safe_ratio("purchases", "visits"))
    if with_report:
        out = out.withColumn("report", rate_report_line("year", "rate"))
    return out


def typed_web_conversion_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responder web conversion per enrollment year over every typed row."""
    return responder_conversion_by_year(_profiles(spark, data_dir))


# ------------------------------------------------------ current-profile views


def category_spend_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend per category for each education (missing label is a group)."""
    cur = _current(spark, data_dir, ["education", *SPEND_COLUMNS]).withColumn("education", education_label())
    sums = [F.sum(zero(c)).alias(n) for c, n in zip(SPEND_COLUMNS, CATEGORY_NAMES)]
    out = cur.groupBy("education").agg(F.count(F.lit(1)).alias("customers"), *sums)
    total = F.lit(0.0)
    for n in CATEGORY_NAMES:
        total = total + F.col(n)
    return out.withColumn("total", total)


def spend_cube_education_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and customers for every education x marital combination, subtotals and total."""
    cur = (_current(spark, data_dir, ["education", "marital_status", *SPEND_COLUMNS])
           .select(education_label().alias("education"), "marital_status", spend_total().alias("spend")))
    out = cur.cube("education", "marital_status").agg(
        (F.grouping("education") == 0).alias("by_education"),
        (F.grouping("marital_status") == 0).alias("by_marital"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("spend").alias("spend"),
    )
    return out.select("education", "marital_status", "by_education", "by_marital", "customers", "spend")


def spend_rollup_region_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rolled up branch -> region -> chain, with branch names and shares.

    The branch list is a small dimension; the planner broadcasts it when its
    size is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    cur = _current(spark, data_dir, ["branch", *SPEND_COLUMNS]).select("branch", spend_total().alias("spend"))
    branches = read_table(spark, data_dir, "branches").select(
        F.col("branch_code"), "branch_name", "region")
    joined = cur.join(branches, cur["branch"] == branches["branch_code"], "inner")
    rolled = joined.rollup("region", "branch_code").agg(
        F.grouping_id("region", "branch_code").alias("_gid"),
        F.max("branch_name").alias("branch_name"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("spend").alias("spend"),
    )
    level = F.when(F.col("_gid") == 0, "branch").when(F.col("_gid") == 1, "region").otherwise("all")
    # One row per listed branch and region: materialize it once, then read
    # the chain's total spend off its single 'all' row.
    shared_dir(spark)
    rolled = rolled.checkpoint(eager=True)
    total_row = rolled.where(F.col("_gid") == 3).select("spend").first()
    everything = F.lit(None if total_row is None else total_row["spend"]).cast("double")
    return rolled.select(
        level.alias("level"), "region", "branch_code",
        F.when(F.col("_gid") == 0, F.col("branch_name")).alias("branch_name"),
        "customers", "spend",
        safe_ratio(F.col("spend"), everything, None).alias("spend_share"),
    )


def conversion_by_branch_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responder web conversion per branch and enrollment year over current profiles."""
    rows = _current(spark, data_dir, ["branch", "response", "dt_customer", "num_web_purchases", "num_web_visits_month"]).where((F.col("response") == 1) & F.col("dt_customer").isNotNull())
    sums = rows.groupBy("branch", F.year("dt_customer").alias("year")).agg(
        F.count(F.lit(1)).alias("responders"),
        zero_sum("num_web_purchases").alias("purchases"),
        zero_sum("num_web_visits_month").alias("visits"))
    return sums.withColumn("rate", safe_ratio("purchases", "visits"))


def response_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current customers with a known response who responded, per education."""
    cur = _current(spark, data_dir, ["education", "response"]).withColumn("education", education_label())
    out = cur.groupBy("education").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("response").alias("known"),
        F.count(F.when(F.col("response") == 1, 1)).alias("responders"))
    return out.withColumn("response_rate", safe_ratio("responders", "known", None))


def campaign_acceptance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance of campaigns 1-6 over current customers, unpivoted to one row each.

    Campaigns 1-5 are read from ``accepted_campaigns`` (repeats count once,
    a null list counts as none); campaign 6 is the latest campaign's
    ``response``.  One pass computes all twelve counts, then a ``stack``
    turns the single row into six.
    """
    cur = _current(spark, data_dir, ["accepted_campaigns", "response"])
    aggs = [F.count(F.lit(1)).alias("eligible_all")]
    for c in range(1, 6):
        hit = F.coalesce(F.array_contains("accepted_campaigns", F.lit(c)), F.lit(False))
        aggs.append(F.count(F.when(hit, 1)).alias(f"accepted_{c}"))
    aggs += [F.count("response").alias("eligible_6"),
             F.count(F.when(F.col("response") == 1, 1)).alias("accepted_6")]
    wide = cur.agg(*aggs)
    pairs = ", ".join(
        [f"{c}, eligible_all, accepted_{c}" for c in range(1, 6)] + ["6, eligible_6, accepted_6"])
    long = wide.selectExpr(f"stack(6, {pairs}) AS (campaign, eligible, accepted)")
    return long.select(
        F.col("campaign").cast("int"), F.col("eligible").cast("long"), F.col("accepted").cast("long"),
        safe_ratio("accepted", "eligible", None).alias("rate"))


def branch_enrollment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers per branch and enrollment year, with growth over the year before."""
    counts = (_current(spark, data_dir, ["branch", "dt_customer"]).where(F.col("dt_customer").isNotNull())
              .groupBy("branch", F.year("dt_customer").alias("year"))
              .agg(F.count(F.lit(1)).alias("new_customers")))
    prev = counts.select("branch", (F.col("year") + 1).alias("year"),
                         F.col("new_customers").alias("prev_year_customers"))
    out = counts.join(prev, ["branch", "year"], "left").fillna(0, ["prev_year_customers"])
    growth = safe_ratio(F.col("new_customers") - F.col("prev_year_customers"), "prev_year_customers", None)
    return out.select("branch", "year", "new_customers", "prev_year_customers", growth.alias("growth"))


def top_customers_per_education(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Customers ranked at most ``k`` by spend within their education (ties kept)."""
    cur = (_current(spark, data_dir, ["education", *SPEND_COLUMNS])
           .select(education_label().alias("education"), "customer_id", spend_total().alias("spend"))
           .where(F.col("education").isNotNull()))
    top = top_k_per_group_with_ties(cur, ["education"], "spend", k, rank_name="spend_rank",
                                    id_col="customer_id")
    return top.select("education", "customer_id", "spend", "spend_rank")


def customer_spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rank, percentile rank and share of the education's spend, per customer.

    Ranks come from counts per distinct spend (``with_group_rank``), so
    customers are never sorted; group sizes and spends are a partial
    aggregation joined back by education.
    """
    shared_dir(spark)
    cur = (_current(spark, data_dir, ["education", *SPEND_COLUMNS])
           .select("customer_id", education_label().alias("education"), spend_total().alias("spend")).checkpoint())
    ranked = with_group_rank(cur, ["education"], "spend", descending=True, name="spend_rank", tie_count="_ties")
    groups = cur.groupBy("education").agg(F.count(F.lit(1)).alias("_n"), F.sum("spend").alias("_group_spend"))
    joined = (ranked.join(groups, ranked["education"].eqNullSafe(groups["education"]))
              .drop(groups["education"]))
    # Ascending rank (ties sharing the lowest) = 1 + rows with a smaller spend.
    asc_rank = F.col("_n") - F.col("spend_rank") - F.col("_ties") + 2
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (asc_rank - 1).cast("double") / (F.col("_n") - 1).cast("double"))
    return joined.select(
        "customer_id", "education", "spend", F.col("spend_rank").cast("int"), pct.alias("pct_rank"),
        safe_ratio("spend", "_group_spend", None).alias("share"))


def enrollment_cohorts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and cumulative customers per enrollment month, with the cohort's mean spend."""
    cur = _current(spark, data_dir, ["dt_customer", *SPEND_COLUMNS]).where(F.col("dt_customer").isNotNull())
    months = cur.groupBy(F.trunc("dt_customer", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"), F.avg(spend_total()).alias("avg_spend"))
    # One row per calendar month: a running sum over this tiny table.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("month", "new_customers",
                         F.sum("new_customers").over(running).alias("cumulative_customers"), "avg_spend")


def income_band_spend(spark: SparkSession, data_dir: str, band: float = 10000.0) -> DataFrame:
    """Customers, mean spend and web conversion per yearly income band."""
    cur = _current(spark, data_dir, ["income", "num_web_purchases", "num_web_visits_month", *SPEND_COLUMNS])
    floor = (F.floor(F.col("income") / F.lit(band)) * F.lit(band)).cast("double")
    out = cur.groupBy(floor.alias("band_floor")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg(spend_total()).alias("avg_spend"),
        zero_sum("num_web_purchases").alias("_p"), zero_sum("num_web_visits_month").alias("_v"))
    return out.select("band_floor", "customers", "avg_spend", safe_ratio("_p", "_v").alias("web_rate"))


def age_band(year_birth: str = "year_birth"):
    """Decade of age as ``40-49``; ``invalid`` for a missing or implausible birth year."""
    yb = F.col(year_birth)
    age = F.lit(AGE_AS_OF_YEAR) - yb
    low = F.floor(age / 10) * 10
    decade = F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))
    bad = yb.isNull() | (yb < EARLIEST_BIRTH_YEAR) | (yb > AGE_AS_OF_YEAR)
    return F.when(bad, F.lit("invalid")).otherwise(decade)


def age_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign response and web conversion per age band (implausible birth years flagged)."""
    cur = _current(spark, data_dir, ["year_birth", "response", "num_web_purchases", "num_web_visits_month"])
    out = cur.groupBy(age_band().alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("response") == 1, 1)).alias("responders"),
        F.count("response").alias("_known"),
        zero_sum("num_web_purchases").alias("_p"), zero_sum("num_web_visits_month").alias("_v"))
    return out.select("band", "customers", "responders",
                      safe_ratio("responders", "_known", None).alias("response_rate"),
                      safe_ratio("_p", "_v").alias("web_rate"))


def channel_mix_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of web, catalog, store and deal purchases per education."""
    cur = _current(spark, data_dir, ["education", "num_web_purchases", "num_catalog_purchases", "num_store_purchases", "num_deals_purchases"]).withColumn("education", education_label())
    out = cur.groupBy("education").agg(
        zero_sum("num_web_purchases").alias("_web"), zero_sum("num_catalog_purchases").alias("_cat"),
        zero_sum("num_store_purchases").alias("_store"), zero_sum("num_deals_purchases").alias("_deal"))
    purchases = F.col("_web") + F.col("_cat") + F.col("_store")
    out = out.withColumn("purchases", purchases)
    return out.select(
        "education", "purchases",
        safe_ratio("_web", "purchases", None).alias("web_share"),
        safe_ratio("_cat", "purchases", None).alias("catalog_share"),
        safe_ratio("_store", "purchases", None).alias("store_share"),
        safe_ratio("_deal", "purchases", None).alias("deal_share"))


def rfm_segments(spark: SparkSession, data_dir: str, scores: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores of 1..5 for every current customer.

    For a measure, ``r`` = 1 + customers with a strictly worse value (greater
    recency, smaller frequency or monetary) and the score is
    ``1 + floor(5 (r - 1) / N)``.  Ranks come from counts per distinct value
    (``with_group_rank`` with no group), so customers are never sorted.
    A missing recency compares with nothing and scores 1.
    """
    cur = _current(spark, data_dir, ["recency", "num_web_purchases", "num_catalog_purchases", "num_store_purchases", "num_deals_purchases", *SPEND_COLUMNS])
    purchases = [zero(c).cast("long") for c in
                 ("num_web_purchases", "num_catalog_purchases", "num_store_purchases", "num_deals_purchases")]
    frequency = purchases[0] + purchases[1] + purchases[2] + purchases[3]
    shared_dir(spark)
    base = cur.select("customer_id", "recency", frequency.alias("frequency"), spend_total().alias("monetary")).checkpoint()
    ranked = with_group_rank(base, [], "recency", descending=True, name="_r")
    ranked = ranked.withColumn("_r", F.when(F.col("recency").isNull(), 1).otherwise(F.col("_r")))
    ranked = with_group_rank(ranked, [], "frequency", name="_f")
    ranked = with_group_rank(ranked, [], "monetary", name="_m")
    # N is one number: a count, not the customers themselves.
    n = base.count()

    def score(rank_col: str):
        return (F.lit(1) + F.floor(F.lit(scores) * (F.col(rank_col) - 1) / F.lit(max(n, 1)))).cast("int")

    out = ranked.select("customer_id", "recency", "frequency", "monetary",
                        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))
    return out.withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))


def complaint_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint rate and spend of current customers for every listed branch."""
    per_branch = _current(spark, data_dir, ["branch", "complain", *SPEND_COLUMNS]).groupBy("branch").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("complain") == 1, 1)).alias("complaints"),
        F.sum(spend_total()).alias("spend"))
    branches = read_table(spark, data_dir, "branches").select("branch_code", "region")
    out = branches.join(per_branch, branches["branch_code"] == per_branch["branch"], "left")
    return out.select(
        "branch_code", "region",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("complaints", F.lit(0)).alias("complaints"),
        safe_ratio("complaints", "customers", None).alias("complaint_rate"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"))


def household_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend by number of children and teenagers at home."""
    cur = _current(spark, data_dir, ["kidhome", "teenhome", *SPEND_COLUMNS])
    return cur.groupBy("kidhome", "teenhome").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(zero("mnt_wines")).alias("avg_wines"),
        F.avg(zero("mnt_meat")).alias("avg_meat"),
        F.avg(zero("mnt_gold")).alias("avg_gold"),
        F.avg(spend_total()).alias("avg_total"))



def spend_change_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of total spend and education from each profile version to the next.

    Versions are distinct (customer, ``updated_at``) rows, numbered and
    linked to their predecessor by ``link_versions`` (no per-customer sort).
    """
    versions = (_profiles(spark, data_dir)
                .select("customer_id", "updated_at", "education", *SPEND_COLUMNS)
                .dropDuplicates(["customer_id", "updated_at"])
                .select("customer_id", F.col("updated_at").cast("timestamp").alias("updated_at"),
                        spend_total().alias("spend"), trimmed("education").alias("edu")))
    linked = link_versions(versions, "customer_id", "updated_at", carry=("spend", "edu"), to="prev")
    return linked.where(F.col("prev_updated_at").isNotNull()).select(
        "customer_id", "updated_at", "prev_updated_at",
        (F.col("spend") - F.col("prev_spend")).alias("spend_delta"),
        (~F.col("edu").eqNullSafe(F.col("prev_edu"))).alias("education_changed"))


# Checks in DuckDB SQL over the same tables (see ``sql_snippets``).
_CUR = "WITH " + _q.CURRENT_PROFILES_CTE
_EDU = _q.education_label()
_SPEND = _q.PROFILE_SPEND
_TYPED_TOTALS = ("WITH totals AS (SELECT " + _EDU + " AS education, sum(" + _SPEND + ") AS total "
                 "FROM profiles WHERE " + _EDU + " IS NOT NULL GROUP BY 1)")

TYPED_TOP_EDUCATION_BY_SPEND_SQL = (
    _TYPED_TOTALS + ", d AS (SELECT total, max(education) AS education FROM totals GROUP BY total) "
    "SELECT education, total FROM d ORDER BY total DESC LIMIT 3"
)

TYPED_EDUCATION_SPEND_RANKING_SQL = (
    _TYPED_TOTALS + " SELECT CAST(row_number() OVER (ORDER BY total DESC, education) AS INTEGER) AS position,"
    " education, total FROM totals"
)

TYPED_WEB_CONVERSION_BY_YEAR_SQL = (
    "WITH s AS (SELECT CAST(year(dt_customer) AS INTEGER) AS year,"
    " CAST(sum(coalesce(num_web_purchases, 0)) AS BIGINT) AS purchases,"
    " CAST(sum(coalesce(num_web_visits_month, 0)) AS BIGINT) AS visits"
    " FROM profiles WHERE response = 1 AND dt_customer IS NOT NULL GROUP BY 1)"
    " SELECT year, purchases, visits, " + _q.ratio("purchases", "visits") + " AS rate FROM s"
)

CATEGORY_SPEND_BY_EDUCATION_SQL = (
    _CUR + ", g AS (SELECT " + _EDU + " AS education, count(*) AS customers, "
    "sum(coalesce(mnt_wines, 0)) AS wines, sum(coalesce(mnt_fruits, 0)) AS fruits, "
    "sum(coalesce(mnt_meat, 0)) AS meat, sum(coalesce(mnt_fish, 0)) AS fish, "
    "sum(coalesce(mnt_sweets, 0)) AS sweets, sum(coalesce(mnt_gold, 0)) AS gold FROM cur GROUP BY 1) "
    "SELECT *, 0.0 + wines + fruits + meat + fish + sweets + gold AS total FROM g"
)

SPEND_CUBE_EDUCATION_MARITAL_SQL = (
    _CUR + ", c AS (SELECT " + _EDU + " AS education, marital_status, " + _SPEND + " AS spend FROM cur) "
    "SELECT education, marital_status, grouping(education) = 0 AS by_education, "
    "grouping(marital_status) = 0 AS by_marital, count(*) AS customers, sum(spend) AS spend "
    "FROM c GROUP BY CUBE (education, marital_status)"
)

SPEND_ROLLUP_REGION_BRANCH_SQL = (
    _CUR + ", j AS (SELECT b.region, b.branch_code, b.branch_name, " + _SPEND + " AS spend "
    "FROM cur JOIN branches b ON cur.branch = b.branch_code), "
    "r AS (SELECT grouping(region, branch_code) AS gid, region, branch_code, max(branch_name) AS bn, "
    "count(*) AS customers, sum(spend) AS spend FROM j GROUP BY ROLLUP (region, branch_code)) "
    "SELECT CASE gid WHEN 0 THEN 'branch' WHEN 1 THEN 'region' ELSE 'all' END AS level, region, branch_code, "
    "CASE WHEN gid = 0 THEN bn END AS branch_name, customers, spend, "
    + _q.ratio("spend", "(SELECT spend FROM r WHERE gid = 3)", "NULL") + " AS spend_share FROM r"
)

CONVERSION_BY_BRANCH_AND_YEAR_SQL = (
    _CUR + ", s AS (SELECT branch, CAST(year(dt_customer) AS INTEGER) AS year, count(*) AS responders, "
    "CAST(sum(coalesce(num_web_purchases, 0)) AS BIGINT) AS purchases, "
    "CAST(sum(coalesce(num_web_visits_month, 0)) AS BIGINT) AS visits "
    "FROM cur WHERE response = 1 AND dt_customer IS NOT NULL GROUP BY 1, 2) "
    "SELECT *, " + _q.ratio("purchases", "visits") + " AS rate FROM s"
)

RESPONSE_RATE_BY_EDUCATION_SQL = (
    _CUR + ", s AS (SELECT " + _EDU + " AS education, count(*) AS customers, count(response) AS known, "
    "count(*) FILTER (WHERE response = 1) AS responders FROM cur GROUP BY 1) "
    "SELECT *, " + _q.ratio("responders", "known", "NULL") + " AS response_rate FROM s"
)

CAMPAIGN_ACCEPTANCE_RATES_SQL = (
    _CUR + ", c AS (SELECT * FROM range(1, 6) t(campaign)), "
    "a AS (SELECT CAST(c.campaign AS INTEGER) AS campaign, (SELECT count(*) FROM cur) AS eligible, "
    "(SELECT count(*) FROM cur WHERE coalesce(list_contains(accepted_campaigns, CAST(c.campaign AS INTEGER)), false))"
    " AS accepted FROM c UNION ALL "
    "SELECT 6, count(response), count(*) FILTER (WHERE response = 1) FROM cur) "
    "SELECT campaign, CAST(eligible AS BIGINT) AS eligible, CAST(accepted AS BIGINT) AS accepted, "
    + _q.ratio("accepted", "eligible", "NULL") + " AS rate FROM a"
)

BRANCH_ENROLLMENT_GROWTH_SQL = (
    _CUR + ", c AS (SELECT branch, CAST(year(dt_customer) AS INTEGER) AS year, count(*) AS new_customers "
    "FROM cur WHERE dt_customer IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.branch, a.year, a.new_customers, coalesce(b.new_customers, 0) AS prev_year_customers, "
    + _q.ratio("a.new_customers - coalesce(b.new_customers, 0)", "coalesce(b.new_customers, 0)", "NULL")
    + " AS growth FROM c a LEFT JOIN c b ON a.branch = b.branch AND b.year = a.year - 1"
)

TOP_CUSTOMERS_PER_EDUCATION_SQL = (
    _CUR + ", c AS (SELECT " + _EDU + " AS education, customer_id, " + _SPEND + " AS spend FROM cur), "
    "r AS (SELECT *, CAST(rank() OVER (PARTITION BY education ORDER BY spend DESC) AS INTEGER) AS spend_rank "
    "FROM c WHERE education IS NOT NULL) SELECT * FROM r WHERE spend_rank <= 10"
)

CUSTOMER_SPEND_PERCENTILE_SQL = (
    _CUR + ", c AS (SELECT customer_id, " + _EDU + " AS education, " + _SPEND + " AS spend FROM cur) "
    "SELECT customer_id, education, spend, "
    "CAST(rank() OVER (PARTITION BY education ORDER BY spend DESC) AS INTEGER) AS spend_rank, "
    "CASE WHEN count(*) OVER (PARTITION BY education) <= 1 THEN 0.0 ELSE "
    "(rank() OVER (PARTITION BY education ORDER BY spend) - 1) / (count(*) OVER (PARTITION BY education) - 1.0) "
    "END AS pct_rank, "
    + _q.ratio("spend", "sum(spend) OVER (PARTITION BY education)", "NULL") + " AS share FROM c"
)

ENROLLMENT_COHORTS_MONTHLY_SQL = (
    _CUR + ", m AS (SELECT CAST(date_trunc('month', dt_customer) AS DATE) AS month, count(*) AS new_customers, "
    "avg(" + _SPEND + ") AS avg_spend FROM cur WHERE dt_customer IS NOT NULL GROUP BY 1) "
    "SELECT month, new_customers, CAST(sum(new_customers) OVER (ORDER BY month) AS BIGINT) AS cumulative_customers,"
    " avg_spend FROM m"
)

INCOME_BAND_SPEND_SQL = (
    _CUR + ", s AS (SELECT CAST(floor(income / 10000) * 10000 AS DOUBLE) AS band_floor, count(*) AS customers, "
    "avg(" + _SPEND + ") AS avg_spend, sum(coalesce(num_web_purchases, 0)) AS p, "
    "sum(coalesce(num_web_visits_month, 0)) AS v FROM cur GROUP BY 1) "
    "SELECT band_floor, customers, avg_spend, " + _q.ratio("p", "v") + " AS web_rate FROM s"
)

AGE_BAND_CONVERSION_SQL = (
    _CUR + ", b AS (SELECT *, CASE WHEN year_birth IS NULL OR year_birth < 1901 OR year_birth > 2016 "
    "THEN 'invalid' ELSE CAST(floor((2016 - year_birth) / 10) * 10 AS BIGINT) || '-' || "
    "CAST(floor((2016 - year_birth) / 10) * 10 + 9 AS BIGINT) END AS band FROM cur), "
    "s AS (SELECT band, count(*) AS customers, count(*) FILTER (WHERE response = 1) AS responders, "
    "count(response) AS known, sum(coalesce(num_web_purchases, 0)) AS p, "
    "sum(coalesce(num_web_visits_month, 0)) AS v FROM b GROUP BY 1) "
    "SELECT band, customers, responders, " + _q.ratio("responders", "known", "NULL") + " AS response_rate, "
    + _q.ratio("p", "v") + " AS web_rate FROM s"
)

CHANNEL_MIX_BY_EDUCATION_SQL = (
    _CUR + ", s AS (SELECT " + _EDU + " AS education, sum(coalesce(num_web_purchases, 0)) AS w, "
    "sum(coalesce(num_catalog_purchases, 0)) AS c, sum(coalesce(num_store_purchases, 0)) AS st, "
    "sum(coalesce(num_deals_purchases, 0)) AS d FROM cur GROUP BY 1) "
    "SELECT education, CAST(w + c + st AS BIGINT) AS purchases, "
    + _q.ratio("w", "w + c + st", "NULL") + " AS web_share, "
    + _q.ratio("c", "w + c + st", "NULL") + " AS catalog_share, "
    + _q.ratio("st", "w + c + st", "NULL") + " AS store_share, "
    + _q.ratio("d", "w + c + st", "NULL") + " AS deal_share FROM s"
)

RFM_SEGMENTS_SQL = (
    _CUR + ", b AS (SELECT customer_id, recency, CAST(coalesce(num_web_purchases, 0) + "
    "coalesce(num_catalog_purchases, 0) + coalesce(num_store_purchases, 0) + coalesce(num_deals_purchases, 0) "
    "AS BIGINT) AS frequency, " + _SPEND + " AS monetary FROM cur), "
    "r AS (SELECT *, CASE WHEN recency IS NULL THEN 1 ELSE rank() OVER (ORDER BY recency DESC NULLS LAST) END AS rr, "
    "rank() OVER (ORDER BY frequency) AS fr, rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM b), "
    "s AS (SELECT customer_id, recency, frequency, monetary, "
    "CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score, "
    "CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score FROM r) "
    "SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s"
)

COMPLAINT_RATE_BY_BRANCH_SQL = (
    _CUR + ", s AS (SELECT branch, count(*) AS customers, count(*) FILTER (WHERE complain = 1) AS complaints, "
    "sum(" + _SPEND + ") AS spend FROM cur GROUP BY 1) "
    "SELECT b.branch_code, b.region, coalesce(s.customers, 0) AS customers, coalesce(s.complaints, 0) AS complaints, "
    + _q.ratio("s.complaints", "s.customers", "NULL") + " AS complaint_rate, coalesce(s.spend, 0.0) AS spend "
    "FROM branches b LEFT JOIN s ON s.branch = b.branch_code"
)

HOUSEHOLD_SPEND_PROFILE_SQL = (
    _CUR + " SELECT kidhome, teenhome, count(*) AS customers, avg(coalesce(mnt_wines, 0)) AS avg_wines, "
    "avg(coalesce(mnt_meat, 0)) AS avg_meat, avg(coalesce(mnt_gold, 0)) AS avg_gold, "
    "avg(" + _SPEND + ") AS avg_total FROM cur GROUP BY 1, 2"
)

SPEND_CHANGE_BETWEEN_VERSIONS_SQL = (
    "WITH d AS (SELECT DISTINCT ON (customer_id, updated_at) customer_id, updated_at, " + _SPEND + " AS spend, "
    + _q.trim("education") + " AS edu FROM profiles), "
    "l AS (SELECT customer_id, updated_at, lag(updated_at) OVER w AS prev_updated_at, "
    "spend - lag(spend) OVER w AS spend_delta, edu IS DISTINCT FROM lag(edu) OVER w AS education_changed "
    "FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)) "
    "SELECT * FROM l WHERE prev_updated_at IS NOT NULL"
)
