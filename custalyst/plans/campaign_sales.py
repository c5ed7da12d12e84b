"""Web sales credited to marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.operators.asof import with_latest_event
from custalyst.operators.versions import latest_per_key
from custalyst.operators.visits import distinct_visits, micros_between
from custalyst.sources import read_table

DAY_MICROS = 24 * 3600 * 1_000_000


def attributed_purchases(visits: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every web purchase with the customer's latest contact before it.

    Redelivered visits count once and a contact counts in its latest recorded
    state, pending or not.  A contact at the very time of the purchase
    counts; of contacts at one time the one with the greatest id does.
    Anonymous purchases and those without an earlier contact stay, with
    nulls, so the amounts add up to the shop's revenue.
    """
    purchases = distinct_visits(visits.where("purchased"), ["customer_id", "started_at", "amount"])
    states = latest_per_key(
        contacts.select("contact_id", "customer_id", "campaign", "contacted_at", "recorded_at"), "contact_id", "recorded_at")
    credited = with_latest_event(purchases, states.drop("recorded_at"), "customer_id", "started_at", "contacted_at",
                                 "contact_id", "contact")
    days = F.floor(micros_between("contact.contacted_at", "started_at") / DAY_MICROS).cast("int")
    return credited.select("visit_id", "customer_id", "amount", "contact.contact_id", "contact.campaign",
                           days.alias("days_since_contact"))


def campaign_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each web purchase to the customer's latest campaign contact before it."""
    return attributed_purchases(read_table(spark, data_dir, "site_visits"), read_table(spark, data_dir, "campaign_contacts"))


CAMPAIGN_PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT visit_id, customer_id, started_at, amount FROM site_visits WHERE purchased),
c AS (SELECT DISTINCT ON (contact_id) * FROM campaign_contacts ORDER BY contact_id, recorded_at DESC),
m AS (SELECT p.*, c.contact_id, c.campaign, c.contacted_at,
             row_number() OVER (PARTITION BY visit_id ORDER BY contacted_at DESC, contact_id DESC) AS place
      FROM p LEFT JOIN c ON p.customer_id = c.customer_id AND c.contacted_at <= p.started_at)
SELECT visit_id, customer_id, amount, contact_id, campaign,
       CAST(floor((epoch_us(started_at) - epoch_us(contacted_at)) / 86400000000) AS INTEGER) AS days_since_contact
FROM m WHERE place = 1
"""
