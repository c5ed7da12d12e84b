"""Marketing contact records: latest states and contact counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custalyst.operators.ranking import with_group_prefix_sum
from custalyst.operators.versions import latest_per_key

CONTACT_COLUMNS = ("contact_id", "customer_id", "campaign", "channel", "contacted_at", "accepted",
                   "cost", "revenue", "recorded_at")


def latest_contact_states(contacts: DataFrame, states: str | None = None) -> DataFrame:
    """One row per contact: its most recently recorded state (pending or decided)."""
    return latest_per_key(contacts, "contact_id", "recorded_at", count_versions=states)


def contacts_in_window(contacts: DataFrame, window_micros: int) -> DataFrame:
    """For each contact at time t, the customer's contacts with time in [t, t + window).

    ``contacts`` has one row per contact (``customer_id, contact_id, _t`` with
    ``_t`` in microseconds).  The count is C(t + window) - C(t), where C(x)
    is the number of the customer's contacts before x.  Both are read off
    one running count over the contacts merged with two probe rows per
    contact (probes sort before contacts at equal times), so no pairs of
    contacts are ever formed and a busy customer is spread over many tasks.
    """
    real = contacts.select("customer_id", "contact_id", "_t", F.lit(1).alias("_kind"), F.lit(1).alias("_one"),
                           F.lit(None).cast("string").alias("_probe"))
    starts = contacts.select("customer_id", "contact_id", "_t", F.lit(0).alias("_kind"), F.lit(0).alias("_one"),
                             F.lit("start").alias("_probe"))
    ends = contacts.select("customer_id", "contact_id", (F.col("_t") + F.lit(window_micros)).alias("_t"),
                           F.lit(0).alias("_kind"), F.lit(0).alias("_one"), F.lit("end").alias("_probe"))
    merged = real.unionByName(starts).unionByName(ends)
    counted = with_group_prefix_sum(merged, ["customer_id"], [F.col("_t"), F.col("_kind")], "_one", "_before")
    probes = counted.where(F.col("_kind") == 0).groupBy("customer_id", "contact_id").agg(
        F.max(F.when(F.col("_probe") == "start", F.col("_t"))).alias("_t"),
        F.max(F.when(F.col("_probe") == "start", F.col("_before"))).alias("_c_start"),
        F.max(F.when(F.col("_probe") == "end", F.col("_before"))).alias("_c_end"))
    return probes.select("customer_id", "contact_id", "_t",
                         (F.col("_c_end") - F.col("_c_start")).alias("in_window"))
