"""Typed customer profiles: current versions and shared derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custalyst.functions import trimmed
from custalyst.operators.metrics import SPEND_COLUMNS, row_total
from custalyst.operators.versions import latest_per_key


def current_profiles(profiles: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                     version_count: str | None = None) -> DataFrame:
    """One row per customer: the version with the greatest ``updated_at``.

    ``columns`` limits the carried columns to what the caller needs, so the
    scan reads only those (plus ``customer_id`` and ``updated_at``) and the
    shuffle carries narrow rows.
    """
    if columns is not None:
        keep = ["customer_id", "updated_at"] + [c for c in columns if c not in ("customer_id", "updated_at")]
        profiles = profiles.select(*keep)
    return latest_per_key(profiles, "customer_id", "updated_at", count_versions=version_count)


def education_label(c: str = "education") -> Column:
    """Education trimmed of U+0000..U+0020; empty becomes null; case kept."""
    t = trimmed(c)
    return F.when(t != "", t)


def spend_total() -> Column:
    """Sum of the six category spends with null as 0."""
    return row_total(SPEND_COLUMNS)


def zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def zero_sum(c: str) -> Column:
    """Sum of an int measure with null as 0, as bigint."""
    return F.sum(zero(c).cast("long"))
