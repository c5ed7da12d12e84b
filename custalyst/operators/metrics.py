"""Row measures and grouped sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custalyst.functions import sum_of, zero_if_null

# Spend columns of a typed profile, in export order.
SPEND_COLUMNS = ("mnt_wines", "mnt_fruits", "mnt_meat", "mnt_fish", "mnt_sweets", "mnt_gold")
PURCHASE_COLUMNS = ("num_web_purchases", "num_catalog_purchases", "num_store_purchases")


def row_total(cols=SPEND_COLUMNS) -> Column:
    """Sum of the given measures of a row, null counting 0."""
    return sum_of([zero_if_null(c) for c in cols])


def grouped_sum(df: DataFrame, key: str | list[str], value: str, name: str = "total") -> DataFrame:
    """Sum one measure per key (partial sums before the shuffle, final after)."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def grouped_multi_sum(df: DataFrame, key: str | list[str], values: dict[str, Column]) -> DataFrame:
    """Several sums per key in one pass."""
    return df.groupBy(key).agg(*[F.sum(c).alias(n) for n, c in values.items()])
