"""Versioned records: latest state per key and version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custalyst.operators.ranking import with_group_row_number


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str,
                   count_versions: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` must be copies, so any of them is
    the row.  This is an aggregation (``max_by`` over the row as a struct),
    so each task keeps one winner per key before the shuffle and a hot key
    costs one row per task rather than all its versions in one task.
    ``count_versions`` adds the number of distinct ``order_col`` values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*others), F.col(order_col)).alias("_row")]
    if count_versions:
        aggs.append(F.count_distinct(order_col).alias(count_versions))
    out = df.groupBy(*keys).agg(*aggs)
    cols = keys + [f"_row.{c}" for c in others]
    if count_versions:
        cols.append(count_versions)
    return out.select(*cols)


def distinct_versions(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per (key, ``order_col``); copies of a version collapse."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys + [order_col])


def link_versions(versions: DataFrame, key: str, time_col: str, carry: tuple[str, ...] = (),
                  to: str = "next") -> DataFrame:
    """Number one-row-per-version data and link each version to its ``next`` or ``prev`` one.

    Adds ``version_no`` (1 = oldest), and ``next_<c>`` or ``prev_<c>`` for
    ``time_col`` and each column in ``carry``.  Numbers come from
    ``with_group_row_number`` and the neighbour from a join whose keys
    include the version number, so a key with very many versions is never
    sorted or joined in one task.
    """
    numbered = with_group_row_number(versions, [key], [F.col(time_col).asc()], "version_no")
    step = {"next": -1, "prev": 1}[to]
    neighbours = numbered.select(F.col(key).alias("_key"), (F.col("version_no") + step).alias("_no"),
                                 *[F.col(c).alias(f"{to}_{c}") for c in (time_col, *carry)])
    same = (numbered[key] == neighbours["_key"]) & (numbered["version_no"] == neighbours["_no"])
    return numbered.join(neighbours, same, "left").drop("_key", "_no")
