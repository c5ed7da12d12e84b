"""Top-k, sorts and global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custalyst.session import shared_dir


def top_k_distinct_values(df: DataFrame, key: str, value: str, k: int = 3) -> DataFrame:
    """The ``k`` largest distinct values, largest first, each with its greatest key.

    Rows sharing a value collapse into one row, labelled with the greatest
    key in code-point order.  NaN ranks above every number.  Partial
    aggregation dedups values before the shuffle and the final
    ``orderBy().limit()`` is a bounded top-k, so only ``k`` rows per task
    reach the last step.
    """
    return (df.where(F.col(value).isNotNull())
            .groupBy(value).agg(F.max(key).alias(key))
            .orderBy(F.col(value).desc())
            .limit(k)
            .select(key, value))


def sort_by_value_desc(df: DataFrame, key: str, value: str) -> DataFrame:
    """All rows by value descending, ties by key ascending."""
    return df.orderBy(F.col(value).desc(), F.col(key).asc())


def sort_by_key_asc(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(key)


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position",
                         checkpoint: bool = True) -> DataFrame:
    """Add a 1-based row number over a total order, without a single-task window.

    The rows are range-partitioned and sorted by ``order_by`` (which should
    be a total order so that recomputation is deterministic), each row gets
    its index inside its partition, and a tiny per-partition count table
    turns those into global offsets.  The sorted rows are checkpointed to
    the shared folder so that the numbering is computed once and survives
    executor loss.  The result keeps the sorted partitioning.
    """
    sorted_df = (df.orderBy(*order_by)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_row", F.monotonically_increasing_id()))
    if checkpoint:
        shared_dir(df.sparkSession)
        sorted_df = sorted_df.checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    # One row per partition: the number of partitions bounds what is copied.
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_before") + in_part + 1).alias(name)))


def _join_back(big: DataFrame, small: DataFrame, cols: list[str], extra: list[str]) -> DataFrame:
    """Join ``small`` (keyed by ``cols``, nulls matching nulls) onto ``big``, adding ``extra``.

    The small side's keys are renamed first, so a table derived from
    ``big`` itself joins without ambiguous columns.
    """
    if not cols:
        raise ValueError("a join key is required")
    renamed = small.select(*[F.col(c).alias(f"_k_{c}") for c in cols], *extra)
    cond = None
    for c in cols:
        part = big[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = part if cond is None else cond & part
    joined = big.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"_k_{c}" for c in cols])


def with_group_row_number(df: DataFrame, group_cols: list[str], order: Column | list[Column],
                          name: str = "row_no") -> DataFrame:
    """SQL ``ROW_NUMBER()`` within groups, without sorting a group in one task.

    A per-group window sorts a whole group in one task, which fails when one
    group holds a large share of the rows.  Here the rows are range
    partitioned on (group, order, row hash): a large group spreads over many
    slices, and so does a large set of rows tied on the order, because the
    row hash splits the tie.  Each (group, slice) is numbered locally and a
    small table of slice sizes gives the offset of earlier slices of the
    same group.  The sorted slices are checkpointed once so that the
    numbering is computed a single time and survives executor loss.
    """
    orders = list(order) if isinstance(order, (list, tuple)) else [order]
    spark = df.sparkSession
    keys = [F.col(g).asc_nulls_first() for g in group_cols]
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    shared_dir(spark)
    sliced = (df.withColumn("_tie", tiebreak)
              .orderBy(*keys, *orders, F.col("_tie"))
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    in_slice = Window.partitionBy(*group_cols, "_slice").orderBy(*orders, F.col("_tie"))
    local = sliced.withColumn("_local", F.row_number().over(in_slice))
    sizes = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = _join_back(local, offsets, group_cols + ["_slice"], ["_off"])
    return joined.select(*df.columns, (F.col("_off") + F.col("_local")).alias(name))


def with_group_rank(df: DataFrame, group_cols: list[str], value: str, descending: bool = False,
                    name: str = "rank", tie_count: str | None = None) -> DataFrame:
    """SQL ``RANK()`` of ``value`` within groups: 1 + rows of the group strictly before it.

    Rows are counted per distinct value, a running sum over those counts
    gives each value its rank, and the ranks are joined back; the rows
    themselves are never sorted.  ``df`` is read twice, so store it first
    when it is costly.  Nulls sort last and tie with each other.
    ``tie_count`` adds the number of rows sharing the row's value.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_ties_of_value"))
    ranks = with_group_prefix_sum(counts, group_cols, [order], "_ties_of_value", "_before")
    joined = _join_back(df, ranks, group_cols + [value], ["_before", "_ties_of_value"])
    extra = [F.col("_ties_of_value").alias(tie_count)] if tie_count else []
    return joined.select(*df.columns, (F.col("_before") + 1).cast("int").alias(name), *extra)


def top_k_per_group_with_ties(df: DataFrame, group_cols: list[str], value: str, k: int,
                              rank_name: str = "rank", id_col: str | None = None,
                              salt_buckets: int = 64) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater value) is at most ``k``.

    First each group is split into ``salt_buckets`` buckets (by a hash of
    ``id_col`` or of the whole row) and only rows ranked at most ``k`` within
    their bucket survive; a row of global rank at most ``k`` always survives
    and any survivor with an excluded better row has a survivor rank above
    ``k``, so ranking the survivors is exact.  A hot group thus never sorts
    in one task.
    """
    salt_src = F.col(id_col) if id_col else F.hash(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    bucket_rank = F.rank().over(Window.partitionBy(*group_cols, "_salt").orderBy(F.col(value).desc()))
    survivors = salted.withColumn("_brank", bucket_rank).where(F.col("_brank") <= k).drop("_brank", "_salt")
    group_rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.col(value).desc()))
    return survivors.withColumn(rank_name, group_rank.cast("int")).where(F.col(rank_name) <= k)


def with_group_prefix_sum(df: DataFrame, group_cols: list[str], order: list[Column], value: str,
                          name: str = "prefix") -> DataFrame:
    """Exclusive running sum of ``value`` within groups over a sort order.

    Computed slice by slice like ``with_group_rank``: the rows are range
    partitioned on (group, order), each slice sums locally and a small table
    of slice totals gives each slice the sum of the earlier slices of its
    group.  Rows tied on the whole order may be summed in either order.
    """
    spark = df.sparkSession
    keys = [F.col(g).asc_nulls_first() for g in group_cols]
    shared_dir(spark)
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    sliced = (df.withColumn("_tie", tiebreak).orderBy(*keys, *order, F.col("_tie"))
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    before = (Window.partitionBy(*group_cols, "_slice").orderBy(*order, F.col("_tie"))
              .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = sliced.groupBy(*group_cols, "_slice").agg(F.sum(value).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = _join_back(local, offsets, group_cols + ["_slice"], ["_off"])
    return joined.select(*df.columns, (F.col("_off") + F.col("_local")).alias(name))
