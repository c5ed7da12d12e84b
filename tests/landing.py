"""Lands a table in slices ordered by arrival, so that a test can stop a stream in between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_bounds(df: DataFrame, time_col: str, slices: int) -> list[int]:
    """Approximate equal-count boundaries (microseconds) of ``time_col``, from one small job."""
    micros = F.unix_micros(F.col(time_col).cast("timestamp")).alias("_t")
    probs = [i / slices for i in range(1, slices)]
    cuts = df.select(micros).approxQuantile("_t", probs, 0.001) if probs else []
    return sorted(set(int(c) for c in cuts))


def land_slices(df: DataFrame, folder: str, time_col: str, bounds: list[int],
                first: int = 0, last: int | None = None) -> int:
    """Append slices ``first..last`` (by ``bounds``) of ``df`` to ``folder``, in time order.

    Slice ``i`` holds rows with ``bounds[i-1] <= t < bounds[i]``; rows with
    equal times always share a slice.  Returns the number of slices landed.
    """
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    edges = [None] + list(bounds) + [None]
    last = len(edges) - 2 if last is None else last
    landed = 0
    for i in range(first, last + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= F.lit(lo))
        if hi is not None:
            cond = cond & (micros < F.lit(hi))
        df.where(cond).write.mode("append").parquet(folder)
        landed += 1
    return landed
