"""Exact medians of large columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lower_median(df: DataFrame, col: str, parts: int = 1024) -> int | None:
    """The exact lower median of a whole-number column, None if it has no value.

    The range of values is cut into ``parts``, the part that holds the median is
    found by counting, and so on within that part, so that no task sorts or holds
    the column."""
    low, high, n = df.agg(F.min(col), F.max(col), F.count(col)).first()
    rank = (n - 1) // 2
    while n and low < high:
        width = (high - low) // parts + 1
        counts = (df.where(F.col(col).between(low, high))
                  .groupBy(F.expr(f"(`{col}` - {low}L) div {width}L").alias("part")).count().orderBy("part").collect())
        for part, count in counts:
            if rank < count:
                break
            rank -= count
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low
