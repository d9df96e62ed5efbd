"""Running totals along an ordered column, without a window over a whole key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, name: str, width: int = 1 << 20) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys (never null) up to
    this one, by the number ``order``, whose values are distinct within a key.

    The order is cut into ranges of ``width``.  Only the ranges' sums are added up in order,
    so a key with most of the rows is spread over many tasks.
    """
    stretch, before = "__stretch", "__before"
    df = df.withColumn(stretch, F.floor(F.col(order) / width))
    earlier = Window.partitionBy(*keys).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, stretch).agg(F.sum(value).alias(before)).withColumn(
        before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = Window.partitionBy(*keys, stretch).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(within)).join(sums, [*keys, stretch]).withColumn(
        name, F.col(name) + F.col(before)).drop(stretch, before)
