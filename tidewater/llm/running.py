"""Running totals within a key that one task could not hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of a key are dealt to.
PARTS = 256


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                  part: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same key before
    this one.

    The rows of a key are ordered by a hash of ``order`` and then by ``order``, or by
    ``order`` alone if ``part`` numbers stretches of that order.  Each key is split into
    ``PARTS`` by that hash, or into those stretches; the sums of the parts are carried
    over, so that no task sees all rows of a hot key.  Null keys form a
    key of their own.  Rows equal in ``order`` take any order among themselves.
    """
    number = F.pmod(F.xxhash64(*order), F.lit(PARTS)) if part is None else part
    part, before = "__part", "__before"
    dealt = df.withColumn(part, number)
    carried = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = (dealt.groupBy(*keys, part).agg(F.sum(value).alias(before))
            .withColumn(before, F.coalesce(F.sum(before).over(carried), F.lit(0))))
    sums = sums.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col(part).alias("__of"), before)
    same = F.col(part) == F.col("__of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col(before) + F.coalesce(F.sum(value).over(within), F.lit(0))
    return dealt.join(sums, same).withColumn(name, total).select(*df.columns, name)
