"""Skew-safe as-of lookups along an ordered log.

Several jobs need "the last value seen before this row" (or "the first value
seen after it") in log order: the Begin before a change, the Commit after it,
the previous value of an unchanged cell.  A plain window over the whole log,
or over one hot key, puts everything in one task.  ``carry_forward`` instead
splits the order column into fixed-width ranges:

1. inside each (key, range) a window finds the nearest value in the range;
2. a group-by reduces every (key, range) to its last (or first) value -- a
   partial aggregation, so a hot key is combined map-side;
3. a window over that small summary carries values across ranges;
4. the summary is joined back on (key, range) and fills rows whose own
   range had no value.

The summary has one row per (key, range) present in the data, so its size is
bounded by the data's span divided by the range width, not by row counts.
Several values can be carried in the same pass; they share one window, one
aggregation and one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__carry_bucket"


def carry_forward(df: DataFrame, order_col: str, value: Column | dict[str, Column],
                  out_col: str | None = None, keys: list[str] | None = None,
                  width: int = 1 << 20, include_current: bool = True,
                  backward: bool = False,
                  directions: dict[str, bool] | None = None) -> DataFrame:
    """Add, for each value, the nearest non-NULL value in ``order_col`` order.

    ``value`` is one Column (written to ``out_col``) or a dict mapping output
    names to Columns.  ``backward=False`` looks at earlier rows (the last
    value at or before the row); ``backward=True`` looks at later rows (the
    first value at or after it).  ``include_current`` decides whether the
    row's own value counts.  ``keys`` restricts the search to rows with the
    same key values; NULL keys form their own group.  ``width`` is the range
    width in units of ``order_col``.  ``directions`` overrides ``backward``
    per output name, so lookups in both directions share one pass.
    """
    values = value if isinstance(value, dict) else {out_col: value}
    back = {out: (directions or {}).get(out, backward) for out in values}
    keys = list(keys or [])
    order = F.col(order_col)
    tmp = {out: f"__carry_val_{i}" for i, out in enumerate(values)}
    data = df
    for out, v in values.items():
        data = data.withColumn(tmp[out], v)
    data = data.withColumn(_BUCKET, F.floor(order / F.lit(width)).cast("long"))

    # Both directions use a growing frame from the start of the partition,
    # which Spark evaluates incrementally; looking forward is looking back
    # along the reversed order.
    part = [F.col(k) for k in keys] + [F.col(_BUCKET)]
    frames = {}
    for is_back in set(back.values()):
        direction = order.desc() if is_back else order.asc()
        frames[is_back] = (Window.partitionBy(*part).orderBy(direction)
                           .rowsBetween(Window.unboundedPreceding,
                                        Window.currentRow if include_current else -1))
    for out in values:
        t = tmp[out]
        data = data.withColumn(f"{t}_local",
                               F.last(t, ignorenulls=True).over(frames[back[out]]))

    picks = []
    for out in values:
        t = tmp[out]
        when_present = F.when(F.col(t).isNotNull(), order)
        pick = F.min_by(t, when_present) if back[out] else F.max_by(t, when_present)
        picks.append(pick.alias(f"{t}_edge"))
    summary = data.groupBy(*keys, _BUCKET).agg(*picks)

    key_part = [F.col(k) for k in keys]
    carried = []
    for out in values:
        bucket_order = F.col(_BUCKET).desc() if back[out] else F.col(_BUCKET).asc()
        across = (Window.partitionBy(*key_part).orderBy(bucket_order)
                  .rowsBetween(Window.unboundedPreceding, -1))
        carried.append(F.last(f"{tmp[out]}_edge", ignorenulls=True).over(across)
                       .alias(f"{tmp[out]}_in"))
    summary = summary.select(*[F.col(k).alias(f"__ck_{i}") for i, k in enumerate(keys)],
                             F.col(_BUCKET).alias("__cb"), *carried)
    cond = [data[k].eqNullSafe(summary[f"__ck_{i}"]) for i, k in enumerate(keys)] \
        + [data[_BUCKET] == summary["__cb"]]
    joined = data.join(summary, cond, "left") \
        .drop(*[f"__ck_{i}" for i in range(len(keys))], "__cb")
    for out in values:
        t = tmp[out]
        joined = joined.withColumn(out, F.coalesce(f"{t}_local", f"{t}_in")) \
            .drop(t, f"{t}_local", f"{t}_in")
    return joined.drop(_BUCKET)
