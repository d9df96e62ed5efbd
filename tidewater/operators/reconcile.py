"""Finding the rows in which two copies of a table differ, without joining all of them.

Keys are dealt to buckets, and each side is reduced to a checksum for each.  Only the rows
of buckets whose checksums differ are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.schema import common_types

#: Buckets of keys.  One difference costs the join of one in so many rows.
BUCKETS = 4096


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(buckets)).cast("int")


def _checksums(df: DataFrame, keys: list[str], columns: list[str], buckets: int, side: str) -> DataFrame:
    # A hash passes over nulls, so which columns are null counts separately.
    row = F.xxhash64(*keys, *columns, F.array(*[F.col(c).isNull() for c in [*keys, *columns]]))
    return df.groupBy(_bucket(keys, buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.sum(row.cast("decimal(38,0)")).alias(f"{side}_sum"),
        F.bit_xor(row).alias(f"{side}_xor"))


def compare_buckets(source: DataFrame, replica: DataFrame, keys: list[str], columns: list[str],
                    buckets: int = BUCKETS) -> DataFrame:
    """The rows and checksums of both sides in each bucket, and whether they are the ``same``."""
    both = _checksums(source, keys, columns, buckets, "source").join(
        _checksums(replica, keys, columns, buckets, "replica"), "bucket", "full_outer")
    same = F.lit(True)
    for what in ("rows", "sum", "xor"):
        same = same & F.col(f"source_{what}").eqNullSafe(F.col(f"replica_{what}"))
    return both.withColumn("same", same)


def differing_rows(source: DataFrame, replica: DataFrame, keys: list[str],
                   buckets: int = BUCKETS) -> tuple[DataFrame, tuple[int, int]]:
    """Every key in which the two sides differ, and the number of rows of each side.

    Returns row_key (text; the parts of a longer key joined by commas), status (missing: only
    in the source, extra: only in the replica, or stale) and diff_columns, the columns that
    differ in a stale row, in the order of ``source``.  Only columns of both sides are compared,
    and none that begins with an underscore.  NULL equals NULL.
    """
    columns = [c for c in source.columns if c in replica.columns and c not in keys and not c.startswith("_")]
    source, replica = common_types(source.select(*keys, *columns), replica.select(*keys, *columns))
    found = compare_buckets(source, replica, keys, columns, buckets).collect()
    rows = tuple(sum(r[f"{side}_rows"] or 0 for r in found) for side in ("source", "replica"))
    changed = [r["bucket"] for r in found if not r["same"]]
    left, right = (df.where(_bucket(keys, buckets).isin(changed)).select(
        *keys, F.struct(*columns, F.lit(True).alias("_")).alias(name)) for df, name in ((source, "__s"), (replica, "__r")))
    differs = F.array_compact(F.array(*[
        F.when(~F.col("__s")[c].eqNullSafe(F.col("__r")[c]), F.lit(c)) for c in columns]).cast("array<string>"))
    status = F.when(F.col("__r").isNull(), "missing").when(F.col("__s").isNull(), "extra").otherwise("stale")
    joined = left.join(right, keys, "full_outer").select(
        F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("row_key"), status.alias("status"), F.when(
            status == "stale", differs).otherwise(F.array().cast("array<string>")).alias("diff_columns"))
    return joined.where((F.col("status") != "stale") | (F.size("diff_columns") > 0)), rows
