"""Upserting a table and its child tables into versioned destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.schema import common_types
from tidewater.sinks.tables import VersionedTable, folder_names, join_path


def upsert_frames(stored: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is not incoming, plus every incoming row.

    ``incoming`` must already hold one row per key.  New columns widen the
    table; rows without them read NULL.  A column whose stored and incoming
    types have no common wider type becomes text in both.
    """
    if not keys:
        raise ValueError("a table without a primary key cannot be upserted")
    if stored is None:
        return incoming
    stored, incoming = common_types(stored, incoming)
    kept = stored.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


def upsert_with_children(spark: SparkSession, path: str, table: DataFrame,
                         children: dict[str, DataFrame], key: str) -> int:
    """Upsert ``table`` on ``key`` and replace the children of every
    upserted parent, also in child tables that this run has no rows for.  Returns the
    number of incoming keys."""
    main = VersionedTable(spark, join_path(path, "table"))
    main.update(lambda old: upsert_frames(old, table, [key]))
    parents = table.select(F.col(key).alias("parent_id")).distinct()
    for name in sorted({*children, *folder_names(spark, path)} - {"table"}):
        child = VersionedTable(spark, join_path(path, name))

        def replace(old, rows=children.get(name)):
            if old is None:
                return rows
            if rows is None:
                return old.join(parents, "parent_id", "left_anti")
            old, rows = common_types(old, rows)
            kept = old.join(parents, "parent_id", "left_anti")
            return kept.unionByName(rows, allowMissingColumns=True)

        if name in children or child.current_version():
            child.update(replace)
    return table.select(key).distinct().count()


def replace_table(spark: SparkSession, path: str, table: DataFrame) -> int:
    """Replace a destination with this run's rows (a new committed version)."""
    VersionedTable(spark, join_path(path, "table")).commit(table)
    return VersionedTable(spark, join_path(path, "table")).read().count()
