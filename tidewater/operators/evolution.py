"""Loading ordered batches into tables whose columns change.

A batch declares its columns.  New ones are added to its table and known ones take the
wider type; a batch with a type that cannot widen is refused whole.  That makes every batch
depend on all before it, but only through the table's columns.  As types only ever widen,
the same declaration is always taken or always refused, so just the first batch with each
declaration is walked through in order.  All other batches look their fate up.

Rows are stored as text by column name, and get their types when the table is read: a
column that widens or appears costs no rewrite.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import running_sum
from tidewater.sinks.tables import join_path

_WHOLE = ("smallint", "int", "bigint")
_FLOATING = ("float", "double")
_DECIMAL = re.compile(r"decimal\((\d+), ?(\d+)\)")

_DECLARED = "array<struct<name: string, type: string>>"


def widened(a: str, b: str) -> str | None:
    """The type, as SQL text, that takes values of both types, or None if there is none."""
    if a == b:
        return a
    for family in (_WHOLE, _FLOATING):
        if a in family and b in family:
            return max(a, b, key=family.index)
    sizes = [tuple(map(int, m.groups())) for m in map(_DECIMAL.fullmatch, (a, b)) if m]
    if len(sizes) == 2:
        scale = max(s for _, s in sizes)
        digits = max(p - s for p, s in sizes) + scale
        return f"decimal({digits},{scale})" if digits <= 38 else None
    return None


def _conflicts(columns: dict[str, str], declared: list[dict]) -> list[str]:
    return [c["name"] for c in declared if c["name"] in columns and widened(columns[c["name"]], c["type"]) is None]


def walk(declarations: list[tuple[int, list[dict]]]) -> Iterator[tuple[int, list[dict], list[str], dict[str, str]]]:
    """What becomes of each declaration of a table, given with its first batch, in order.

    Yields the batch from which on it holds, the declaration, its conflicting columns and
    the table's columns after that batch.  A refused declaration comes up again when the
    table's new columns add to its conflicts.
    """
    columns: dict[str, str] = {}
    refused: list[list] = []
    for batch, declared in declarations:
        found = _conflicts(columns, declared)
        if found:
            refused.append([declared, found])
            yield batch, declared, found, columns
            continue
        before = dict(columns)
        for c in declared:
            columns[c["name"]] = widened(columns.get(c["name"], c["type"]), c["type"])
        yield batch, declared, [], dict(columns)
        if columns != before:
            for entry in refused:
                if (now := _conflicts(columns, entry[0])) != entry[1]:
                    entry[1] = now
                    yield batch, entry[0], now, dict(columns)


def schema_outcomes(batches: DataFrame) -> DataFrame:
    """table_name, columns (as declared), since (batch_id), conflicts and schema (the
    table's columns from then on): one row for each real change."""
    first = batches.groupBy("table_name", "columns").agg(F.min("batch_id").alias("first"))

    def fate(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["first", "columns"]).to_pylist(), key=lambda r: r["first"])
        found = list(walk([(r["first"], r["columns"]) for r in rows]))
        declared = table.schema.field("columns").type
        return pa.table({
            "table_name": pa.array([key[0].as_py()] * len(found), pa.string()),
            "columns": pa.array([r[1] for r in found], declared), "since": pa.array([r[0] for r in found], pa.int64()),
            "conflicts": pa.array([r[2] for r in found], pa.list_(pa.string())),
            "schema": pa.array([[{"name": n, "type": t} for n, t in r[3].items()] for r in found], declared)})

    return first.groupBy("table_name").applyInArrow(
        fate, f"table_name string, columns {_DECLARED}, since long, conflicts array<string>, schema {_DECLARED}")


def load_batches(spark: SparkSession, batches: DataFrame, root: str) -> DataFrame:
    """Load ``batches`` (batch_id, table_name, columns, records) into tables below ``root``.

    Returns one row per batch: batch_id, table_name, loaded, conflicts (the conflicting
    columns in the batch's order), error (null if loaded) and table_rows (the table's rows after the
    batch).  :func:`evolved_table` reads a table.
    """
    outcomes = join_path(root, "_schemas")
    schema_outcomes(batches).write.parquet(outcomes)
    fates = spark.read.parquet(outcomes)
    by_fate = fates.groupBy("table_name", "columns").agg(
        F.array_sort(F.collect_list(F.struct("since", "conflicts"))).alias("fates"))
    small = batches.select("batch_id", "table_name", "columns", F.size("records").cast("long").alias("n")).join(
        by_fate, ["table_name", "columns"])
    now = F.filter("fates", lambda f: f["since"] <= F.col("batch_id"))
    small = small.select("batch_id", "table_name", "n", F.element_at(now, -1)["conflicts"].alias("conflicts"))
    small = small.withColumn("loaded", F.size("conflicts") == 0).withColumn("added", F.when(F.col("loaded"), F.col("n")).otherwise(0))

    results = join_path(root, "_batches")
    error = F.when(~F.col("loaded"), F.format_string("%s: no common type for column %s", "table_name", F.array_join("conflicts", ", ")))
    running_sum(small, ["table_name"], "batch_id", "added", "table_rows").select(
        "batch_id", "table_name", "loaded", "conflicts", error.alias("error"), "table_rows").write.parquet(results)
    done = spark.read.parquet(results)
    taken = batches.join(done.where("loaded").select("batch_id"), "batch_id").select(
        "table_name", "batch_id", F.explode("records").alias("record"))
    taken.select("table_name", "batch_id", F.from_json("record", "map<string, string>").alias("cells")).write.partitionBy(
        "table_name").parquet(join_path(root, "rows"))
    return done


def _typed(text: Column, kind: str) -> Column:
    return F.unhex(text) if kind == "binary" else text.cast(kind)


def evolved_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as all loaded batches left it.  Rows read columns they came without as NULL."""
    last = spark.read.parquet(join_path(root, "_schemas")).where(
        (F.col("table_name") == name) & (F.size("conflicts") == 0)).orderBy(F.desc("since")).first()
    if last is None:
        raise ValueError(f"no batch of {name} was loaded")
    # The schema is given, as a table's name may look like a number.
    rows = spark.read.schema("table_name string, batch_id long, cells map<string, string>").parquet(join_path(root, "rows")).where(F.col("table_name") == name)
    return rows.select(*[_typed(F.col("cells")[c["name"]], c["type"]).alias(c["name"]) for c in last["schema"]])
