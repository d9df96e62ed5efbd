"""Captured MySQL binlog row events as change records.

An event holds up to many row images of one table at one position.  Events
re-read after a reconnect appear twice with the same (file, offset); they are
dropped by a hash de-duplication on that pair.  Row images are expanded with
``posexplode`` so that every row keeps its order within the event, which
breaks ties between changes that share a position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geometry import geometry_to_geojson
from tidewater.functions.mysqltypes import (
    DEFAULT_SERVER_OFFSET, spark_type_expr, spark_type_of, text_to_value)
from tidewater.functions.positions import binlog_position
from tidewater.operators.carry import carry_forward

#: Range width, in packed positions, used to split a table's event history:
#: one binlog file per range.
FILE_RANGE = 1 << 32


def distinct_events(binlog: DataFrame) -> DataFrame:
    """One copy of each event, with its packed position ``_lsn``."""
    return (binlog.dropDuplicates(["log_file", "log_pos"])
            .withColumn("_lsn", binlog_position("log_file", "log_pos")))


def op_of(kind: Column) -> Column:
    return (F.when(kind == "write", "I").when(kind == "update", "U")
            .when(kind == "delete", "D"))


def binlog_changes(events: DataFrame) -> DataFrame:
    """One row per row image: the after map for writes and updates, the
    before map for deletes, with ``ord`` its index in the event."""
    ex = events.select("log_file", "log_pos", "gtid", "schema", "table", "kind",
                       "columns", "_lsn", "event_ts",
                       F.posexplode("rows").alias("ord", "row"))
    is_delete = F.col("kind") == "delete"
    ts = F.timestamp_seconds("event_ts")
    return ex.select(
        "log_file", "log_pos", "gtid", F.col("ord").cast("int").alias("ord"),
        "schema", "table", "kind", "columns",
        F.when(is_delete, F.col("row.before")).otherwise(F.col("row.after")).alias("values"),
        F.col("row.before").alias("before"),
        "_lsn", ts.alias("event_ts"),
        F.when(is_delete, ts).alias("_deleted_ts"))


@dataclass(frozen=True)
class BinlogColumn:
    name: str
    type_name: str
    spark_type: str


@dataclass(frozen=True)
class BinlogTable:
    """Destination schema of one binlog table: the union of column names in
    order of first appearance, each typed by its latest event."""
    schema: str
    table: str
    columns: tuple[BinlogColumn, ...]
    keys: tuple[str, ...] = ("id",)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def resolve_table(events: DataFrame, schema: str, table: str,
                  keys: tuple[str, ...] = ("id",)) -> BinlogTable:
    """Collect one row per column name (a table's width) to the driver."""
    cols = (events.where((F.col("schema") == schema) & (F.col("table") == table))
            .select("_lsn", F.posexplode("columns").alias("pos", "c"))
            .groupBy(F.col("c.name").alias("name"))
            .agg(F.min(F.struct("_lsn", "pos")).alias("first"),
                 F.max_by(F.struct(F.col("c.type").alias("t"), F.col("c.precision").alias("p"),
                                   F.col("c.scale").alias("s")), "_lsn").alias("last"))
            .collect())
    if not cols:
        raise ValueError(f"no events for {schema}.{table}")
    cols.sort(key=lambda r: (r.first[0], r.first[1]))
    return BinlogTable(schema, table, tuple(
        BinlogColumn(r.name, r.last.t, spark_type_of(r.last.t, r.last.p, r.last.s))
        for r in cols), keys)


def typed_image(table: BinlogTable, image: str = "values",
                server_offset: str = DEFAULT_SERVER_OFFSET) -> list[Column]:
    """Typed columns of a row image map; missing keys are NULL."""
    out = []
    for c in table.columns:
        text = F.col(image)[c.name]
        if c.type_name.upper() == "GEOMETRY":
            v = geometry_to_geojson(text)
        else:
            v = text_to_value(text, c.type_name, c.spark_type, server_offset)
        out.append(v.cast(c.spark_type).alias(c.name))
    return out


def change_images(changes: DataFrame, table: BinlogTable) -> DataFrame:
    """Untyped change images of one table: the text map ``__img`` with
    ``_op``, ``_lsn``, ``ord`` and the delete time in ``__del``.  An update
    whose key changed adds a delete of the before key at the same position
    and order."""
    rows = changes.where((F.col("schema") == table.schema) & (F.col("table") == table.table))
    changed = F.lit(False)
    for k in table.keys:
        changed = changed | ~F.col("before")[k].eqNullSafe(F.col("values")[k])
    key_change = (F.col("kind") == "update") & F.col("before").isNotNull() & changed
    main = F.struct(op_of(F.col("kind")).alias("op"), F.col("values").alias("img"),
                    F.col("_deleted_ts").alias("del"))
    old = F.struct(F.lit("D").alias("op"), F.col("before").alias("img"),
                   F.col("event_ts").alias("del"))
    imgs = rows.withColumn("__i", F.explode(
        F.when(key_change, F.array(main, old)).otherwise(F.array(main))))
    return imgs.select(F.col("__i.img").alias("__img"), F.col("__i.op").alias("_op"),
                       "_lsn", "ord", F.col("__i.del").alias("__del"),
                       "log_file", "log_pos", "event_ts")


def key_columns(table: BinlogTable, image: str = "__img",
                server_offset: str = DEFAULT_SERVER_OFFSET) -> list[Column]:
    """The typed key columns of an image (cheap casts, no Python)."""
    types = {c.name: c for c in table.columns}
    return [text_to_value(F.col(image)[k], types[k].type_name, types[k].spark_type,
                          server_offset).cast(types[k].spark_type).alias(k)
            for k in table.keys]


def change_records(changes: DataFrame, table: BinlogTable,
                   server_offset: str = DEFAULT_SERVER_OFFSET) -> DataFrame:
    """Typed change records of one table with ``_op``, ``_lsn``, ``_ord`` and
    ``_deleted_ts`` (see :func:`change_images`)."""
    imgs = change_images(changes, table)
    return imgs.select(
        *typed_image(table, "__img", server_offset), "_op", "_lsn",
        F.col("ord").alias("_ord"), F.col("__del").alias("_deleted_ts"),
        "log_file", "log_pos", "event_ts")


def column_type_rows(events: DataFrame) -> DataFrame:
    """Distinct (schema, table, column, type, precision, scale) with the
    destination Spark type."""
    cols = events.select("schema", "table", F.explode("columns").alias("c")) \
        .select("schema", "table", F.col("c.name").alias("column_name"),
                F.col("c.type").alias("type"), F.col("c.precision").alias("precision"),
                F.col("c.scale").alias("scale")).distinct()
    return cols.withColumn("spark_type",
                           spark_type_expr(F.col("type"), F.col("precision"), F.col("scale")))


def schema_versions(events: DataFrame, width: int = FILE_RANGE) -> DataFrame:
    """Points where a table's list of (name, type) pairs changes.

    The previous event's list comes from a range-split as-of lookup, so a
    busy table is spread over many tasks; only the few version starts are
    windowed per table.
    """
    sig = F.transform("columns", lambda c: F.struct(c["name"].alias("n"), c["type"].alias("t")))
    ev = events.select("schema", "table", "_lsn", sig.alias("sig"))
    prev = carry_forward(ev, "_lsn", F.struct(F.col("sig").alias("s")), "__prev",
                         keys=["schema", "table"], width=width, include_current=False)
    starts = prev.where(F.col("__prev").isNull() | (F.col("__prev.s") != F.col("sig")))
    w = Window.partitionBy("schema", "table").orderBy("_lsn")
    return starts.select(
        "schema", "table", F.row_number().over(w).alias("version"),
        F.transform("sig", lambda s: s["n"]).alias("column_names"),
        F.col("_lsn").alias("valid_from"), F.lead("_lsn").over(w).alias("valid_to"))
