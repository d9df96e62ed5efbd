"""MySQL replication jobs over captured binlog row events.

Input ``binlog_rows``: one row per captured row event (file, offset, GTID,
event time, schema, table, kind, column list, row images).  Re-read events
repeat with the same (file, offset).  Every ``*_job(spark, base_dir)``
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.geometry import geometry_struct
from tidewater.functions.globs import table_selected
from tidewater.functions.positions import binlog_position
from tidewater.operators.binlog import (
    BinlogTable, binlog_changes, change_images, change_records, column_type_rows,
    distinct_events, key_columns, resolve_table, schema_versions, typed_image)
from tidewater.operators.intervals import merge_intervals, parse_gtid_set, unite_intervals
from tidewater.operators.merge import latest_per_key, merge_changes
from tidewater.operators.schema import common_types
from tidewater.session import scratch_path
from tidewater.sinks.tables import VersionedTable, join_path
from tidewater.sources.tables import read_table

CUSTOMERS = ("shop", "customers")

#: Expected-result SQL (DuckDB) for the distinct event positions.
BINLOG_POSITIONS_SQL = """
SELECT DISTINCT log_file, log_pos,
       (CAST(string_split(log_file, '.')[-1] AS BIGINT) << 32) | log_pos AS position
FROM binlog_rows
"""

#: Expected-result SQL (DuckDB) for the shop event rows kept by the table globs.
SHOP_TABLES_BY_GLOB_SQL = """
SELECT log_file, log_pos, schema, "table", kind
FROM binlog_rows
WHERE schema = 'shop'
  AND (regexp_full_match("table", 'cust.*') OR regexp_full_match("table", 'ord.rs')
       OR regexp_full_match("table", 'audit_[^x].*'))
  AND NOT regexp_full_match("table", '.*_log')
"""

#: Expected-result SQL (DuckDB) for the destination type of each binlog column.
BINLOG_COLUMN_TYPES_SQL = """
WITH cols AS (
  SELECT DISTINCT schema, "table", c.name AS column_name, c.type AS type,
         c.precision AS p, c.scale AS s
  FROM binlog_rows, UNNEST(columns) AS u(c))
SELECT schema, "table", column_name, type,
  CASE
    WHEN type IN ('TINY','SHORT','INT24','LONG','LONGLONG','YEAR') THEN 'bigint'
    WHEN type IN ('FLOAT','DOUBLE') THEN 'double'
    WHEN type IN ('DECIMAL','NEWDECIMAL') THEN
      CASE WHEN p IS NULL THEN 'decimal(36,2)'
           ELSE 'decimal(' || p || ',' || coalesce(s, 0) || ')' END
    WHEN type IN ('DATETIME','DATETIME2','TIMESTAMP','TIMESTAMP2') THEN 'timestamp'
    WHEN type = 'DATE' THEN 'date'
    WHEN type IN ('TINY_BLOB','MEDIUM_BLOB','LONG_BLOB','BLOB') THEN 'binary'
    WHEN type = 'BIT' THEN 'boolean'
    ELSE 'string' END AS spark_type
FROM cols
"""


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_events(read_table(spark, base_dir, "binlog_rows"))


def binlog_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One change record per row image of every distinct event."""
    ch = binlog_changes(_events(spark, base_dir))
    return ch.select("log_file", "log_pos", "ord", "schema", "table", "kind",
                     "values", "_lsn", "event_ts", "_deleted_ts")


def binlog_column_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination type of every (table, column, binlog type) seen."""
    return column_type_rows(read_table(spark, base_dir, "binlog_rows")) \
        .select("schema", "table", "column_name", "type", "spark_type")


def binlog_lsn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct (file, offset) with its packed sortable position."""
    ev = read_table(spark, base_dir, "binlog_rows").select("log_file", "log_pos").distinct()
    return ev.withColumn("position", binlog_position("log_file", "log_pos"))


def binlog_scan(events: DataFrame, schema: str, tables: list[str],
                start: int, end: int) -> DataFrame:
    """Distinct events of the chosen tables with start < position <= end."""
    sel = events.where((F.col("schema") == schema) & F.col("table").isin(*tables)
                       & (F.col("_lsn") > F.lit(start)) & (F.col("_lsn") <= F.lit(end)))
    return sel.select("log_file", "log_pos", F.col("_lsn").alias("position"), "gtid",
                      "table", "kind", F.size("rows").alias("n_rows"))


def binlog_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """shop.customers and shop.orders events after the 100th event of the
    log up to the position fixed at the start of the run."""
    ev = _events(spark, base_dir)
    first100 = ev.select("_lsn").orderBy("_lsn").limit(100)
    start = first100.agg(F.max("_lsn"), F.count(F.lit(1))).first()
    end = ev.agg(F.max("_lsn")).first()[0]
    if end is None:
        return binlog_scan(ev, "shop", ["customers", "orders"], 0, -1)
    begin = start[0] if start[1] >= 100 else end
    return binlog_scan(ev, "shop", ["customers", "orders"], begin, end)


def gtid_parts(gtid):
    return (F.lower(F.substring_index(gtid, ":", 1)).alias("uuid"),
            F.substring_index(gtid, ":", -1).cast("long").alias("txn"))


#: The columns of a saved set of transactions.
NO_TRANSACTIONS = "server_uuid string, first_no long, last_no long"


def events_after_gtid_set(events: DataFrame, executed: DataFrame) -> DataFrame:
    """Events whose GTID no row of ``executed`` covers, a saved set of transactions."""
    runs = executed.select(F.lower("server_uuid").alias("run_uuid"), "first_no", "last_no")
    covered = (F.col("uuid") == F.col("run_uuid")) & F.col("txn").between(F.col("first_no"), F.col("last_no"))
    return events.select("*", *gtid_parts(F.col("gtid"))).join(runs, covered, "left_anti")


def extended_gtid_set(events: DataFrame, saved: DataFrame) -> DataFrame:
    """The saved transactions and those of ``events``, one row per unbroken run.

    ``saved`` and the result have server_uuid, first_no and last_no; ``added``
    counts the numbers of a run that the saved set lacks."""
    old = unite_intervals(saved.select(
        F.lower("server_uuid").alias("uuid"), F.col("first_no").alias("lo"),
        F.col("last_no").alias("hi")), "uuid").withColumn("known", F.expr("hi - lo + 1"))
    read = merge_intervals(events.select(*gtid_parts(F.col("gtid"))), "uuid", "txn")
    both = unite_intervals(old.unionByName(read.withColumn("known", F.lit(0).cast("long"))),
                           "uuid", ("known",))
    return both.select(F.col("uuid").alias("server_uuid"), F.col("lo").alias("first_no"),
                       F.col("hi").alias("last_no"), F.expr("hi - lo + 1 - known").alias("added"))


def save_gtid_set(spark: SparkSession, events: DataFrame, path: str, first: str = "") -> DataFrame:
    """Extend the set stored at ``path`` by ``events`` and return it as stored.

    Call it after the data of the events is written.  ``first`` is the set, as
    text, that the very first run starts from."""
    table = VersionedTable(spark, path)
    saved = table.read()
    if saved is None:
        saved = spark.createDataFrame(parse_gtid_set(first),
                                      NO_TRANSACTIONS)
    return table.read(table.commit(extended_gtid_set(events, saved)))


def gtid_resume_set_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The executed set after a run that follows the server's transactions 1-1000."""
    return save_gtid_set(spark, read_table(spark, base_dir, "binlog_rows"),
                         scratch_path(spark, "gtid-set"), "b7e3c9a0-4f21-4d8e-9c55-1a2f6e8d3b70:1-1000")


def scan_new_transactions(spark: SparkSession, events: DataFrame, root: str, first: str = "") -> DataFrame:
    """The events of transactions that no earlier run has read, as written below ``root``.

    The set of executed transactions is extended by them once they are written.  ``first`` is
    the set, as text, that the very first run starts from."""
    found, executed = (VersionedTable(spark, join_path(root, name)) for name in ("events", "executed"))
    saved = executed.read()
    if saved is None:  # as large as the text that was given
        saved = F.broadcast(spark.createDataFrame(parse_gtid_set(first), NO_TRANSACTIONS))
    # A run that broke off before it saved the set left events that this one writes over.
    new = found.read(found.commit(events_after_gtid_set(events, saved), after=executed.current_version() or 0))
    save_gtid_set(spark, new, executed.path, first)
    return new


def binlog_scan_gtid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events not covered by the server's transactions 1-1000."""
    ev = _events(spark, base_dir).select("log_file", "log_pos", "gtid", "schema", "table")
    first = ev.agg(F.min_by("gtid", F.struct(binlog_position("log_file", "log_pos")))).first()[0]
    new = scan_new_transactions(spark, ev, scratch_path(spark, "gtid-scan"), f"{first.split(':')[0]}:1-1000" if first else "")
    return new.select(*ev.columns)


def binlog_schema_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-set versions of every binlog table and the positions they span."""
    return schema_versions(_events(spark, base_dir))


def customers_table(events: DataFrame) -> BinlogTable:
    return resolve_table(events, *CUSTOMERS)


def table_events(spark: SparkSession, base_dir: str, schema: str, table: str) -> DataFrame:
    """Distinct events of one table.  Copies of an event share its table, so
    the table filter runs first and reaches the Parquet scan."""
    raw = read_table(spark, base_dir, "binlog_rows")
    return distinct_events(raw.where((F.col("schema") == schema) & (F.col("table") == table)))


def _replica_of_all(events: DataFrame, table: BinlogTable) -> DataFrame:
    """The replica that ``events`` make of an empty table.

    The merge runs on the untyped text images with only the key typed, so
    the conversions (the geometry one runs in Python) touch one winning row
    per key rather than every change.
    """
    imgs = change_images(binlog_changes(events), table)
    keys = list(table.keys)
    raw = imgs.select(*key_columns(table), "__img", "_op", "_lsn",
                      F.col("ord").alias("_ord"))
    cols = keys + ["__img", "_lsn"]
    won = merge_changes(raw.select(*cols).limit(0), raw, keys, cols)
    values = [t for t, c in zip(typed_image(table, "__img"), table.columns)
              if c.name not in keys]
    return won.select(*keys, *values, "_lsn").select(*table.names, "_lsn")


def _keep_customers(spark: SparkSession, binlog: DataFrame, root: str, history: bool) -> DataFrame:
    of_table = binlog.where((F.col("schema") == CUSTOMERS[0]) & (F.col("table") == CUSTOMERS[1]))

    def build(held: DataFrame | None, applied: int | None) -> DataFrame:
        events = distinct_events(of_table)
        if applied is not None:
            events = events.where(F.col("_lsn") > F.lit(applied))
        table = customers_table(events)
        if held is None and not history:
            return _replica_of_all(events, table)
        recs = change_records(binlog_changes(events), table)
        if history:
            return recs.select(*table.names, "_op", "_lsn", "_ord", "_deleted_ts")
        held, recs = common_types(held, recs)
        names = [*held.columns[:-1], *(c for c in table.names if c not in held.columns), "_lsn"]
        missing = lambda df, other: df.withColumns({
            c: F.lit(None).cast(other.schema[c].dataType) for c in names if c not in df.columns})
        return merge_changes(missing(held, recs), missing(recs, held), list(table.keys), names)

    end = of_table.agg(F.max(binlog_position("log_file", "log_pos"))).first()[0]
    kept = VersionedTable(spark, join_path(root, "rows")).keep(end, build, append=history)
    save_gtid_set(spark, binlog, join_path(root, "executed"))
    return kept


def keep_replica(spark: SparkSession, binlog: DataFrame, root: str) -> DataFrame:
    """Bring the replica of shop.customers below ``root`` up to the end of the binlog.

    It is saved with the position of its last event (file number and offset in one), and
    the executed transactions beside it.  A later run applies only newer events."""
    return _keep_customers(spark, binlog, root, history=False)


def keep_history(spark: SparkSession, binlog: DataFrame, root: str) -> DataFrame:
    """As :func:`keep_replica`, for a history to which each change is appended as its own row."""
    return _keep_customers(spark, binlog, root, history=True)


def mysql_change_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every captured change to shop.customers as its own typed row."""
    return keep_history(spark, read_table(spark, base_dir, "binlog_rows"), scratch_path(spark, "mysql-history"))


def mysql_replica_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replica of shop.customers built from the binlog into an empty target."""
    return keep_replica(spark, read_table(spark, base_dir, "binlog_rows"), scratch_path(spark, "mysql-replica"))


def mysql_typed_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row images of shop.customers events converted by binlog column type."""
    ev = table_events(spark, base_dir, *CUSTOMERS)
    table = customers_table(ev)
    ch = binlog_changes(ev)
    return ch.select("log_file", "log_pos", "ord", *typed_image(table, "values")).select(
        "log_file", "log_pos", "ord", "id", "balance", "created_at", "updated_at",
        "birth_date", "is_active", "avatar", "prefs")


def geometry_to_geojson_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """GeoJSON of every distinct location value in shop.customers images."""
    ev = table_events(spark, base_dir, *CUSTOMERS)
    rows = ev.select(F.explode("rows").alias("r"))
    vals = rows.select(F.col("r.before")["location"].alias("v")) \
        .unionByName(rows.select(F.col("r.after")["location"].alias("v"))) \
        .where(F.col("v").isNotNull()).distinct()
    g = vals.select(F.col("v").alias("location_hex"), geometry_struct(F.col("v")).alias("g"))
    return g.select("location_hex", F.col("g.srid").alias("srid"),
                    F.col("g.geojson").alias("geojson"))


def filter_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows of schema shop whose table passes the include and exclude
    globs (repeats kept)."""
    raw = read_table(spark, base_dir, "binlog_rows")
    keep = table_selected(F.col("table"), ["cust*", "ord?rs", "audit_[!x]*"], ["*_log"])
    return raw.where((F.col("schema") == "shop") & keep) \
        .select("log_file", "log_pos", "schema", "table", "kind")


def latest_per_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest change per id of each keyed table, ties broken by row order."""
    ch = binlog_changes(_events(spark, base_dir))
    keyed = ch.where((F.col("schema") == "shop")
                     & F.col("table").isin("customers", "orders", "audit_log"))
    keyed = keyed.select("schema", "table", F.col("values")["id"].alias("id"),
                         "kind", "_lsn", "ord").where(F.col("id").isNotNull())
    return latest_per_key(keyed, ["schema", "table", "id"], [F.col("_lsn"), F.col("ord")])
