"""Loading jobs: write modes, lineage, evolution, reconciliation, snapshots.

Inputs: ``src_customers`` / ``src_orders`` (landed source snapshots),
``catalog_columns`` (the sources' catalogs), ``replica_customers`` (a merged
destination) and ``customer_history`` (an append-only destination).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, _parse_datatype_string

from tidewater.operators import evolution
from tidewater.operators.median import lower_median
from tidewater.operators.merge import (
    history_as_of, history_compacted, history_current, history_differences, history_versions, upsert)
from tidewater.operators.schema import evolve
from tidewater.session import scratch_path
from tidewater.sinks.tables import VersionedTable, join_path, write_append
from tidewater.sources.snapshot import ordered_snapshot, text_fallback
from tidewater.sources.tables import read_table

CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "email", "balance", "created_at",
                    "is_active", "notes", "avatar", "prefs"]
#: Expected-result SQL (DuckDB) for an append: stored rows then incoming rows.
APPENDED_ROWS_SQL = """
SELECT id, email, _load_id FROM replica_customers
UNION ALL
SELECT id, email, CAST(NULL AS BIGINT) FROM src_customers
"""

#: Expected-result SQL (DuckDB) for a replace: exactly the incoming rows.
REPLACED_ROWS_SQL = """
SELECT id, first_name, last_name, email, balance FROM src_customers
"""

#: Expected-result SQL (DuckDB) for an upsert on id (incoming ids are unique).
UPSERTED_ROWS_SQL = """
SELECT id, first_name, last_name, email, balance, 'incoming' AS source FROM src_customers
UNION ALL
SELECT id, first_name, last_name, email, balance, 'stored' FROM replica_customers r
WHERE NOT EXISTS (SELECT 1 FROM src_customers s WHERE s.id = r.id)
"""

#: Expected-result SQL (DuckDB) for the current state of an append-only history.
CURRENT_STATE_SQL = """
SELECT id, first_name, last_name, email, balance, notes, _lsn, _load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY _lsn DESC NULLS LAST, _load_id DESC, _row_id DESC) AS rn
  FROM customer_history)
WHERE rn = 1 AND _deleted_ts IS NULL
"""

#: Expected-result SQL (DuckDB) for a history without the states that ended before the middle
#: of its positions.
COMPACTED_HISTORY_SQL = """
WITH p AS (SELECT (min(_lsn)::HUGEINT + max(_lsn)) // 2 AS p FROM customer_history),
h AS (SELECT c.*, CASE WHEN _lsn > p THEN _lsn END AS later FROM customer_history c, p)
SELECT * EXCLUDE (later) FROM (
  SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY id, later
      ORDER BY _lsn DESC NULLS LAST, _load_id DESC, _row_id DESC) = 1)
WHERE later IS NOT NULL OR _deleted_ts IS NULL
"""

#: Expected-result SQL (DuckDB) for the rows that bring a history in line with a snapshot.
RESYNC_SQL = """
WITH old AS (
  SELECT * FROM (SELECT * FROM customer_history QUALIFY row_number() OVER (PARTITION BY id
      ORDER BY _lsn DESC NULLS LAST, _load_id DESC, _row_id DESC) = 1)
  WHERE _deleted_ts IS NULL),
lsn AS (SELECT coalesce(max(_lsn) + 1, 1) AS _lsn FROM customer_history),
changed AS (
  SELECT id, first_name, last_name, email, balance, created_at, is_active, notes, avatar, prefs FROM src_customers
  EXCEPT
  SELECT id, first_name, last_name, email, balance, created_at, is_active, notes, avatar, prefs FROM old)
SELECT changed.*, lsn._lsn, CAST(NULL AS TIMESTAMPTZ) AS _deleted_ts FROM changed, lsn
UNION ALL
SELECT id, first_name, last_name, email, balance, created_at, is_active, notes, avatar, prefs,
  lsn._lsn, TIMESTAMPTZ '2026-03-01 00:00:00+00'
FROM old, lsn WHERE id NOT IN (SELECT id FROM src_customers)
"""

#: Expected-result SQL (DuckDB) for the stable row ids of snapshot rows.
ROW_LINEAGE_SQL = """
SELECT id, CAST(1767100000 AS BIGINT) AS _load_id,
       sha256('inventory.customers|' || CAST(id AS VARCHAR) || '|') AS _row_id
FROM src_customers
"""

#: Expected-result SQL (DuckDB) for the key-by-key comparison of source and replica.
RECONCILIATION_SQL = """
WITH r AS (SELECT * FROM replica_customers WHERE _deleted_ts IS NULL),
j AS (
  SELECT coalesce(s.id, r.id) AS id, s.id IS NOT NULL AS in_s, r.id IS NOT NULL AS in_r,
    list_filter([
      CASE WHEN s.first_name IS DISTINCT FROM r.first_name THEN 'first_name' END,
      CASE WHEN s.last_name IS DISTINCT FROM r.last_name THEN 'last_name' END,
      CASE WHEN s.email IS DISTINCT FROM r.email THEN 'email' END,
      CASE WHEN s.balance IS DISTINCT FROM r.balance THEN 'balance' END,
      CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END,
      CASE WHEN s.is_active IS DISTINCT FROM r.is_active THEN 'is_active' END,
      CASE WHEN s.notes IS DISTINCT FROM r.notes THEN 'notes' END,
      CASE WHEN s.avatar IS DISTINCT FROM r.avatar THEN 'avatar' END,
      CASE WHEN s.prefs IS DISTINCT FROM r.prefs THEN 'prefs' END], lambda x: x IS NOT NULL) AS d
  FROM src_customers s FULL OUTER JOIN r ON s.id = r.id)
SELECT id,
  CASE WHEN in_s AND in_r AND len(d) = 0 THEN 'match' WHEN in_s AND in_r THEN 'stale'
       WHEN in_s THEN 'missing' ELSE 'extra' END AS status,
  CASE WHEN in_s AND in_r THEN d ELSE [] END AS diff_columns
FROM j
"""


def append_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows followed by incoming rows in the stored columns; columns
    the incoming rows lack (load columns) are NULL.  Nothing is
    de-duplicated."""
    types = {f.name: f.dataType for f in stored.schema.fields}
    inc = incoming.select(*[(F.col(c) if c in incoming.columns else F.lit(None))
                            .cast(types[c]).alias(c) for c in stored.columns])
    return stored.unionByName(inc)


def row_id(table: str, key: Column, position: Column) -> Column:
    """Stable row id: SHA-256 (lower-case hex) of ``table|key|position``,
    position empty for snapshot rows."""
    return F.sha2(F.concat(F.lit(f"{table}|"), key.cast("string"), F.lit("|"),
                           F.coalesce(position.cast("string"), F.lit(""))), 256)


def with_lineage(df: DataFrame, table: str, load_id: int, key: str = "id",
                 position: str | None = "_lsn") -> DataFrame:
    """Stamp rows with the load id and the stable row id."""
    pos = F.col(position) if position and position in df.columns else F.lit(None)
    return df.withColumn("_load_id", F.lit(load_id).cast("long")) \
        .withColumn("_row_id", row_id(table, F.col(key), pos))


def reconcile(source: DataFrame, replica: DataFrame, key: str,
              columns: list[str]) -> DataFrame:
    """Classify every key: match, stale (with differing columns), missing
    (source only) or extra (replica only).  Replica rows marked deleted count
    as absent; NULL equals NULL; text compares byte for byte."""
    if "_deleted_ts" in replica.columns:
        replica = replica.where(F.col("_deleted_ts").isNull())
    s = source.select(key, F.lit(True).alias("__in_s"),
                      *[F.col(c).alias(f"__s_{c}") for c in columns])
    r = replica.select(key, F.lit(True).alias("__in_r"),
                       *[F.col(c).alias(f"__r_{c}") for c in columns])
    j = s.join(r, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"__s_{c}").eqNullSafe(F.col(f"__r_{c}")), F.lit(c))
                               for c in columns]), lambda x: x.isNotNull())
    both = F.col("__in_s").isNotNull() & F.col("__in_r").isNotNull()
    status = (F.when(both & (F.size(diffs) == 0), "match").when(both, "stale")
              .when(F.col("__in_s").isNotNull(), "missing").otherwise("extra"))
    return j.select(key, status.alias("status"),
                    F.when(status == "stale", diffs)
                    .otherwise(F.array().cast("array<string>")).alias("diff_columns"))


def reconcile_counts(result: DataFrame) -> DataFrame:
    return result.groupBy("status").count()


def apply_column_hints(df: DataFrame, table: str, hints: dict[str, str]) -> DataFrame:
    """Override column types.  JSON text converts to nested hinted types
    (failing on malformed values); other values cast strictly, so a value
    that does not fit fails the job.  A hint for a missing column fails with
    the table and column named."""
    out = df
    for name, ddl in hints.items():
        if name not in out.columns:
            raise KeyError(f"column hint for {table}.{name}: the table has no such column")
        target = _parse_datatype_string(ddl)
        src = out.schema[name].dataType.simpleString()
        if isinstance(target, (ArrayType, StructType, MapType)) and src == "string":
            out = out.withColumn(name, F.from_json(F.col(name), target, {"mode": "FAILFAST"}))
        else:
            out = out.withColumn(name, F.col(name).cast(target))
    return out


# ------------------------------------------------------------------ jobs

def _stored(spark, base_dir):
    return read_table(spark, base_dir, "replica_customers"), \
        read_table(spark, base_dir, "src_customers")


def load_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored replica rows then the incoming snapshot rows, appended to the destination."""
    stored, incoming = _stored(spark, base_dir)
    path = scratch_path(spark, "appended")
    write_append(stored, path)
    write_append(append_rows(stored.limit(0), incoming), path)
    return spark.read.parquet(path).select("id", "email", "_load_id")


def load_replace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The destination after a replace: exactly the incoming rows."""
    stored, incoming = _stored(spark, base_dir)
    table = VersionedTable(spark, scratch_path(spark, "replaced"))
    table.commit(stored)
    return table.read(table.commit(incoming)).select("id", "first_name", "last_name", "email", "balance")


def load_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming rows replace stored rows with the same id."""
    stored, incoming = _stored(spark, base_dir)
    return upsert(stored, incoming, ["id"]).select(
        "id", "first_name", "last_name", "email", "balance", "source")


def evolve_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored replica widened to take the MySQL change history."""
    from tidewater.plans.mysql import mysql_change_history_job

    stored = read_table(spark, base_dir, "replica_customers")
    incoming = mysql_change_history_job(spark, base_dir)
    return evolve(stored, incoming, "customers").select(
        "id", "email", "balance", "_lsn", "updated_at", "loyalty_tier")


def load_lineage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows stamped with load id 1767100000 and their row ids."""
    src = read_table(spark, base_dir, "src_customers")
    return with_lineage(src, "inventory.customers", 1767100000, position=None) \
        .select("id", "_load_id", "_row_id")


def reconcile_replica_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stored, source = _stored(spark, base_dir)
    return reconcile(source, stored, "id", CUSTOMER_COLUMNS[1:])


def history_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = read_table(spark, base_dir, "customer_history")
    return history_current(hist, ["id"]).select(
        "id", "first_name", "last_name", "email", "balance", "notes", "_lsn", "_load_id")


def customer_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every customer, how long it was valid and what it changed."""
    return history_versions(read_table(spark, base_dir, "customer_history"), "id",
                            CUSTOMER_COLUMNS[1:])


def history_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table as of the median stored position."""
    hist = read_table(spark, base_dir, "customer_history")
    p = lower_median(hist, "_lsn")
    if p is None:
        return history_current(hist, ["id"]).select("id", "email", "balance", "_lsn")
    return history_as_of(hist, ["id"], p).select("id", "email", "balance", "_lsn")


def compact_history(table: VersionedTable, at_position: int | None, key: str = "id") -> DataFrame:
    """Drop the states of a stored history that ended at or before ``at_position``.

    The smaller history takes the place of the stored one once it is complete, and keeps its
    saved log position.  See :func:`history_compacted` for what stays."""
    version = table.current_version()
    compacted = history_compacted(table.read_through(version), [key], at_position)
    return table.read(table.commit(compacted, position=table.position(), whole=True))


def _stored_history(spark: SparkSession, base_dir: str) -> VersionedTable:
    table = VersionedTable(spark, scratch_path(spark, "history"))
    table.commit(read_table(spark, base_dir, "customer_history"))
    return table


def history_compact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer history without the states that ended before the middle of its positions."""
    table = _stored_history(spark, base_dir)
    low, high = table.read().agg(F.min("_lsn"), F.max("_lsn")).first()
    return compact_history(table, None if low is None else (low + high) // 2)


def resync_history(table: VersionedTable, snapshot: DataFrame, name: str, at_position: int,
                   taken: dt.datetime, columns: list[str], key: str = "id") -> DataFrame:
    """Bring a stored history in line with a snapshot, after a part of the log was lost.

    ``at_position`` is the log position that was fixed before the snapshot was ``taken``.  It is
    saved with the appended rows, and the next run reads the log from there.  Rows that the
    snapshot lacks are marked deleted at its time, which is also the load id.  Returns the whole
    history; a second run appends nothing."""
    def missing(held: DataFrame, applied: int | None) -> DataFrame:
        rows = history_differences(held, snapshot, key, columns)
        rows = rows.withColumn("_lsn", F.lit(at_position).cast("long")).withColumn(
            "_deleted_ts", F.when(F.col("gone"), F.lit(taken).cast("timestamp"))).drop("gone")
        return with_lineage(rows, name, int(taken.timestamp()), key)

    return table.keep(at_position, missing, append=True)


def history_resync_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows by which the customer history lags behind a fresh snapshot."""
    table = _stored_history(spark, base_dir)
    at = (table.read().agg(F.max("_lsn")).first()[0] or 0) + 1
    taken = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    resync_history(table, read_table(spark, base_dir, "src_customers"), "inventory.customers", at, taken, CUSTOMER_COLUMNS[1:])
    return table.read().select(*CUSTOMER_COLUMNS, "_lsn", "_deleted_ts")


def snapshot_text_fallback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_fallback(read_table(spark, base_dir, "catalog_columns")).dropDuplicates(
        ["source", "table_schema", "table_name", "column_name"])


def _appended_snapshot(snapshot: DataFrame) -> DataFrame:
    path = scratch_path(snapshot.sparkSession, "snapshot")
    write_append(snapshot, path)
    return snapshot.sparkSession.read.parquet(path)


def snapshot_scan_pg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """inventory.customers in catalog order from its landed copy, appended to the destination."""
    return _appended_snapshot(ordered_snapshot(
        read_table(spark, base_dir, "src_customers"), read_table(spark, base_dir, "catalog_columns"),
        "postgres", "inventory", "customers", cast_text=False))


def snapshot_scan_mysql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """shop.orders in catalog order, off-list types as text, appended to the destination."""
    return _appended_snapshot(ordered_snapshot(
        read_table(spark, base_dir, "src_orders"), read_table(spark, base_dir, "catalog_columns"),
        "mysql", "shop", "orders"))


def column_hints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """inventory.orders with user type hints applied."""
    orders = read_table(spark, base_dir, "src_orders")
    hints = {"amount": "decimal(14,4)",
             "items": "array<struct<sku:string,qty:int,price:decimal(10,2)>>",
             "ship_time": "string"}
    return apply_column_hints(orders, "inventory.orders", hints).select(
        "id", "customer_id", "status", "amount", "ordered_at", "ship_date", "ship_time", "items")


def snapshot_schema(spark: SparkSession, catalog: DataFrame, source: str, schema: str,
                    landed: dict[str, DataFrame], dest: str,
                    include: list[str] | None = None) -> DataFrame:
    """Snapshot every selected base table of a schema once.

    ``landed`` maps table names to their data.  Each snapshot is written to
    ``dest/<table>``; the table is marked done (with its row count) only after
    the write, and tables already done are not read again.  A table without data is
    reported with no rows and stays open.  Returns one row
    per table: primary key, columns and rows written.
    """
    from tidewater.functions.globs import table_selected

    cat = catalog.where((F.col("source") == source) & (F.col("table_schema") == schema)
                        & (F.col("table_type") == "BASE TABLE"))
    if include:
        cat = cat.where(table_selected(F.col("table_name"), include))
    meta = (cat.dropDuplicates(["table_name", "column_name"])
            .groupBy("table_name")
            .agg(F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name")))
                 .alias("cols"),
                 F.sort_array(F.collect_list(F.when(F.col("key_position").isNotNull(),
                                                    F.struct("key_position", "column_name"))))
                 .alias("keys"))
            .collect())
    if not meta:
        raise ValueError(f"no base tables selected in {source} schema {schema!r}")
    done_table = VersionedTable(spark, join_path(dest, "_done"))
    done = {r.table_name: r.row_count for r in (done_table.read().collect()
                                                if done_table.read() is not None else [])}
    out = []
    for r in sorted(meta, key=lambda r: r.table_name):
        cols = [c.column_name for c in r.cols]
        keys = [k.column_name for k in r.keys]
        if r.table_name in done:
            out.append((schema, r.table_name, keys, cols, done[r.table_name]))
            continue
        data = landed.get(r.table_name)
        if data is None:  # nothing to read yet: a later run takes it
            out.append((schema, r.table_name, keys, cols, 0))
            continue
        # A run that broke off leaves a version that the next one replaces.
        table = VersionedTable(spark, join_path(dest, r.table_name))
        n = table.read(table.commit(ordered_snapshot(data, catalog, source, schema, r.table_name), after=0)).count()
        done[r.table_name] = n
        done_table.commit(spark.createDataFrame(list(done.items()),
                                                "table_name string, row_count bigint"))
        out.append((schema, r.table_name, keys, cols, n))
    return spark.createDataFrame(out, "table_schema string, table_name string, "
                                      "primary_key array<string>, columns array<string>, "
                                      "row_count bigint")


def snapshot_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot the postgres inventory schema into a fresh destination."""
    landed = {"customers": read_table(spark, base_dir, "src_customers"),
              "orders": read_table(spark, base_dir, "src_orders")}
    return snapshot_schema(spark, read_table(spark, base_dir, "catalog_columns"),
                           "postgres", "inventory", landed, scratch_path(spark, "snapshot"))


def schema_evolution_conflict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every landed batch: loaded, or refused for its column types."""
    return evolution.load_batches(spark, read_table(spark, base_dir, "load_batches"), scratch_path(spark, "evolving"))
