"""Postgres replication jobs over a captured logical-replication log.

Every public ``*_job(spark, base_dir)`` function reads the tables it needs
from ``base_dir`` and returns a DataFrame; nothing is collected except small
metadata (relation column lists) and single scalar positions.

Inputs:

* ``wal_messages`` (seq, lsn, payload): captured protocol v1 messages in
  arrival order, with replays after reconnects;
* ``src_customers``: a snapshot of ``inventory.customers``;
* ``replica_customers`` / ``customer_history``: previously loaded targets.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.pgtypes import text_to_type
from tidewater.functions.positions import (
    lsn_from_text, lsn_to_text, pg_epoch_to_timestamp)
from tidewater.operators.carry import carry_forward
from tidewater.operators.changes import (
    BoundLog, bound_log, change_images, change_records, rejected_cells,
    typed_values, with_delete_placeholders)
from tidewater.operators.median import lower_median
from tidewater.operators.merge import (
    LSN_RANGE, NULL_POSITION, fill_unchanged, latest_per_key, merge_changes, position)
from tidewater.operators.relations import (
    TargetTable, bind_schema, relation_messages,
    in_memory, relation_spans, schema_versions, version_column_types)
from tidewater.operators.transactions import (
    committed_changes, distinct_by_lsn, message_headers,
    message_tag, wal_transactions)
from tidewater.session import checkpoint_root, scratch_path
from tidewater.sinks.tables import VersionedTable, join_path
from tidewater.sources.pgoutput import decode_raw, wal_decode
from tidewater.sources.tables import read_table

CUSTOMERS = ("inventory", "customers")

#: Expected-result SQL (DuckDB) for the HI/LO text of every distinct position.
LSN_TEXT_SQL = """
SELECT DISTINCT lsn, printf('%X/%08X', lsn >> 32, lsn & 4294967295) AS lsn_text, lsn AS lsn_back
FROM wal_messages
"""


def _wal(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wal_messages")


# ---------------------------------------------------------------- decoding

def wal_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every B, C, R, I, U and D message decoded into typed columns."""
    return wal_decode(_wal(spark, base_dir))


def wal_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change message with its transaction's xid, commit time and
    commit position."""
    return wal_transactions(_wal(spark, base_dir))


def schema_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema versions of each relation and the seq span each governs."""
    v = schema_versions(relation_messages(_wal(spark, base_dir)))
    return v.select("relation_id", "namespace", "relation_name", "version",
                    "column_names", "valid_from_seq", "valid_to_seq")


def relation_spark_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination Spark type of every column of every relation version."""
    v = schema_versions(relation_messages(_wal(spark, base_dir)))
    return version_column_types(v)


def wal_bind_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages with their values named by the relation in force."""
    wal = _wal(spark, base_dir)
    tagged = wal.where(message_tag().isin("I", "U", "D"))
    changes = decode_raw(tagged).select("seq", "lsn", "tag", "relation_id",
                                        "old_cells", "new_cells")
    spans = in_memory(relation_spans(relation_messages(wal)))
    return bind_schema(changes, spans).select(
        "seq", "table_schema", "table_name", "tag", "values", "old_values")


def pg_epoch_timestamp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Begin messages' protocol times as instants."""
    micros = F.conv(F.hex(F.substring("payload", 10, 8)), 16, -10).cast("long")
    begins = _wal(spark, base_dir).where(message_tag() == "B")
    return begins.select("seq", micros.alias("pg_micros")) \
        .withColumn("commit_ts", pg_epoch_to_timestamp("pg_micros"))


def lsn_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct log position with its HI/LO text and the parse back."""
    lsns = _wal(spark, base_dir).select("lsn").distinct()
    return lsns.select("lsn", lsn_to_text("lsn").alias("lsn_text")) \
        .withColumn("lsn_back", lsn_from_text("lsn_text"))


# ---------------------------------------------------------- change records

def customers_log(spark: SparkSession, base_dir: str,
                  distinct: bool = True) -> tuple[BoundLog, TargetTable]:
    """The bound log and the inventory.customers destination schema.

    Merges pass ``distinct=False``: replays cannot change a per-key winner.
    """
    log = bound_log(_wal(spark, base_dir), distinct=distinct, table=CUSTOMERS)
    return log, log.target(*CUSTOMERS)


def wal_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed change records of inventory.customers (TOAST cells unfilled)."""
    log, target = customers_log(spark, base_dir)
    return change_records(log, *CUSTOMERS, target=target).select(
        *target.names, "_op", "_lsn", "_commit_lsn", "_deleted_ts", "toasted")


def _shaped(stored: DataFrame, target: TargetTable, *others: str) -> DataFrame:
    """A stored table or snapshot with every target column (absent ones NULL) and _lsn."""
    cols = [F.col(c.name) if c.name in stored.columns
            else F.lit(None).cast(c.spark_type).alias(c.name) for c in target.columns]
    lsn = F.col("_lsn") if "_lsn" in stored.columns else F.lit(None)
    return stored.select(*cols, lsn.cast("long").alias("_lsn"), *others)


def _since(log: BoundLog, applied: int | None) -> BoundLog:
    """Only the changes that were committed after the position ``applied``."""
    return log if applied is None else replace(log, changes=log.changes.where(F.col("commit_lsn") > F.lit(applied)))


def log_end(wal: DataFrame) -> int | None:
    """The position of the last Commit."""
    return message_headers(wal.where(message_tag() == "C")).agg(F.max("commit_lsn")).first()[0]


def keep_replica(spark: SparkSession, wal: DataFrame, first: DataFrame, path: str) -> DataFrame:
    """Bring the replica of inventory.customers in ``path`` up to the end of the log.

    The first run starts from ``first``, a snapshot or an older replica, and later ones from
    what the last has written."""
    def merged(held: DataFrame | None, applied: int | None) -> DataFrame:
        log = bound_log(wal, distinct=False, table=CUSTOMERS)
        target = log.target(*CUSTOMERS)
        stored = _shaped(first if held is None else held, target)
        return merge_changes(stored, filled_changes(_since(log, applied), target, stored), ["id"], target.names + ["_lsn"])

    return VersionedTable(spark, path).keep(log_end(wal), merged)


def keep_history(spark: SparkSession, wal: DataFrame, first: DataFrame, path: str) -> DataFrame:
    """Append the changes of inventory.customers that the history in ``path`` lacks, one row
    each.  It begins with the rows of ``first``, a snapshot or an older history."""
    def added(held: DataFrame | None, applied: int | None) -> DataFrame:
        log = bound_log(wal, table=CUSTOMERS)
        target = log.target(*CUSTOMERS)
        start = _shaped(first, target)
        # What unchanged cells held before the log, or before this part of it.
        before = start.where("_lsn is null") if held is None else latest_per_key(held, ["id"], [position()])
        new = filled_changes(_since(log, applied), target, before)
        if held is not None:
            return new.select(*target.names, "_op", "_lsn", "_deleted_ts")
        if "_lsn" in first.columns:
            new = new.join(first.where("_lsn is not null").select("id", "_lsn").distinct(), ["id", "_lsn"], "left_anti")
        deleted = F.col("_deleted_ts") if "_deleted_ts" in first.columns else F.lit(None).cast("timestamp")
        start = _shaped(first.withColumn("__deleted", deleted), target, "__deleted").withColumnRenamed("__deleted", "_deleted_ts")
        op = F.when(F.col("_lsn").isNull(), "S").when(F.col("_deleted_ts").isNotNull(), "D").otherwise("U")
        return start.withColumn("_op", op).unionByName(new, allowMissingColumns=True).select(
            *target.names, "_op", "_lsn", "_deleted_ts")

    return VersionedTable(spark, path).keep(log_end(wal), added, append=True)


def toastable(target: TargetTable) -> list[str]:
    """Columns an update may mark unchanged: non-key columns of types that
    can be stored out of line (fixed-width types never are)."""
    from tidewater.functions.pgtypes import FIXED_WIDTH_OIDS

    return [c.name for c in target.columns
            if not c.is_key and c.type_oid not in FIXED_WIDTH_OIDS]


def filled_changes(log: BoundLog, target: TargetTable, fallback: DataFrame) -> DataFrame:
    """Change records with unchanged TOAST cells filled from earlier changes,
    else from ``fallback``."""
    recs = change_records(log, *CUSTOMERS, target=target)
    return fill_unchanged(recs, "id", toastable(target), fallback=fallback)


def unchanged_toast_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates with unchanged TOAST cells and the value each cell takes."""
    log, target = customers_log(spark, base_dir)
    snap = read_table(spark, base_dir, "src_customers")
    recs = change_records(log, *CUSTOMERS, target=target)
    filled = fill_unchanged(recs, "id", toastable(target), fallback=snap)
    return filled.where(F.size("toasted") > 0).select("id", "_lsn", "notes", "filled")


def pg_typed_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New tuples of inventory.customers inserts and updates, typed, with the
    names of cells that failed to convert."""
    log, target = customers_log(spark, base_dir)
    rows = log.of_table(*CUSTOMERS).where(F.col("tag").isin("I", "U")) \
        .withColumn("_op", F.col("tag"))
    return rows.select(
        "lsn", *typed_values(target, image="values", keys_only_on_delete=False),
        rejected_cells(target, target.names, image="values").alias("rejected")
    ).select("lsn", "id", "balance", "created_at", "is_active", "avatar",
             "prefs", "rejected")


def pg_replica_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replica of inventory.customers: snapshot, then committed changes
    merged by position."""
    return keep_replica(spark, _wal(spark, base_dir), read_table(spark, base_dir, "src_customers"),
                        scratch_path(spark, "replica"))


def pg_change_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append-only history of inventory.customers: snapshot rows then one
    row per committed change."""
    return keep_history(spark, _wal(spark, base_dir), read_table(spark, base_dir, "src_customers"),
                        scratch_path(spark, "history"))


def replicate_in_mode(table: VersionedTable, changes: DataFrame, keys: list[str], mode: str, end: int | None) -> DataFrame:
    """Apply to a stored table the changes committed up to ``end`` that it lacks.

    Each run has its own ``mode``: ``history`` appends every change as a row, ``merge`` replaces
    all rows of a changed key by its last change, or by nothing if that deletes it.  The position
    is saved with the data, and a run without changes alters nothing.  ``changes`` are change
    records whose unchanged cells are filled."""
    if mode not in ("history", "merge"):
        raise ValueError(f"unknown mode {mode!r}: it is 'history' or 'merge'")
    applied, held = table.position(), table.read_through(table.current_version())
    new = changes.where(F.col("_commit_lsn") <= F.lit(end))
    if applied is not None:
        new = new.where(F.col("_commit_lsn") > F.lit(applied))
    if new.isEmpty():
        return held
    if mode == "history":
        version = table.commit(new.select(*held.columns), position=end)
    else:
        last = latest_per_key(new.select(*held.columns, "_op"), keys, [position()])
        changed = last.select(*[F.col(k).alias(f"__{k}") for k in keys])
        kept = held.join(changed, [held[k].eqNullSafe(changed[f"__{k}"]) for k in keys], "left_anti")
        version = table.commit(kept.unionByName(last.where("_op <> 'D'").drop("_op")), position=end, whole=True)
    return table.read_through(version)


def pg_mode_switch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """inventory.customers after three runs over a third of the log each, in history, merge and
    history mode."""
    checkpoint_root(spark)
    wal, snapshot = _wal(spark, base_dir), read_table(spark, base_dir, "src_customers")
    log, target = customers_log(spark, base_dir)
    changes = filled_changes(log, target, snapshot).checkpoint()  # decoded once, for all runs
    table = VersionedTable(spark, scratch_path(spark, "switched"))
    table.commit(_shaped(snapshot, target).withColumn("_deleted_ts", F.lit(None).cast("timestamp")))
    low, high = message_headers(wal.where(message_tag() == "C")).agg(F.min("commit_lsn"), F.max("commit_lsn")).first()
    if low is not None:
        third = (high - low) // 3
        for mode, end in (("history", low + third), ("merge", low + 2 * third), ("history", high)):
            replicate_in_mode(table, changes, ["id"], mode, end)
    return table.read_through(table.current_version())


ORDERS = ("inventory", "orders")


def order_customers(log: BoundLog, customers: DataFrame) -> DataFrame:
    """Every change of an order with its customer as known just before it.

    ``customers`` is the snapshot that the log continues.  A customer's changes count from their
    own position on, within a transaction too.  A customer's changes and orders are looked
    up range by range, so one with very many orders is spread over many tasks."""
    target = log.target(*CUSTOMERS)
    shown = [c for c in ("email", "loyalty_tier") if c in target.names]
    changes = change_records(log, *CUSTOMERS, target=target).select("id", *shown, "_op", "_lsn", "toasted")
    changes = fill_unchanged(changes, "id", [c for c in toastable(target) if c in shown], fallback=customers)
    first = _shaped(customers, target).select("id", *shown, F.lit("S").alias("_op"), F.lit(NULL_POSITION).alias("_lsn"))
    known = changes.select(*first.columns).unionByName(first).select(
        F.col("id").cast("long").alias("customer_id"), F.col("_lsn").alias("lsn"),
        F.struct((F.col("_op") != "D").alias("found"), *[
            (F.col(c) if c in shown else F.lit(None).cast("string")).alias(c) for c in ("email", "loyalty_tier")]).alias("__known"))

    types = {"order_id": ("id", "bigint"), "customer_id": ("customer_id", "bigint"), "status": ("status", "string"),
             "amount": ("amount", "decimal(12,2)")}
    orders = log.of_table(*ORDERS).select("lsn", "commit_lsn", F.col("tag").alias("op"), *[
        text_to_type(F.col("values")[name], kind).cast(kind).alias(out) for out, (name, kind) in types.items()])
    both = carry_forward(orders.unionByName(known, allowMissingColumns=True), "lsn", {"__customer": F.col("__known")},
                         keys=["customer_id"], width=LSN_RANGE, include_current=False)
    found = F.col("customer_id").isNotNull() & F.coalesce(F.col("__customer.found"), F.lit(False))
    return both.where("op is not null").select(
        "lsn", "op", *types, found.alias("customer_found"), F.when(found, F.col("__customer.email")).alias("email"),
        F.when(found, F.col("__customer.loyalty_tier")).alias("loyalty_tier"), "commit_lsn")


def keep_order_history(spark: SparkSession, wal: DataFrame, customers: DataFrame, path: str) -> DataFrame:
    """Append the order changes that the history in ``path`` lacks, each with its customer at that
    moment.  ``wal`` is the whole log since the snapshot ``customers``."""
    def added(held: DataFrame | None, applied: int | None) -> DataFrame:
        checkpoint_root(spark)
        log = bound_log(wal)
        tables = F.struct("table_schema", "table_name").isin([F.struct(*map(F.lit, t)) for t in (CUSTOMERS, ORDERS)])
        log = replace(log, changes=log.changes.where(tables).checkpoint())  # decoded once, for both tables
        rows = order_customers(log, customers)
        return (rows if applied is None else rows.where(F.col("commit_lsn") > F.lit(applied))).drop("commit_lsn")

    return VersionedTable(spark, path).keep(log_end(wal), added, append=True)


def order_customer_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of inventory.orders, each change with its customer at that moment."""
    return keep_order_history(spark, _wal(spark, base_dir), read_table(spark, base_dir, "src_customers"),
                              scratch_path(spark, "order-history"))


def delete_placeholders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete records with NULL cells replaced by type placeholders."""
    log, target = customers_log(spark, base_dir)
    bound = log.of_table(*CUSTOMERS).withColumn(
        "__version_columns", F.transform("rel_columns", lambda c: c["name"]))
    imgs = change_images(bound, target).where(F.col("_op") == "D")
    recs = imgs.select(*typed_values(target), "_op", F.col("lsn").alias("_lsn"),
                       F.col("commit_ts").alias("_deleted_ts"), "__version_columns")
    out = with_delete_placeholders(recs, target, F.col("__version_columns"))
    return out.select(*target.names, "_lsn", "_deleted_ts")


# ------------------------------------------------------------ merges

def cdc_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the log's changes to the stored replica without moving any key
    back to an older position."""
    stored = read_table(spark, base_dir, "replica_customers")
    return keep_replica(spark, _wal(spark, base_dir), stored, scratch_path(spark, "replica")).select(
        "id", "first_name", "last_name", "email", "balance", "notes", "_lsn")


def cdc_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the log's changes to the stored history; changes already
    stored at the same (id, position) are not appended again."""
    stored = read_table(spark, base_dir, "customer_history")
    return keep_history(spark, _wal(spark, base_dir), stored, scratch_path(spark, "history")).select(
        "id", "email", "loyalty_tier", "_lsn", "_deleted_ts")


# ------------------------------------------------------------ positions

def committed_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release whole transactions from a batch cut at the median seq."""
    wal = _wal(spark, base_dir)
    return committed_changes(wal, lower_median(wal, "seq"))


def first_commit_lsn(wal: DataFrame) -> int | None:
    c = message_headers(wal).where(F.col("tag") == "C")
    return c.agg(F.min_by("commit_lsn", "seq")).first()[0]


def wal_scan(wal: DataFrame, start_lsn: int | None, end_lsn: int | None) -> DataFrame:
    """Distinct change messages whose transaction committed in
    ``(start_lsn, end_lsn]``, none if one is None; seq, lsn, commit_lsn, tag, relation_id."""
    heads = message_headers(wal)
    tx = wal_transactions(wal).where(
        (F.col("commit_lsn") > F.lit(start_lsn)) & (F.col("commit_lsn") <= F.lit(end_lsn)))
    rel = heads.where(F.col("tag").isin("I", "U", "D")).select("seq", "relation_id")
    out = distinct_by_lsn(tx.select("seq", "lsn", "commit_lsn", "tag"))
    return out.join(rel, "seq").select("seq", "lsn", "commit_lsn", "tag", "relation_id")


#: Messages that a folder of the landed log holds.
FOLDER_MESSAGES = 1 << 20


def land_messages(messages: DataFrame, path: str) -> None:
    """Add captured messages to the log in ``path``, in folders by their ``seq``."""
    messages.withColumn("span", F.floor(F.col("seq") / FOLDER_MESSAGES)).write.mode("append").partitionBy("span").parquet(path)


def scan_new_changes(spark: SparkSession, wal: DataFrame, path: str, start_lsn: int | None) -> DataFrame:
    """Add the changes that were committed since the last run to the table in ``path``.

    The first run starts after ``start_lsn``.  Each run ends at the largest position that the log
    has when it starts, which is saved with its rows and is where the next one starts.  Of a
    log written by :func:`land_messages` only folders with new messages are read.  Returns the
    whole table."""
    scanned = VersionedTable(spark, path)
    version = scanned.current_version()
    # All messages up to the last change found belong to transactions that are done.
    last = version and scanned.read_through(version).agg(F.max("seq")).first()[0]
    if last is not None:
        wal = wal.where(F.col("seq") > F.lit(last))
        if "span" in wal.columns:
            wal = wal.where(F.col("span") >= F.lit(last // FOLDER_MESSAGES))
    end = wal.agg(F.max("lsn")).first()[0]
    return scanned.keep(end, lambda held, applied: wal_scan(wal, start_lsn if applied is None else applied, end), append=True)


def wal_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes committed after the first commit, up to the log end fixed at
    the start of the run."""
    wal = _wal(spark, base_dir)
    return scan_new_changes(spark, wal, scratch_path(spark, "wal-scan"), first_commit_lsn(wal))


def truncate_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncates the log holds but replication does not apply, per relation."""
    wal = _wal(spark, base_dir)
    t = decode_raw(wal.where(message_tag() == "T").select("seq", "lsn", "payload"))
    t = distinct_by_lsn(t.select("lsn", "seq", "truncated_ids"))
    ids = t.select("seq", F.explode("truncated_ids").alias("relation_id"))
    spans = in_memory(relation_spans(relation_messages(wal)))
    s = spans.select(F.col("relation_id").alias("rid"), "valid_from_seq", "valid_to_seq",
                     "table_schema", "table_name")
    cond = ((ids["relation_id"] == s["rid"]) & (ids["seq"] > s["valid_from_seq"])
            & (s["valid_to_seq"].isNull() | (ids["seq"] < s["valid_to_seq"])))
    j = ids.join(s, cond, "left")
    return j.groupBy("relation_id").agg(
        F.max_by("table_schema", "valid_from_seq").alias("table_schema"),
        F.max_by("table_name", "valid_from_seq").alias("table_name"),
        F.count(F.lit(1)).alias("truncates"))


def pg_route_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one table per relation with a committed change, and return its latest
    column list, key, write mode and number of changes."""
    return route_tables(spark, _wal(spark, base_dir), scratch_path(spark, "routed")).drop("last_commit")


def snapshot_handoff(spark: SparkSession, base_dir: str, start_lsn: int) -> DataFrame:
    """Snapshot plus only the changes committed after ``start_lsn``."""
    log, target = customers_log(spark, base_dir, distinct=False)
    snap = _shaped(read_table(spark, base_dir, "src_customers"), target)
    # The snapshot holds all earlier changes, so they must not fill cells either.
    log = replace(log, changes=log.changes.where(F.col("commit_lsn") > F.lit(start_lsn)))
    changes = filled_changes(log, target, read_table(spark, base_dir, "src_customers"))
    return merge_changes(snap, changes, ["id"], target.names + ["_lsn"])


def snapshot_handoff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand-off at the position of the median Commit message."""
    wal = _wal(spark, base_dir)
    commits = wal.where(message_tag() == "C").select("seq", "lsn")
    mid = lower_median(commits, "seq")
    start = commits.where(F.col("seq") == F.lit(mid)).first()["lsn"]
    return snapshot_handoff(spark, base_dir, start)


def applied_position(replica: DataFrame) -> int | None:
    return replica.agg(F.max("_lsn")).first()[0]


def replica_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the stored replica has applied the log and what still waits."""
    wal = _wal(spark, base_dir)
    applied = applied_position(read_table(spark, base_dir, "replica_customers"))
    log_end = message_headers(wal).where(F.col("tag") == "C") \
        .agg(F.max("commit_lsn")).first()[0]
    log, target = customers_log(spark, base_dir)
    recs = change_records(log, *CUSTOMERS, target=target)
    if applied is not None:
        recs = recs.where(F.col("_commit_lsn") > F.lit(applied))
    pending = recs.count()
    return spark.createDataFrame(
        [("inventory.customers", applied, log_end, pending)],
        "table_name string, applied_lsn bigint, log_end_lsn bigint, pending bigint")


def skip_applied_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes committed above the replica's applied position."""
    replica = read_table(spark, base_dir, "replica_customers")
    applied = applied_position(replica)
    log, target = customers_log(spark, base_dir)
    recs = change_records(log, *CUSTOMERS, target=target)
    if applied is not None:
        recs = recs.where(F.col("_commit_lsn") > F.lit(applied))
    return recs.select("id", "_op", "_lsn", "_commit_lsn")


def route_tables(spark: SparkSession, messages: DataFrame, dest: str,
                 modes: dict[str, str] | None = None) -> DataFrame:
    """Write one destination table per relation of the log.

    Each relation (told apart by schema and name) gets its own schema,
    resolved from its Relation messages, and its own write mode: ``merge``
    for tables with a key, ``append`` (a change history) otherwise, unless
    ``modes`` (``{"schema.table": mode}``) asks for something else.  Merging
    a keyless table is refused.  Each table is saved with the position that it holds, so
    a later run applies only newer changes.  Returns the routing summary.
    """
    checkpoint_root(spark)
    log = bound_log(messages)
    log = replace(log, changes=log.changes.checkpoint())  # decoded once, for all tables
    summary = pg_route_tables(log)
    for row in summary.select("table_schema", "table_name", "key", "last_commit").collect():
        name = f"{row.table_schema}.{row.table_name}"
        mode = (modes or {}).get(name, "merge" if row.key else "append")
        if mode == "merge" and not row.key:
            raise ValueError(f"{name} has no primary key; it can only be appended")
        target = log.target(row.table_schema, row.table_name)

        def build(held: DataFrame | None, applied: int | None) -> DataFrame:
            recs = change_records(_since(log, applied), row.table_schema, row.table_name, target=target)
            if mode == "append":
                return recs.drop("toasted")
            held = None if held is None else _shaped(held, target)
            # An unchanged cell keeps what the stored table has.
            recs = fill_unchanged(recs, target.keys, toastable(target), fallback=held)
            cols = target.names + ["_lsn"]
            return merge_changes(recs.select(*cols).limit(0) if held is None else held, recs, target.keys, cols)

        VersionedTable(spark, join_path(dest, name)).keep(row.last_commit, build, append=mode == "append")
    return summary


def pg_route_tables(log: BoundLog) -> DataFrame:
    """Routing summary of a bound log: per relation with a committed change,
    its latest column list, key, write mode, number of changes and last commit."""
    counts = log.changes.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("changes"), F.max("commit_lsn").alias("last_commit"))
    latest = log.spans.groupBy("table_schema", "table_name").agg(
        F.max_by("rel_columns", "seq").alias("rc"))
    out = counts.join(latest, ["table_schema", "table_name"])
    key = F.transform(F.filter("rc", lambda c: c["key"]), lambda c: c["name"])
    return out.select(
        "table_schema", "table_name",
        F.transform("rc", lambda c: c["name"]).alias("columns"),
        key.alias("key"),
        F.when(F.size(key) > 0, "merge").otherwise("append").alias("mode"),
        "changes", "last_commit")
