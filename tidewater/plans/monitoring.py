"""Run monitoring across both captured logs: positions and change volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.positions import lsn_to_text
from tidewater.operators.binlog import binlog_changes, distinct_events
from tidewater.operators.changes import bound_log
from tidewater.operators.intervals import format_gtid_set, merge_intervals
from tidewater.plans.mysql import gtid_parts
from tidewater.plans.loads import RECONCILIATION_SQL
from tidewater.sources.tables import read_table

#: Expected-result SQL (DuckDB) for the skipped messages per tag.
SKIPPED_MESSAGES_SQL = """
WITH t AS (SELECT chr(CAST('0x' || substr(hex(payload), 1, 2) AS INTEGER)) AS tag
           FROM wal_messages)
SELECT tag, count(*) AS messages FROM t
WHERE tag IN ('T', 'Y', 'O', 'S', 'M')
GROUP BY tag
"""


#: Expected-result SQL (DuckDB) for the keys per reconciliation status.
RECONCILE_SUMMARY_SQL = f"""
SELECT status, count(*) AS keys FROM ({RECONCILIATION_SQL}) GROUP BY status
"""


def log_high_water_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest position of each log, plus the MySQL last file, offset and
    executed GTID set, as one row."""
    wal = read_table(spark, base_dir, "wal_messages")
    pg_max = wal.agg(F.max("lsn")).first()[0]
    ev = distinct_events(read_table(spark, base_dir, "binlog_rows"))
    last = ev.agg(F.max_by(F.struct("log_file", "log_pos", "_lsn"), "_lsn").alias("m")).first()["m"]
    gtid = format_gtid_set(merge_intervals(ev.select(*gtid_parts(F.col("gtid"))),
                                           "uuid", "txn")).first()
    row = (pg_max, last["log_file"] if last else None, last["log_pos"] if last else None,
           last["_lsn"] if last else None, gtid["gtid_set"] if gtid else None)
    df = spark.createDataFrame(
        [row], "pg_max_lsn bigint, mysql_last_file string, mysql_last_pos bigint, "
               "mysql_max_position bigint, mysql_gtid_set string")
    return df.select("pg_max_lsn", lsn_to_text("pg_max_lsn").alias("pg_max_lsn_text"),
                     "mysql_last_file", "mysql_last_pos", "mysql_max_position",
                     "mysql_gtid_set")


def _keyed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source, table_schema, table_name, op, key) for every committed change
    of both logs."""
    log = bound_log(read_table(spark, base_dir, "wal_messages"))
    first_cell = F.when(F.col("tag") == "D", F.col("old_cells")[0]["value"]) \
        .otherwise(F.col("new_cells")[0]["value"])
    pg = log.changes.select(F.lit("postgres").alias("source"), "table_schema", "table_name",
                            F.col("tag").alias("op"), first_cell.alias("key"))
    ch = binlog_changes(distinct_events(read_table(spark, base_dir, "binlog_rows")))
    op = (F.when(F.col("kind") == "write", "I").when(F.col("kind") == "update", "U")
          .when(F.col("kind") == "delete", "D"))
    my = ch.select(F.lit("mysql").alias("source"), F.col("schema").alias("table_schema"),
                   F.col("table").alias("table_name"), op.alias("op"),
                   F.col("values")["id"].alias("key"))
    return pg.unionByName(my)


def change_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed changes and distinct keys touched per table and operation."""
    return _keyed_changes(spark, base_dir).groupBy(
        "source", "table_schema", "table_name", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("key").alias("keys_touched"))


def changed_keys_estimate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct changed keys per table (1% relative
    standard deviation): a fixed-size sketch per group instead of a shuffle
    of every key."""
    return _keyed_changes(spark, base_dir).groupBy(
        "source", "table_schema", "table_name").agg(
        F.approx_count_distinct("key", rsd=0.01).cast("double").alias("estimate"))


def wal_skipped_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many messages of each tag replication skips (truncate, type,
    origin, stream and logical messages), read JVM-side from the first byte."""
    from tidewater.sources.pgoutput import skipped_message_counts

    return skipped_message_counts(read_table(spark, base_dir, "wal_messages")) \
        .select("tag", F.col("count").alias("messages"))


def reconcile_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys per reconciliation status between the source snapshot and the
    replica: how far the replica has drifted."""
    from tidewater.plans.loads import reconcile_counts, reconcile_replica_job

    return reconcile_counts(reconcile_replica_job(spark, base_dir)) \
        .select("status", F.col("count").alias("keys"))
