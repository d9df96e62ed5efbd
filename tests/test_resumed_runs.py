"""Runs over a log that grows: each goes on where the last one ended."""

import os

import pytest
from pyspark.sql import functions as F

import pgwire as w
from conftest import data_dir
from tidewater.plans import mysql, postgres
from tidewater.session import checkpoint_root
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.tables import read_table


def plain(df):
    return sorted(map(repr, df.collect()))


def test_scans_and_routed_tables_go_on_after_the_saved_position(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(postgres, "FOLDER_MESSAGES", 4)
    log, landed = w.LogBuilder(), os.path.join(tmp_dir, "log")
    log.add(w.relation(1, "s", "notes", [("text", 25, -1, False)]))
    log.add(w.relation(2, "s", "users", [("id", 20, -1, True), ("name", 25, -1, False)]))
    log.transaction(1, 0, w.insert(1, ["a"]), w.insert(2, ["1", "x"]))
    log.transaction(2, 0, w.insert(1, ["b"]))
    open_lsn = log.add(w.begin(0, 0, 3)) and log.add(w.insert(1, ["c"]))  # its Commit comes later

    def land(rows):
        postgres.land_messages(spark.createDataFrame(rows, "seq long, lsn long, payload binary"), landed)

    def scan():
        return [r.lsn for r in postgres.scan_new_changes(
            spark, spark.read.parquet(landed), os.path.join(tmp_dir, "scan"), 0).orderBy("lsn").collect()]

    def routed():
        postgres.route_tables(spark, spark.read.parquet(landed).drop("span"), os.path.join(tmp_dir, "routed"))
        notes, users = (VersionedTable(spark, os.path.join(tmp_dir, "routed", f"s.{t}")) for t in ("notes", "users"))
        return sorted(r.text for r in notes.read_through(notes.current_version()).collect()), {
            r.id: r.name for r in users.read().collect()}

    land(log.rows)
    first, seen = scan(), len(log.rows)
    assert len(first) == 3 and open_lsn not in first and scan() == first
    assert routed() == (["a", "b"], {1: "x"}) == routed()
    log.lsn += 10
    log.add(w.commit(log.lsn, log.lsn + 5, 0), lsn=log.lsn)
    log.transaction(4, 0, w.update(2, ["1", "y"]))
    land([*log.rows[seen:], (len(log.rows), *log.rows[3][1:])])  # the last is delivered again
    assert len(scan()) == 5 and open_lsn in scan()
    assert routed() == (["a", "b", "c"], {1: "y"})


def test_binlog_tables_kept_in_two_runs_equal_one(spark, tmp_dir):
    base = data_dir("sf0.001")
    binlog = read_table(spark, base, "binlog_rows")
    checkpoint_root(spark)
    rows = binlog.orderBy("log_file", "log_pos").collect()
    half = spark.createDataFrame(rows[:len(rows) // 2], binlog.schema)
    for keep, job in ((mysql.keep_replica, mysql.mysql_replica_merge_job), (mysql.keep_history, mysql.mysql_change_history_job)):
        root = os.path.join(tmp_dir, keep.__name__)
        keep(spark, half, root)
        whole = job(spark, base)
        assert plain(keep(spark, binlog, root).select(*whole.columns)) == plain(whole)
        assert VersionedTable(spark, os.path.join(root, "rows")).versions() == [1, 2]


def test_transactions_are_read_once(spark, tmp_dir):
    events = lambda *numbers: spark.createDataFrame([(f"A:{n}",) for n in numbers], "gtid string")
    read = lambda *numbers: sorted(r.gtid for r in mysql.scan_new_transactions(spark, events(*numbers), tmp_dir, "a:1-3").collect())
    assert read(2, 3, 4, 6) == ["A:4", "A:6"]
    assert read(2, 4, 5, 6, 7) == ["A:5", "A:7"]


def test_histories_whose_column_changed_its_type_can_be_read(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir)
    table.commit(spark.sql("select 1L id, cast(2 as decimal(10,2)) x"))
    table.commit(spark.sql("select 2L id, cast(2.123 as decimal(12,3)) x, 'n' note"))
    table.commit(spark.sql("select 3L id, 'text' x"))
    got = {r.id: (r.x, r.note) for r in table.read_through(3).collect()}
    assert got == {1: ("2.000", None), 2: ("2.123", "n"), 3: ("text", None)}
