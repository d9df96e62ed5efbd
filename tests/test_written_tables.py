"""Batch jobs write their table with the position it holds, and a rerun changes nothing."""

import os

import pytest

import pgwire as w
from tidewater.plans import loads, postgres
from tidewater.session import checkpoint_root
from tidewater.sinks.tables import VersionedTable

COLUMNS = [("id", 20, -1, True), ("email", 25, -1, False), ("notes", 25, -1, False)]


@pytest.fixture
def log():
    log = w.LogBuilder()
    log.add(w.relation(1, "inventory", "customers", COLUMNS))
    log.transaction(1, 0, w.insert(1, ["2", "b", "long"]), w.update(1, ["1", "new", "n"]))
    return log


def test_replica_and_history_continue_where_they_ended(spark, tmp_dir, log):
    checkpoint_root(spark)
    snapshot = spark.createDataFrame([(1, "a", "x"), (9, "z", "y")], "id long, email string, notes string")
    paths = [os.path.join(tmp_dir, n) for n in ("replica", "history")]
    wal = lambda: spark.createDataFrame(log.rows, "seq long, lsn long, payload binary")

    def run():
        found = [keep(spark, wal(), snapshot, path).collect() for keep, path in
                 zip((postgres.keep_replica, postgres.keep_history), paths)]
        return {r["id"]: r["email"] for r in found[0]}, sorted((r["id"], r["_op"]) for r in found[1])

    first = run()
    assert first == ({1: "new", 2: "b", 9: "z"}, [(1, "S"), (1, "U"), (2, "I"), (9, "S")])
    tables = [VersionedTable(spark, p) for p in paths]
    assert run() == first and [t.versions() for t in tables] == [[1], [1]]
    log.transaction(2, 1, w.delete(1, ["2", None, None]), w.update(1, ["9", "zz", "y"]))
    assert run() == ({1: "new", 9: "zz"}, [(1, "S"), (1, "U"), (2, "D"), (2, "I"), (9, "S"), (9, "U")])
    assert len({t.position() for t in tables}) == 1 and [t.versions() for t in tables] == [[1, 2], [1, 2]]


def test_a_snapshot_marks_only_tables_it_read(spark, tmp_dir):
    catalog = spark.createDataFrame(
        [("postgres", "s", t, "BASE TABLE", "id", 1, "bigint", 1) for t in ("a", "b")],
        "source string, table_schema string, table_name string, table_type string, column_name string, "
        "ordinal_position int, data_type string, key_position int")
    data = {t: spark.range(n) for t, n in (("a", 3), ("b", 5))}
    run = lambda landed: {r["table_name"]: r["row_count"] for r in
                          loads.snapshot_schema(spark, catalog, "postgres", "s", landed, tmp_dir).collect()}
    VersionedTable(spark, os.path.join(tmp_dir, "a")).commit(data["a"])  # a run that broke off before its mark
    assert run({"a": data["a"]}) == {"a": 3, "b": 0}
    assert run(data) == {"a": 3, "b": 5}
    assert run({}) == {"a": 3, "b": 5}
