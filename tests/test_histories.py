"""Histories that change their mode, are compacted, resynchronised or joined, against plain models."""

import datetime as dt

import pytest

import pgwire as w
from bruteforce import CUSTOMER_TYPES, fill_toast, pg_customer_changes, pg_value, read_rows
from conftest import data_dir
from tidewater.plans import loads, postgres
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.pgoutput import decode_message


def plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return bytes(value) if isinstance(value, bytearray) else value


def listed(rows, columns):
    return sorted((tuple(plain(r[c]) for c in columns) for r in rows), key=str)


def snapshot(base):
    return {r["id"]: {**r, "loyalty_tier": None, "_lsn": None, "_deleted_ts": None}
            for r in read_rows(f"{base}/src_customers.parquet")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_that_switch_modes_match_a_sequential_model(spark, scale):
    base = data_dir(scale)
    held = snapshot(base)
    changes = fill_toast(pg_customer_changes(f"{base}/wal_messages.parquet"), held)
    commits = [m["commit_lsn"] for m in (decode_message(r["seq"], r["lsn"], r["payload"]) for r in
                                         read_rows(f"{base}/wal_messages.parquet")) if m["tag"] == "C"]
    third, rows, start = (max(commits) - min(commits)) // 3, list(held.values()), -1
    for mode, end in (("history", min(commits) + third), ("merge", min(commits) + 2 * third), ("history", max(commits))):
        new = [c for c in changes if start < c["_commit_lsn"] <= end]
        if mode == "merge":
            last = {}
            for c in sorted(new, key=lambda c: c["_lsn"]):
                last[c["id"]] = c
            rows = [r for r in rows if r["id"] not in last]
            new = [c for c in last.values() if c["_op"] != "D"]
        rows, start = rows + new, end
    columns = [*CUSTOMER_TYPES, "_lsn", "_deleted_ts"]
    got = postgres.pg_mode_switch_job(spark, base)
    assert got.columns == columns
    assert listed(got.collect(), columns) == listed([{c: r.get(c) for c in columns} for r in rows], columns)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_orders_keep_the_customer_of_their_moment(spark, scale):
    base = data_dir(scale)
    first = snapshot(base)
    customers = {}
    for c in fill_toast(pg_customer_changes(f"{base}/wal_messages.parquet"), first):
        customers.setdefault(c["id"], []).append(c)
    want = []
    for o in pg_customer_changes(f"{base}/wal_messages.parquet", table="orders", all_cells=True):
        number = pg_value(o.get("customer_id"), "bigint")
        now = first.get(number)
        for c in customers.get(number, []):
            if c["_lsn"] < o["_lsn"]:
                now = None if c["_op"] == "D" else c
        now = None if number is None else now
        want.append((o["_lsn"], o["_op"], pg_value(str(o["id"]), "bigint"), number, o.get("status"),
                     pg_value(o.get("amount"), "decimal(12,2)"), now is not None,
                     now and now.get("email"), now and now.get("loyalty_tier")))
    got = [tuple(r) for r in postgres.order_customer_history_job(spark, base).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_order_history_only_grows(spark, tmp_dir):
    log = w.LogBuilder()
    log.add(w.relation(1, "inventory", "customers", [("id", 20, -1, True), ("email", 25, -1, False)]))
    log.add(w.relation(2, "inventory", "orders", [("id", 20, -1, True), ("customer_id", 20, -1, False)]))
    log.transaction(1, 0, w.insert(2, ["7", "1"]), w.update(1, ["1", "new"]), w.update(2, ["7", "1"]))
    customers = spark.createDataFrame([(1, "old")], "id long, email string")
    run = lambda: [(r.op, r.customer_found, r.email) for r in
                   postgres.keep_order_history(spark, log.frame(spark), customers, tmp_dir).orderBy("lsn").collect()]
    assert run() == run() == [("I", True, "old"), ("U", True, "new")]
    log.transaction(2, 0, w.delete(1, ["1", None]), w.delete(2, ["7", "1"]), w.insert(2, ["8", None]))
    assert run() == [("I", True, "old"), ("U", True, "new"), ("D", False, None), ("I", False, None)]
    assert VersionedTable(spark, tmp_dir).versions() == [1, 2]


SHAPE = "id long, email string, _lsn long, _deleted_ts timestamp, _load_id long, _row_id string"
GONE = dt.datetime(2024, 1, 1)


def test_a_compacted_history_replaces_its_parts_and_grows_again(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir)
    add = lambda position, *rows: table.commit(spark.createDataFrame(rows, SHAPE), position=position)
    add(5, (1, "a", None, None, 1, "a"), (1, "b", 5, None, 1, "b"), (2, "x", 3, None, 1, "c"), (2, None, 4, GONE, 1, "d"))
    add(9, (1, "c", 8, None, 2, "e"), (1, "c", 8, None, 3, "e"), (3, None, 9, GONE, 2, "f"))
    rows = lambda df: sorted((r.id, r.email, r._lsn, r._load_id) for r in df.collect())
    small = [(1, "b", 5, 1), (1, "c", 8, 3), (3, None, 9, 2)]
    for _ in range(2):
        assert rows(loads.compact_history(table, 7)) == small and table.position() == 9
    add(12, (4, "n", 12, None, 4, "g"))
    assert rows(table.read_through(table.current_version())) == [*small, (4, "n", 12, 4)]
    assert rows(loads.compact_history(table, None)) == [(1, "c", 8, 3), (4, "n", 12, 4)]


def test_a_resynchronised_history_shows_the_snapshot(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir)
    table.commit(spark.createDataFrame([(1, "a", 5, None, 1, "a"), (2, None, 6, None, 1, "b"), (3, "c", 7, None, 1, "c"),
                                        (4, "d", 8, GONE, 1, "d")], SHAPE), position=8)
    fresh = spark.createDataFrame([(1, "A"), (2, None), (4, "d"), (5, None)], "id long, email string")
    taken = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for _ in range(2):
        history = loads.resync_history(table, fresh, "t", 20, taken, ["email"])
        assert sorted(tuple(r) for r in loads.history_current(history, ["id"]).select("id", "email").collect()) \
            == sorted(tuple(r) for r in fresh.collect())
        assert sorted(r.id for r in history.where("_lsn = 20").collect()) == [1, 3, 4, 5] and table.position() == 20


def test_an_unknown_mode_is_refused(spark, tmp_dir):
    with pytest.raises(ValueError, match="unknown mode"):
        postgres.replicate_in_mode(VersionedTable(spark, tmp_dir), spark.range(1), ["id"], "upsert", 1)
