from decimal import Decimal

import pytest

from tidewater.operators.merge import history_as_of, history_current, merge_changes, upsert
from tidewater.operators.schema import SchemaConflict, evolve

STORED = "id long, v string, _lsn long"
CHANGES = "id long, v string, _lsn long, _op string, _ord int"


def _merge(spark, stored, changes, **kw):
    s = spark.createDataFrame(stored, STORED)
    c = spark.createDataFrame(changes, CHANGES)
    out = merge_changes(s, c, ["id"], ["id", "v", "_lsn"], **kw)
    return sorted((tuple(r) for r in out.collect()), key=_order)


def _order(t):
    return tuple((x is None, str(x)) for x in t)


def test_merge_edge_cases(spark):
    stored = [(1, "a", None), (2, "b", 50), (3, "c", 10), (5, "e", None)]
    changes = [
        (9, None, 20, "D", 0),        # delete of an unknown key: nothing happens
        (1, "a2", 30, "U", 0),        # update of a snapshot row
        (2, "old", 40, "U", 0),       # older than the stored row: stored stays
        (3, None, 11, "D", 0),        # delete
        (3, "c3", 12, "I", 0),        # then reinsert at a higher position
        (4, "x", 60, "I", 0),         # two changes at one position:
        (4, "y", 60, "U", 1),         # the later row in the event wins
        (5, "e2", 70, "U", 0),        # a replayed change counts once
        (5, "e2", 70, "U", 0),
        (None, "n", 80, "I", 0),      # a NULL key is its own key
    ]
    assert _merge(spark, stored, changes) == sorted([
        (1, "a2", 30), (2, "b", 50), (3, "c3", 12), (4, "y", 60), (5, "e2", 70),
        (None, "n", 80)], key=_order)


def test_merge_is_idempotent_and_tombstones_block_older_changes(spark):
    stored = [(1, "a", None)]
    first = [(1, None, 20, "D", 0)]
    s1 = spark.createDataFrame(stored, STORED)
    c1 = spark.createDataFrame(first, CHANGES)
    t1 = merge_changes(s1, c1, ["id"], ["id", "v", "_lsn"], keep_tombstones=True)
    late = spark.createDataFrame([(1, "older", 15, "U", 0)], CHANGES)
    t2 = merge_changes(t1, late, ["id"], ["id", "v", "_lsn"], keep_tombstones=True)
    rows = t2.collect()
    assert len(rows) == 1 and rows[0]["_deleted"] and rows[0]["_lsn"] == 20
    again = merge_changes(t1, c1, ["id"], ["id", "v", "_lsn"], keep_tombstones=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, t1.collect()))


def test_keyless_tables_cannot_merge_or_upsert(spark):
    s = spark.createDataFrame([(1, "a", None)], STORED)
    c = spark.createDataFrame([(1, "b", 1, "U", 0)], CHANGES)
    with pytest.raises(ValueError):
        merge_changes(s, c, [], ["id", "v", "_lsn"])
    with pytest.raises(ValueError):
        upsert(s, c, [])


def test_history_current_and_as_of(spark):
    hist = spark.createDataFrame([
        (1, "s", None, None, 1, "r1"),
        (1, "u", 10, None, 2, "r2"),
        (1, "u", 10, None, 2, "r2"),       # an exact repeat does not matter
        (2, "s", None, None, 1, "r3"),
        (2, None, 20, "2026-01-01 00:00:00", 2, "r4"),
        (3, "late", 30, None, 3, "r5"),
    ], "id long, v string, _lsn long, _deleted_ts string, _load_id long, _row_id string")
    cur = sorted((r.id, r.v) for r in history_current(hist, ["id"]).collect())
    assert cur == [(1, "u"), (3, "late")]
    at15 = sorted((r.id, r.v) for r in history_as_of(hist, ["id"], 15).collect())
    assert at15 == [(1, "u"), (2, "s")]


def test_upsert_prefers_incoming_and_later_duplicates(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    incoming = spark.createDataFrame([(2, "b1"), (3, "c"), (2, "b2")], "id long, v string")
    out = sorted((r.id, r.v, r.source) for r in upsert(stored, incoming.coalesce(1), ["id"]).collect())
    assert out == [(1, "a", "stored"), (2, "b2", "incoming"), (3, "c", "incoming")]


def test_evolve_widens_and_names_conflicts(spark):
    stored = spark.createDataFrame([(1, Decimal("5.00"))], "id int, amount decimal(10,2)")
    incoming = spark.createDataFrame([(2, Decimal("7.0000"), "x")],
                                     "id long, amount decimal(12,4), tier string")
    out = evolve(stored, incoming, "shop.customers")
    assert [f.dataType.simpleString() for f in out.schema.fields] == \
        ["bigint", "decimal(12,4)", "string"]
    assert out.where("id = 1").first().tier is None
    bad = spark.createDataFrame([(3, True)], "id long, amount boolean")
    with pytest.raises(SchemaConflict, match="shop.customers.amount"):
        evolve(stored, bad, "shop.customers")
