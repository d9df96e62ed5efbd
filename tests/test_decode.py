import struct

import pytest

from tidewater.operators.changes import bound_log
from tidewater.sources.pgoutput import UnknownMessageError, decode_message, wal_decode, skipped_message_counts

import pgwire as w

# Byte strings written out by hand from the protocol layouts.
BEGIN = b"B" + bytes.fromhex("0000000100000000") + bytes.fromhex("0000000000000000") \
    + bytes.fromhex("FFFFFFFE")
COMMIT = b"C" + b"\x00" + bytes.fromhex("00000000000000FF") + bytes.fromhex("0000000000000100") \
    + bytes.fromhex("000000000000000A")
RELATION = (b"R" + bytes.fromhex("80000001") + b"\x00" + b"t\x00" + b"f"
            + bytes.fromhex("0002")
            + b"\x01" + b"id\x00" + bytes.fromhex("00000014") + bytes.fromhex("FFFFFFFF")
            + b"\x00" + b"amt\x00" + bytes.fromhex("000006A4") + bytes.fromhex("000A0006"))
UPDATE = (b"U" + bytes.fromhex("80000001") + b"K" + bytes.fromhex("0002") + b"t"
          + bytes.fromhex("00000001") + b"1" + b"n"
          + b"N" + bytes.fromhex("0002") + b"t" + bytes.fromhex("00000001") + b"2" + b"u")
DELETE = b"D" + bytes.fromhex("00000005") + b"O" + bytes.fromhex("0001") + b"t" \
    + bytes.fromhex("00000003") + "é1".encode()


def test_begin_and_commit_fields():
    b = decode_message(1, 10, BEGIN)
    assert (b["tag"], b["final_lsn"], b["commit_micros"], b["xid"]) == ("B", 1 << 32, 0, 4294967294)
    c = decode_message(2, 11, COMMIT)
    assert (c["commit_lsn"], c["end_lsn"], c["commit_micros"]) == (255, 256, 10)


def test_relation_reads_unsigned_id_and_signed_modifier():
    r = decode_message(3, 12, RELATION)
    assert r["relation_id"] == 0x80000001
    assert r["namespace"] == "" and r["relation_name"] == "t" and r["replica_identity"] == "f"
    assert r["rel_columns"] == [
        {"key": True, "name": "id", "type_oid": 20, "type_modifier": -1},
        {"key": False, "name": "amt", "type_oid": 1700, "type_modifier": 655366}]


def test_update_with_old_key_and_unchanged_cell():
    u = decode_message(4, 13, UPDATE)
    assert u["old_kind"] == "K"
    assert u["old_cells"] == [{"kind": "t", "value": "1"}, {"kind": "n", "value": None}]
    assert u["new_cells"] == [{"kind": "t", "value": "2"}, {"kind": "u", "value": None}]


def test_delete_with_full_old_row_and_multibyte_text():
    d = decode_message(5, 14, DELETE)
    assert d["old_kind"] == "O" and d["old_cells"] == [{"kind": "t", "value": "é1"}]


def test_truncate_lists_relations():
    t = decode_message(6, 15, b"T" + struct.pack(">Ib", 2, 0) + struct.pack(">II", 7, 9))
    assert t["truncated_ids"] == [7, 9]


def test_unknown_tag_fails():
    with pytest.raises(UnknownMessageError):
        decode_message(7, 16, b"Z\x00")


def test_wal_decode_keeps_replays_skips_other_tags_and_fails_on_unknown(spark):
    rows = [(0, 10, BEGIN), (1, 11, RELATION), (2, 12, UPDATE), (3, 13, COMMIT),
            (4, 10, BEGIN), (5, 14, b"O" + b"\x00" * 9), (6, 15, b"T" + struct.pack(">Ib", 0, 0))]
    df = spark.createDataFrame(rows, "seq bigint, lsn bigint, payload binary")
    out = {r.seq: r for r in wal_decode(df).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4]
    assert out[3].commit_ts.year == 2000
    counts = {r.tag: r["count"] for r in skipped_message_counts(df).collect()}
    assert counts == {"O": 1, "T": 1}
    bad = spark.createDataFrame([(9, 1, b"Q")], "seq bigint, lsn bigint, payload binary")
    with pytest.raises(Exception, match="unknown message tag"):
        wal_decode(bad).collect()


def test_a_log_is_decoded_once_for_the_wanted_tables(spark):
    log = w.LogBuilder()
    for relid, name in enumerate(["customers", "orders", "audit"]):
        log.add(w.relation(relid, "inventory", name, [("id", 20, -1, 1)]))
    broken = w.insert(2, ["3"])[:8] + b"?"  # made up: no such kind of cell
    log.transaction(7, 0, w.insert(0, ["1"]), w.insert(1, ["2"]), broken)
    wanted = [("inventory", "customers"), ("inventory", "orders")]
    changes = bound_log(log.frame(spark), table=wanted, late_relations=True).changes
    assert sorted((r.table_name, r["values"]["id"], r.xid) for r in changes.collect()) == [
        ("customers", "1", 7), ("orders", "2", 7)]
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
