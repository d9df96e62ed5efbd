import datetime as dt
import json
import os
import struct
from decimal import Decimal

import pytest

from bruteforce import read_rows
from conftest import data_dir
from tidewater.functions.positions import binlog_position
from tidewater.plans import mysql


def test_binlog_position_example(spark):
    df = spark.createDataFrame([("binlog.000002", 100), ("mysql-bin.000001", 4294967295)],
                               "f string, p long")
    got = [r[0] for r in df.select(binlog_position("f", "p")).collect()]
    assert got == [8589934692, (1 << 32) + 4294967295]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_schema_versions_match_sequential_walk(spark, scale):
    base = data_dir(scale)
    events = {}
    for e in read_rows(os.path.join(base, "binlog_rows.parquet")):
        events.setdefault((e["log_file"], e["log_pos"]), e)
    ordered = sorted(events.values(),
                     key=lambda e: ((int(e["log_file"].rsplit(".", 1)[1]) << 32) | e["log_pos"]))
    last, starts = {}, {}
    for e in ordered:
        key = (e["schema"], e["table"])
        sig = [(c["name"], c["type"]) for c in e["columns"]]
        if last.get(key) != sig:
            pos = (int(e["log_file"].rsplit(".", 1)[1]) << 32) | e["log_pos"]
            starts.setdefault(key, []).append((pos, [n for n, _ in sig]))
        last[key] = sig
    want = []
    for key, vs in starts.items():
        for i, (pos, names) in enumerate(vs):
            nxt = vs[i + 1][0] if i + 1 < len(vs) else None
            want.append((*key, i + 1, tuple(names), pos, nxt))
    got = [(r.schema, r.table, r.version, tuple(r.column_names), r.valid_from, r.valid_to)
           for r in mysql.binlog_schema_versions_job(spark, base).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_history_rows_per_operation(spark, scale):
    base = data_dir(scale)
    events = {}
    for e in read_rows(os.path.join(base, "binlog_rows.parquet")):
        events.setdefault((e["log_file"], e["log_pos"]), e)
    want = {}
    for e in events.values():
        if (e["schema"], e["table"]) != ("shop", "customers"):
            continue
        op = {"write": "I", "update": "U", "delete": "D"}[e["kind"]]
        for r in e["rows"]:
            want[op] = want.get(op, 0) + 1
            if e["kind"] == "update" and r["before"] is not None and \
                    dict(r["before"]).get("id") != dict(r["after"]).get("id"):
                want["D"] = want.get("D", 0) + 1
    hist = mysql.mysql_change_history_job(spark, base)
    got = {r["_op"]: r["count"] for r in hist.groupBy("_op").count().collect()}
    assert got == want
    deletes = hist.where("_op = 'D'")
    assert deletes.where("_deleted_ts IS NULL").count() == 0
    assert hist.where("_op != 'D' AND _deleted_ts IS NOT NULL").count() == 0
