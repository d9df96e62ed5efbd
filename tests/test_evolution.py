"""Evolving tables against a walk through all batches in order."""

import json

import pytest

from conftest import data_dir
from tidewater.operators import evolution


def walked(batches):
    tables, out = {}, {}
    for b in sorted(batches, key=lambda b: b["batch_id"]):
        columns, rows = tables.setdefault(b["table_name"], ({}, []))
        bad = [c["name"] for c in b["columns"]
               if c["name"] in columns and evolution.widened(columns[c["name"]], c["type"]) is None]
        if not bad:
            for c in b["columns"]:
                columns[c["name"]] = evolution.widened(columns.get(c["name"], c["type"]), c["type"])
            rows += b["records"]
        out[b["batch_id"]] = (b["table_name"], not bad, bad, len(rows))
    return out, tables


def test_types_widen_only_within_their_kind():
    cases = {("smallint", "bigint"): "bigint", ("int", "smallint"): "int", ("float", "double"): "double", ("int", "double"): None,
             ("decimal(10,2)", "decimal(8,4)"): "decimal(12,4)", ("decimal(38,0)", "decimal(5,2)"): None,
             ("date", "timestamp"): None, ("int", "decimal(10,0)"): None, ("string", "string"): "string"}
    for (a, b), wider in cases.items():
        assert evolution.widened(a, b) == evolution.widened(b, a) == wider


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_equal_a_walk(spark, tmp_dir, scale):
    batches = spark.read.parquet(f"{data_dir(scale)}/load_batches.parquet")
    expected, tables = walked(batches.collect())
    found = evolution.load_batches(spark, batches, tmp_dir + "/lake").collect()
    assert {r["batch_id"]: (r["table_name"], r["loaded"], r["conflicts"], r["table_rows"]) for r in found} == expected
    assert len(found) == len(expected) and any(not r["loaded"] for r in found)
    for r in found:
        assert (r["error"] is None) == r["loaded"]
        assert r["loaded"] or all(name in r["error"] for name in (r["table_name"], *r["conflicts"]))
    name = max(tables, key=lambda t: len(tables[t][1]))
    table = evolution.evolved_table(spark, tmp_dir + "/lake", name)
    assert dict(table.dtypes) == tables[name][0] and table.count() == len(tables[name][1])


def test_a_refused_batch_leaves_no_trace(spark, tmp_dir):
    # Made-up batches; the fourth would also bring a new column.
    rows = [(1, "t", [("a", "int")], [{"a": "1"}]), (2, "t", [("a", "bigint"), ("b", "binary")], [{"a": "5000000000", "b": "00ff"}]),
            (4, "t", [("a", "date"), ("c", "int")], [{"a": "2024-01-01", "c": "1"}]), (5, "t", [("c", "date")], []),
            (6, "t", [("a", "date"), ("c", "int")], [{"a": "2024-01-01", "c": "1"}])]
    batches = spark.createDataFrame([(i, t, c, [json.dumps(r) for r in records]) for i, t, c, records in rows],
                                    "batch_id long, table_name string, columns array<struct<name: string, type: string>>, records array<string>")
    found = {r["batch_id"]: r for r in evolution.load_batches(spark, batches, tmp_dir + "/lake").collect()}
    assert [found[i]["conflicts"] for i in (1, 2, 4, 5, 6)] == [[], [], ["a"], [], ["a", "c"]]
    table = evolution.evolved_table(spark, tmp_dir + "/lake", "t")
    assert sorted(map(tuple, table.collect())) == [(1, None, None), (5_000_000_000, bytearray(b"\x00\xff"), None)]
