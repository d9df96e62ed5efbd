"""Histories, totals and schema-wide replicas that streams keep, against the batch jobs."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tidewater.operators.merge import history_versions
from tidewater.plans import loads, mysql
from tidewater.sources.tables import read_table


def plain(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_match_a_walk_through_the_history(spark, scale):
    base = data_dir(scale)
    columns = loads.CUSTOMER_COLUMNS[1:]
    rows = defaultdict(dict)
    low = -1
    table = pq.read_table(f"{base}/customer_history.parquet").to_pylist()
    for r in sorted(table, key=lambda r: (low if r["_lsn"] is None else r["_lsn"], r["_load_id"], r["_row_id"])):
        rows[r["id"]][r["_lsn"]] = r
    want = set()
    for key, at in rows.items():
        walk, before = list(at.values()), None
        for r, following in zip(walk, [*walk[1:], None]):
            if r["_deleted_ts"] is None:
                changed = () if before is None or before["_deleted_ts"] else tuple(
                    c for c in columns if r[c] != before[c])
                want.add((key, r["email"], r["_lsn"], following and following["_lsn"], following is None, changed))
            before = r
    for width in (1 << 26, 1000):
        got = history_versions(read_table(spark, base, "customer_history"), "id", columns, width).collect()
        assert len(got) == len(want)
        assert {(r.id, r.email, r.valid_from, r.valid_to, r.is_current, tuple(r.changed_columns))
                for r in got} == want


def test_resume_set_extends_the_saved_one(spark, tmp_dir):
    def events(*numbers):
        return spark.createDataFrame([(f"A:{n}",) for n in numbers] + [("b:1",)], "gtid string")

    first = mysql.save_gtid_set(spark, events(4, 5, 5, 9), tmp_dir, "a:1-3:7,c:2")
    assert sorted(map(tuple, first.collect())) == [
        ("a", 1, 5, 2), ("a", 7, 7, 0), ("a", 9, 9, 1), ("b", 1, 1, 1), ("c", 2, 2, 0)]
    second = mysql.save_gtid_set(spark, events(6, 8), tmp_dir)
    assert sorted(map(tuple, second.collect())) == [("a", 1, 9, 2), ("b", 1, 1, 0), ("c", 2, 2, 0)]
    nothing = mysql.save_gtid_set(spark, events().limit(0), tmp_dir)
    assert {r.added for r in nothing.collect()} == {0}
