import datetime as dt

import pytest

from bruteforce import fill_toast, merge, pg_customer_changes, read_rows
from conftest import data_dir
from tidewater.plans import postgres as pg

COLS = ["id", "first_name", "last_name", "email", "balance", "created_at",
        "is_active", "notes", "avatar", "prefs", "loyalty_tier", "_lsn"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def _expected_snapshot(base):
    snap = {}
    for r in read_rows(f"{base}/src_customers.parquet"):
        r = {k: _norm(v) for k, v in r.items()}
        r["loyalty_tier"] = None
        r["_lsn"] = None
        snap[r["id"]] = r
    return snap


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_replica_merge_matches_sequential_model(spark, scale):
    base = data_dir(scale)
    snap = _expected_snapshot(base)
    changes = fill_toast(pg_customer_changes(f"{base}/wal_messages.parquet"), snap)
    expected = merge(snap, changes)
    exp_rows = sorted((tuple(_norm(r.get(c)) for c in COLS) for r in expected.values()),
                      key=lambda t: tuple((x is None, str(x)) for x in t))
    got = _rows(pg.pg_replica_merge_job(spark, base), COLS)
    assert len(got) == len(exp_rows)
    assert got == exp_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_history_matches_sequential_model(spark, scale):
    base = data_dir(scale)
    snap = _expected_snapshot(base)
    changes = fill_toast(pg_customer_changes(f"{base}/wal_messages.parquet"), snap)
    cols = COLS[:-1] + ["_op", "_lsn", "_deleted_ts"]
    expected = [{**r, "_op": "S", "_deleted_ts": None} for r in snap.values()] + changes
    exp_rows = sorted((tuple(_norm(r.get(c)) for c in cols) for r in expected),
                      key=lambda t: tuple((x is None, str(x)) for x in t))
    got = _rows(pg.pg_change_history_job(spark, base), cols)
    assert got == exp_rows


def test_history_current_of_history_equals_merge(spark):
    """Reading the current state of the appended history gives the replica."""
    from pyspark.sql import functions as F

    from tidewater.operators.merge import history_current

    base = data_dir("sf0.001")
    hist = pg.pg_change_history_job(spark, base) \
        .withColumn("_load_id", F.lit(1)).withColumn("_row_id", F.lit(""))
    current = history_current(hist, ["id"]).select(*COLS)
    assert _rows(current, COLS) == _rows(pg.pg_replica_merge_job(spark, base), COLS)


def test_route_tables_writes_one_table_per_relation(spark, tmp_dir):
    import os

    from tidewater.sinks.tables import VersionedTable

    base = data_dir("sf0.001")
    wal = spark.read.parquet(os.path.join(base, "wal_messages.parquet"))
    summary = {(r.table_schema, r.table_name): r.mode
               for r in pg.route_tables(spark, wal, tmp_dir).collect()}
    assert summary[("inventory", "customers")] == "merge"
    customers = VersionedTable(spark, os.path.join(tmp_dir, "inventory.customers")).read()
    from pyspark.sql import functions as F
    changed = pg.wal_changes_job(spark, base).groupBy("id").agg(
        F.max_by("_op", "_lsn").alias("op")).where("op != 'D'")
    assert customers.count() == changed.count()
    for (schema, table), mode in summary.items():
        assert os.path.isdir(os.path.join(tmp_dir, f"{schema}.{table}"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delete_placeholders_fill_the_version_in_force(spark, scale):
    base = data_dir(scale)
    out = pg.delete_placeholders_job(spark, base)
    deletes = pg.wal_changes_job(spark, base).where("_op = 'D'")
    assert out.count() == deletes.count()
    base_cols = [c for c in COLS if c not in ("loyalty_tier", "_lsn")]
    nulls = " OR ".join(f"{c} IS NULL" for c in base_cols)
    assert out.where(nulls).count() == 0
    assert out.where("avatar != X'20' AND first_name = ''").count() == 0
    assert out.where("loyalty_tier IS NULL").count() + out.where("loyalty_tier = ''").count() \
        == out.count()
