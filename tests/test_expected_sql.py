"""Queries whose result plain SQL can state, checked against DuckDB."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from conftest import data_dir
from tidewater.plans import github, loads, monitoring, mysql, postgres

CASES = [
    (mysql.binlog_lsn_job, mysql.BINLOG_POSITIONS_SQL),
    (mysql.filter_tables_job, mysql.SHOP_TABLES_BY_GLOB_SQL),
    (mysql.binlog_column_types_job, mysql.BINLOG_COLUMN_TYPES_SQL),
    (loads.load_append_job, loads.APPENDED_ROWS_SQL),
    (loads.load_replace_job, loads.REPLACED_ROWS_SQL),
    (loads.load_upsert_job, loads.UPSERTED_ROWS_SQL),
    (loads.history_current_job, loads.CURRENT_STATE_SQL),
    (loads.history_compact_job, loads.COMPACTED_HISTORY_SQL),
    (loads.history_resync_job, loads.RESYNC_SQL),
    (loads.load_lineage_job, loads.ROW_LINEAGE_SQL),
    (loads.reconcile_replica_job, loads.RECONCILIATION_SQL),
    (postgres.lsn_text_job, postgres.LSN_TEXT_SQL),
    (github.api_page_quarantine_job, github.UNUSABLE_PAGES_SQL),
    (monitoring.wal_skipped_messages_job, monitoring.SKIPPED_MESSAGES_SQL),
    (monitoring.reconcile_summary_job, monitoring.RECONCILE_SUMMARY_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    return tuple((x is None, str(x)) for x in t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    base = data_dir(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
    df = job(spark, base)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
