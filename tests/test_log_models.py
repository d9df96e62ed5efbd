"""Postgres log jobs compared with a sequential walk over the decoded log."""

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tidewater.plans import postgres as pg
from tidewater.sources.pgoutput import decode_message


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_log_jobs_match_sequential_walk(spark, scale):
    base = data_dir(scale)
    rows = sorted(pq.read_table(f"{base}/wal_messages.parquet").to_pylist(), key=lambda r: r["seq"])
    dec = [decode_message(r["seq"], r["lsn"], r["payload"]) for r in rows]
    seqs = [d["seq"] for d in dec]
    med = sorted(seqs)[(len(seqs) - 1) // 2]
    # committed_changes
    exp = {}
    last_b = None
    for i, d in enumerate(dec):
        if d["seq"] > med: break
        if d["tag"] == "B": last_b = d
        if d["tag"] in "IUD":
            c = next((x for x in dec[i + 1:] if x["tag"] == "C"), None)
            rel = c is not None and c["seq"] <= med
            exp[d["seq"]] = (last_b["xid"] if last_b else None, c["commit_lsn"] if rel else None, rel)
    got = {r.seq: (r.xid, r.commit_lsn, r.released) for r in pg.committed_changes_job(spark, base).collect()}
    assert got == exp
    # wal_scan
    first_c = next(d["commit_lsn"] for d in dec if d["tag"] == "C")
    end = max(d["lsn"] for d in dec)
    exp = {}
    for i, d in enumerate(dec):
        if d["tag"] in "IUD":
            c = next((x["commit_lsn"] for x in dec[i + 1:] if x["tag"] == "C"), None)
            if c is not None and first_c < c <= end and d["lsn"] not in exp:
                exp[d["lsn"]] = (d["seq"], c, d["tag"], d["relation_id"])
    got = {r.lsn: (r.seq, r.commit_lsn, r.tag, r.relation_id) for r in pg.wal_scan_job(spark, base).collect()}
    assert got == exp
    # schema versions
    cur = {}; vers = []
    for d in dec:
        if d["tag"] == "R":
            cols = [(c["name"], c["type_oid"], c["type_modifier"], c["key"]) for c in d["rel_columns"]]
            if cur.get(d["relation_id"]) != cols:
                cur[d["relation_id"]] = cols
                vers.append((d["relation_id"], d["seq"], tuple(c[0] for c in cols)))
    got = sorted((r.relation_id, r.valid_from_seq, tuple(r.column_names)) for r in pg.schema_versions_job(spark, base).collect())
    assert got == sorted(vers)
    # bind
    rel = {}; exp = {}
    for d in dec:
        if d["tag"] == "R": rel[d["relation_id"]] = d
        if d["tag"] in "IUD":
            r = rel[d["relation_id"]]; names = [c["name"] for c in r["rel_columns"]]
            cells = d["old_cells"] if d["tag"] == "D" else d["new_cells"]
            vals = {n: c["value"] for n, c in zip(names, cells) if c["kind"] != "u"}
            exp[d["seq"]] = (r["namespace"] or "public", r["relation_name"], vals)
    got = {r.seq: (r.table_schema, r.table_name, dict(r["values"])) for r in pg.wal_bind_schema_job(spark, base).collect()}
    assert got == exp
    # truncates
    rel = {}; tr = {}; seen = set()
    for d in dec:
        if d["tag"] == "R": rel[d["relation_id"]] = d
        if d["tag"] == "T" and d["lsn"] not in seen:
            seen.add(d["lsn"])
            for rid in d["truncated_ids"]:
                r = rel.get(rid)
                name = ((r["namespace"] or "public"), r["relation_name"]) if r else (None, None)
                n = tr.get(rid, (name, 0))[1]
                tr[rid] = (name, n + 1)
    got = {r.relation_id: ((r.table_schema, r.table_name), r.truncates) for r in pg.truncate_report_job(spark, base).collect()}
    assert got == tr
