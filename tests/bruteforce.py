"""Sequential, single-process models of the replication rules.

They walk a log in order with plain Python, the way a one-connection client
would, so the distributed jobs can be compared against an independent
implementation on small inputs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from tidewater.sources.pgoutput import decode_message


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def pg_value(text, spark_type: str):
    if text is None:
        return None
    if spark_type == "bigint":
        return int(text)
    if spark_type.startswith("decimal"):
        try:
            d = Decimal(text)
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
        scale = int(spark_type.split(",")[1].rstrip(")"))
        return d.quantize(Decimal(1).scaleb(-scale))
    if spark_type == "timestamp":
        if text in ("infinity", "-infinity"):
            return None
        t = text.replace(" ", "T")
        if t.endswith(("+00", "-00")) or (len(t) > 3 and t[-3] in "+-" and t[-2:].isdigit()):
            t = t + ":00"
        v = dt.datetime.fromisoformat(t)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if spark_type == "boolean":
        return {"t": True, "f": False}.get(text)
    if spark_type == "binary":
        return bytes.fromhex(text[2:]) if text.startswith("\\x") else None
    return text


CUSTOMER_TYPES = {"id": "bigint", "first_name": "string", "last_name": "string",
                  "email": "string", "balance": "decimal(10,2)",
                  "created_at": "timestamp", "is_active": "boolean", "notes": "string",
                  "avatar": "binary", "prefs": "string", "loyalty_tier": "string"}


def pg_customer_changes(wal_path: str, schema="inventory", table="customers", all_cells=False):
    """Committed, de-duplicated change records of one table, in log order.

    With ``all_cells`` one record per message, deletes with all that their old tuple holds.

    Each record: dict of typed values plus _op, _lsn, _commit_lsn,
    _deleted_ts and toasted (set of names)."""
    msgs = sorted(read_rows(wal_path), key=lambda r: r["seq"])
    dec = [decode_message(m["seq"], m["lsn"], m["payload"]) for m in msgs]
    next_commit = [None] * len(dec)
    nxt = None
    for i in range(len(dec) - 1, -1, -1):
        if dec[i]["tag"] == "C":
            nxt = dec[i]["commit_lsn"]
        next_commit[i] = nxt
    rel = {}
    begin = None
    seen = set()
    out = []
    for i, m in enumerate(dec):
        tag = m["tag"]
        if tag == "B":
            begin = m
        elif tag == "R":
            rel[m["relation_id"]] = m
        elif tag in "IUD":
            if next_commit[i] is None or m["lsn"] in seen:
                continue
            seen.add(m["lsn"])
            r = rel[m["relation_id"]]
            ns = r["namespace"] or "public"
            if (ns, r["relation_name"]) != (schema, table):
                continue
            names = [c["name"] for c in r["rel_columns"]]
            keys = [c["name"] for c in r["rel_columns"] if c["key"]]
            commit_ts = None
            if begin is not None:
                commit_ts = dt.datetime(2000, 1, 1) + dt.timedelta(microseconds=begin["commit_micros"])

            def image(cells):
                vals, toasted = {}, set()
                for n, c in zip(names, cells):
                    if c["kind"] == "u":
                        toasted.add(n)
                    else:
                        vals[n] = pg_value(c["value"], CUSTOMER_TYPES.get(n, "string"))
                return vals, toasted

            base = {"_lsn": m["lsn"], "_commit_lsn": next_commit[i]}
            if tag == "D":
                vals, _ = image(m["old_cells"])
                rec = vals if all_cells else {k: vals.get(k) for k in keys}
                out.append({**rec, **base, "_op": "D", "_deleted_ts": commit_ts, "toasted": set()})
                continue
            vals, toasted = image(m["new_cells"])
            out.append({**vals, **base, "_op": tag, "_deleted_ts": None, "toasted": toasted})
            if tag == "U" and m["old_cells"] is not None and not all_cells:
                old, _ = image(m["old_cells"])
                if any(old.get(k) != vals.get(k) for k in keys):
                    rec = {k: old.get(k) for k in keys}
                    out.append({**rec, **base, "_op": "D", "_deleted_ts": commit_ts,
                                "toasted": set()})
    return out


def fill_toast(changes: list[dict], snapshot: dict[int, dict]) -> list[dict]:
    """Fill unchanged cells from the latest earlier I/U of the same id that
    carried them, else the snapshot row."""
    by_lsn = sorted(changes, key=lambda c: c["_lsn"])
    last: dict[tuple, object] = {}
    filled = []
    for c in by_lsn:
        c = dict(c)
        c["filled"] = True
        for col in c["toasted"]:
            k = (c["id"], col)
            if k in last:
                c[col] = last[k]
            elif c["id"] in snapshot:
                c[col] = snapshot[c["id"]].get(col)
            else:
                c[col] = None
                c["filled"] = False
        if c["_op"] != "D":
            for col in CUSTOMER_TYPES:
                if col not in c["toasted"] and col in c:
                    last[(c["id"], col)] = c.get(col)
        filled.append(c)
    return filled


def merge(stored: dict[int, dict], changes: list[dict]) -> dict[int, dict]:
    """Highest position per id wins when above the stored row's position."""
    best: dict[int, dict] = {}
    for c in changes:
        b = best.get(c["id"])
        if b is None or (c["_lsn"], c.get("_ord", 0)) > (b["_lsn"], b.get("_ord", 0)):
            best[c["id"]] = c
    out = dict(stored)
    low = -(1 << 62)
    for k, c in best.items():
        s = out.get(k)
        if s is not None and (c["_lsn"] if c["_lsn"] is not None else low) <= \
                (s["_lsn"] if s["_lsn"] is not None else low):
            continue
        if c["_op"] == "D":
            out.pop(k, None)
        else:
            out[k] = c
    return out
