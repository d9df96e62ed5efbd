"""A minimal ``pgoutput`` v1 encoder for building test logs by hand."""

from __future__ import annotations

import struct

EPOCH_2000_MICROS = 946_684_800_000_000


def _s(text: str) -> bytes:
    return text.encode() + b"\x00"


def begin(final_lsn: int, micros: int, xid: int) -> bytes:
    return b"B" + struct.pack(">qqI", final_lsn, micros, xid)


def commit(commit_lsn: int, end_lsn: int, micros: int) -> bytes:
    return b"C" + struct.pack(">bqqq", 0, commit_lsn, end_lsn, micros)


def relation(relid: int, namespace: str, name: str, columns, identity: str = "d") -> bytes:
    """``columns``: (name, type_oid, type_modifier, is_key) tuples."""
    out = b"R" + struct.pack(">I", relid) + _s(namespace) + _s(name) + identity.encode()
    out += struct.pack(">h", len(columns))
    for col, oid, mod, key in columns:
        out += struct.pack(">b", 1 if key else 0) + _s(col) + struct.pack(">Ii", oid, mod)
    return out


def tuple_data(cells) -> bytes:
    """``cells``: text values, None for NULL, or ``...`` for unchanged TOAST."""
    out = struct.pack(">h", len(cells))
    for c in cells:
        if c is None:
            out += b"n"
        elif c is ...:
            out += b"u"
        else:
            raw = c.encode()
            out += b"t" + struct.pack(">i", len(raw)) + raw
    return out


def insert(relid: int, cells) -> bytes:
    return b"I" + struct.pack(">I", relid) + b"N" + tuple_data(cells)


def update(relid: int, cells, old=None, old_kind: str = "K") -> bytes:
    out = b"U" + struct.pack(">I", relid)
    if old is not None:
        out += old_kind.encode() + tuple_data(old)
    return out + b"N" + tuple_data(cells)


def delete(relid: int, old, old_kind: str = "K") -> bytes:
    return b"D" + struct.pack(">I", relid) + old_kind.encode() + tuple_data(old)


def truncate(relids) -> bytes:
    return b"T" + struct.pack(">Ib", len(relids), 0) + b"".join(struct.pack(">I", r) for r in relids)


class LogBuilder:
    """Appends messages with increasing seq and lsn."""

    def __init__(self, start_lsn: int = 1000):
        self.rows: list[tuple[int, int, bytes]] = []
        self.lsn = start_lsn

    def add(self, payload: bytes, lsn: int | None = None) -> int:
        if lsn is None:
            self.lsn += 10
            lsn = self.lsn
        self.rows.append((len(self.rows), lsn, payload))
        return lsn

    def transaction(self, xid: int, micros: int, *changes: bytes) -> int:
        self.add(begin(0, micros, xid))
        for c in changes:
            self.add(c)
        self.lsn += 10
        return self.add(commit(self.lsn, self.lsn + 5, micros), lsn=self.lsn)

    def frame(self, spark):
        return spark.createDataFrame(self.rows, "seq bigint, lsn bigint, payload binary")
