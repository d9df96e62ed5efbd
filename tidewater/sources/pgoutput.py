"""Decoding captured ``pgoutput`` protocol v1 messages.

Each row of a captured log holds one binary message.  The fixed headers could
be cut with ``substring``, but tuples and column lists are variable-length
sequences that need a running offset, so decoding is a stateless Arrow-batched
``mapInArrow`` over the log's partitions: no shuffle, no ordering, and one
small parse per payload.  Everything after decoding is plain DataFrame work.

Layouts (integers big-endian, strings NUL-terminated UTF-8):

* ``B`` final LSN i64, commit time i64, xid u32
* ``C`` flags i8, commit LSN i64, end LSN i64, commit time i64
* ``R`` relation id u32, namespace, name, replica identity char, count i16,
  then per column: key flag i8, name, type OID u32, type modifier i32
* ``I`` relation id, ``N``, tuple
* ``U`` relation id, optionally ``K``/``O`` and the old tuple, ``N``, tuple
* ``D`` relation id, ``K``/``O``, tuple
* ``T`` relation count u32, options i8, relation ids u32 ...
* tuple: count i16, then per cell ``n`` (NULL), ``u`` (unchanged TOAST) or
  ``t`` + length i32 + text.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.positions import pg_epoch_to_timestamp

#: Message tags that are decoded into rows.
DECODED_TAGS = ("B", "C", "R", "I", "U", "D")
#: Message tags that are valid but carry nothing replication applies
#: (truncate, type, origin, stream start, logical message).
SKIPPED_TAGS = ("T", "Y", "O", "S", "M")

_CELL = pa.struct([("kind", pa.string()), ("value", pa.string())])
_RELCOL = pa.struct([("key", pa.bool_()), ("name", pa.string()),
                     ("type_oid", pa.int64()), ("type_modifier", pa.int32())])

#: Arrow schema of the raw decode.  ``commit_micros`` is the protocol time;
#: ``truncated_ids`` is set on ``T`` messages only.
RAW_ARROW_SCHEMA = pa.schema([
    ("seq", pa.int64()), ("lsn", pa.int64()), ("tag", pa.string()),
    ("xid", pa.int64()), ("final_lsn", pa.int64()), ("commit_lsn", pa.int64()),
    ("end_lsn", pa.int64()), ("commit_micros", pa.int64()),
    ("relation_id", pa.int64()), ("namespace", pa.string()),
    ("relation_name", pa.string()), ("replica_identity", pa.string()),
    ("rel_columns", pa.list_(_RELCOL)), ("old_kind", pa.string()),
    ("old_cells", pa.list_(_CELL)), ("new_cells", pa.list_(_CELL)),
    ("truncated_ids", pa.list_(pa.int64())),
])

RAW_SPARK_SCHEMA = (
    "seq bigint, lsn bigint, tag string, xid bigint, final_lsn bigint, "
    "commit_lsn bigint, end_lsn bigint, commit_micros bigint, "
    "relation_id bigint, namespace string, relation_name string, "
    "replica_identity string, "
    "rel_columns array<struct<key:boolean,name:string,type_oid:bigint,type_modifier:int>>, "
    "old_kind string, old_cells array<struct<kind:string,value:string>>, "
    "new_cells array<struct<kind:string,value:string>>, "
    "truncated_ids array<bigint>")

_FIELDS = [f.name for f in RAW_ARROW_SCHEMA]


class UnknownMessageError(ValueError):
    """A payload starts with a tag that protocol v1 does not define."""


def _cstr(buf: bytes, off: int) -> tuple[str, int]:
    end = buf.index(b"\x00", off)
    return buf[off:end].decode("utf-8", errors="replace"), end + 1


def _tuple(buf: bytes, off: int) -> tuple[list[dict], int]:
    (count,) = struct.unpack_from(">h", buf, off)
    off += 2
    cells = []
    for _ in range(count):
        kind = chr(buf[off])
        off += 1
        if kind in ("t", "b"):
            (length,) = struct.unpack_from(">i", buf, off)
            off += 4
            value = buf[off:off + length].decode("utf-8", errors="replace")
            off += length
            cells.append({"kind": "t", "value": value})
        elif kind in ("n", "u"):
            cells.append({"kind": kind, "value": None})
        else:
            raise UnknownMessageError(f"unknown tuple cell kind {kind!r}")
    return cells, off


def decode_message(seq: int, lsn: int, buf: bytes) -> dict:
    """Decode one payload into a dict keyed by ``RAW_ARROW_SCHEMA`` names."""
    row = dict.fromkeys(_FIELDS)
    row["seq"], row["lsn"] = seq, lsn
    tag = chr(buf[0]) if buf else ""
    row["tag"] = tag
    if tag == "B":
        row["final_lsn"], row["commit_micros"], row["xid"] = struct.unpack_from(">qqI", buf, 1)
    elif tag == "C":
        _, row["commit_lsn"], row["end_lsn"], row["commit_micros"] = struct.unpack_from(">bqqq", buf, 1)
    elif tag == "R":
        (row["relation_id"],) = struct.unpack_from(">I", buf, 1)
        row["namespace"], off = _cstr(buf, 5)
        row["relation_name"], off = _cstr(buf, off)
        row["replica_identity"] = chr(buf[off])
        (count,) = struct.unpack_from(">h", buf, off + 1)
        off += 3
        cols = []
        for _ in range(count):
            flag = buf[off]
            name, off = _cstr(buf, off + 1)
            oid, typmod = struct.unpack_from(">Ii", buf, off)
            off += 8
            cols.append({"key": bool(flag & 1), "name": name,
                         "type_oid": oid, "type_modifier": typmod})
        row["rel_columns"] = cols
    elif tag == "I":
        (row["relation_id"],) = struct.unpack_from(">I", buf, 1)
        row["new_cells"], _ = _tuple(buf, 6)
    elif tag == "U":
        (row["relation_id"],) = struct.unpack_from(">I", buf, 1)
        off = 5
        marker = chr(buf[off])
        if marker in ("K", "O"):
            row["old_kind"] = marker
            row["old_cells"], off = _tuple(buf, off + 1)
            marker = chr(buf[off])
        if marker != "N":
            raise UnknownMessageError(f"update without new tuple at seq {seq}")
        row["new_cells"], _ = _tuple(buf, off + 1)
    elif tag == "D":
        (row["relation_id"],) = struct.unpack_from(">I", buf, 1)
        row["old_kind"] = chr(buf[5])
        row["old_cells"], _ = _tuple(buf, 6)
    elif tag == "T":
        (count,) = struct.unpack_from(">I", buf, 1)
        row["truncated_ids"] = list(struct.unpack_from(f">{count}I", buf, 6))
    elif tag in SKIPPED_TAGS:
        pass
    else:
        raise UnknownMessageError(f"unknown message tag {tag!r} at seq {seq}")
    return row


def _decode_batches(batches):
    for batch in batches:
        seqs = batch.column("seq").to_pylist()
        lsns = batch.column("lsn").to_pylist()
        payloads = batch.column("payload").to_pylist()
        cols = {name: [] for name in _FIELDS}
        for seq, lsn, payload in zip(seqs, lsns, payloads):
            row = decode_message(seq, lsn, payload)
            for name in _FIELDS:
                cols[name].append(row[name])
        kept = [f for f in batch.schema if f.name not in ("seq", "lsn", "payload")]
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(cols[f.name], type=f.type) for f in RAW_ARROW_SCHEMA],
             *[batch.column(f.name) for f in kept]],
            schema=pa.schema([*RAW_ARROW_SCHEMA, *kept]))


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-bound Python step at least one partition per core.

    A log landed as many files already reads in many partitions and is left
    alone; a log that reads as a handful of partitions is spread round-robin
    so the decode does not run in one task.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the
        # plan as it is.
        return df
    if partitions < parallelism:
        return df.repartition(parallelism)
    return df


def decode_raw(messages: DataFrame) -> DataFrame:
    """Decode every message of a ``(seq, lsn, payload)`` log, all tags kept.

    Unknown tags fail the job.  ``commit_ts`` is derived JVM-side from the
    protocol time.
    """
    raw = spread(messages.select("seq", "lsn", "payload")).mapInArrow(
        _decode_batches, RAW_SPARK_SCHEMA)
    return raw.withColumn("commit_ts", pg_epoch_to_timestamp("commit_micros"))


def decode_shuffled(messages: DataFrame) -> DataFrame:
    """Decode the messages of a shuffled log in the partitions they are in.

    Columns besides seq, lsn and payload are kept; their names must differ from the decoded ones."""
    kept = "".join(f", `{name}` {kind}" for name, kind in messages.dtypes if name not in ("seq", "lsn", "payload"))
    return messages.mapInArrow(_decode_batches, RAW_SPARK_SCHEMA + kept)


DECODED_COLUMNS = [
    "seq", "lsn", "tag", "xid", "final_lsn", "commit_lsn", "end_lsn",
    "commit_ts", "relation_id", "namespace", "relation_name",
    "replica_identity", "rel_columns", "old_kind", "old_cells", "new_cells",
]


def wal_decode(messages: DataFrame) -> DataFrame:
    """Typed Begin, Commit, Relation, Insert, Update and Delete rows.

    One row per input message whose tag is one of ``B C R I U D`` (replayed
    deliveries included).  ``T Y O S M`` messages give no row; any other tag
    fails the job.
    """
    return decode_raw(messages).where(F.col("tag").isin(*DECODED_TAGS)) \
        .select(*DECODED_COLUMNS)


def skipped_message_counts(messages: DataFrame) -> DataFrame:
    """How many messages of each skipped tag the log holds (JVM-only scan)."""
    tag = F.decode(F.substring("payload", 1, 1), "UTF-8")
    return (messages.select(tag.alias("tag"))
            .where(F.col("tag").isin(*SKIPPED_TAGS))
            .groupBy("tag").count())
