"""Transactions of a captured Postgres log.

Begin and Commit messages have fixed layouts, so their fields are cut out
JVM-side with ``substring`` and ``conv``; only change tuples need the Python
decoder.  A change belongs to the nearest earlier Begin (which gives its xid
and commit time) and is committed by the first Commit after it.  Both lookups
use :func:`tidewater.operators.carry.carry_forward`, so no task ever holds the
whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.positions import pg_epoch_to_timestamp
from tidewater.operators.carry import carry_forward
from tidewater.sources.pgoutput import decode_shuffled

CHANGE_TAGS = ("I", "U", "D")

#: Default width of the ``seq`` ranges used to split the log for as-of
#: lookups: about 262,000 messages per range, so a 10**11-message log gives
#: a summary of some 400,000 rows.
SEQ_RANGE = 1 << 18


def message_tag(payload: str = "payload") -> Column:
    """The one-letter message tag, read JVM-side."""
    return F.decode(F.substring(F.col(payload), 1, 1), "UTF-8")


def _uint(payload: Column, pos: int, n: int) -> Column:
    return F.conv(F.hex(F.substring(payload, pos, n)), 16, 10).cast("long")


def _int64(payload: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(payload, pos, 8)), 16, -10).cast("long")


def message_headers(messages: DataFrame, *keep: str) -> DataFrame:
    """Fixed header fields of every message, without Python.

    Columns: seq, lsn, tag, xid, final_lsn, commit_lsn, end_lsn, commit_ts,
    relation_id.  Begin gives xid, final_lsn and commit_ts; Commit gives
    commit_lsn, end_lsn and commit_ts; Relation, Insert, Update and Delete
    give relation_id.  The columns in ``keep`` stay too.
    """
    p = F.col("payload")
    tag = F.col("tag")
    return (messages.select("seq", "lsn", "payload", message_tag().alias("tag"))
            .select(
                "seq", "lsn", "tag", *keep,
                F.when(tag == "B", _uint(p, 18, 4)).alias("xid"),
                F.when(tag == "B", _int64(p, 2)).alias("final_lsn"),
                F.when(tag == "C", _int64(p, 3)).alias("commit_lsn"),
                F.when(tag == "C", _int64(p, 11)).alias("end_lsn"),
                pg_epoch_to_timestamp(
                    F.when(tag == "B", _int64(p, 10))
                    .when(tag == "C", _int64(p, 19))).alias("commit_ts"),
                F.when(tag.isin("R", "I", "U", "D"), _uint(p, 2, 4))
                .alias("relation_id")))


def assign_transactions(log: DataFrame, width: int = SEQ_RANGE) -> DataFrame:
    """Give every row of a decoded log its Begin's xid and commit time and
    the commit LSN of the first Commit after it.

    ``log`` needs seq, tag, xid, commit_ts and commit_lsn (set on B and C
    rows).  Returns the rows with ``xid``, ``commit_ts`` and ``commit_lsn``
    replaced by the transaction's values (NULL where no Begin precedes or no
    Commit follows).
    """
    tag = F.col("tag")
    begin = F.when(tag == "B", F.struct(F.col("xid").alias("x"),
                                        F.col("commit_ts").alias("t")))
    out = carry_forward(log, "seq",
                        {"__begin": begin,
                         "__commit": F.when(tag == "C", F.col("commit_lsn"))},
                        width=width, directions={"__commit": True})
    return (out.withColumn("xid", F.col("__begin.x"))
            .withColumn("commit_ts", F.col("__begin.t"))
            .withColumn("commit_lsn", F.col("__commit"))
            .drop("__begin", "__commit"))


def wal_transactions(messages: DataFrame, width: int = SEQ_RANGE) -> DataFrame:
    """One row per I, U or D message (replays included) with its
    transaction: xid and commit_ts of the Begin before it, commit_lsn of the
    first Commit after it."""
    heads = message_headers(messages).where(F.col("tag").isin("B", "C", *CHANGE_TAGS))
    return (assign_transactions(heads, width)
            .where(F.col("tag").isin(*CHANGE_TAGS))
            .select("seq", "lsn", "tag", "xid", "commit_ts", "commit_lsn"))


def committed_changes(messages: DataFrame, max_seq: int,
                      width: int = SEQ_RANGE) -> DataFrame:
    """Cut the log at ``max_seq`` and release only whole transactions.

    A change with ``seq <= max_seq`` is released when the first Commit after
    its Begin also lies inside the cut; the rest waits for a later batch.
    """
    heads = (message_headers(messages)
             .where((F.col("seq") <= F.lit(max_seq))
                    & F.col("tag").isin("B", "C", *CHANGE_TAGS)))
    tx = assign_transactions(heads, width).where(F.col("tag").isin(*CHANGE_TAGS))
    released = F.col("commit_lsn").isNotNull()
    return tx.select("seq", "xid",
                     F.when(released, F.col("commit_lsn")).alias("commit_lsn"),
                     released.alias("released"))


def placed_changes(messages: DataFrame, width: int = SEQ_RANGE,
                   relation_ids: list[int] | None = None) -> DataFrame:
    """Change messages placed in their transactions, their payloads not decoded yet.

    With ``relation_ids`` only changes of those relations are kept (the id is
    read JVM-side from the header).  Columns: seq, lsn, payload, xid, commit_ts, commit_lsn.
    """
    tag = message_tag()
    wanted = tag.isin(*CHANGE_TAGS)
    if relation_ids is not None:
        wanted = wanted & _uint(F.col("payload"), 2, 4).isin(*relation_ids)
    log = message_headers(messages.where(tag.isin("B", "C") | wanted), "payload")
    return (assign_transactions(log, width).where(F.col("tag").isin(*CHANGE_TAGS))
            .select("seq", "lsn", "payload", "xid", "commit_ts", "commit_lsn"))


def decoded_changes(placed: DataFrame) -> DataFrame:
    """Decode what :func:`placed_changes` returned, each payload once.

    Columns: seq, lsn, tag, xid, commit_ts, commit_lsn, relation_id,
    old_kind, old_cells, new_cells.
    """
    of_transaction = {"xid": "__xid", "commit_ts": "__commit_ts", "commit_lsn": "__commit_lsn"}
    return decode_shuffled(placed.withColumnsRenamed(of_transaction)).select(
        "seq", "lsn", "tag", *[F.col(kept).alias(name) for name, kept in of_transaction.items()],
        "relation_id", "old_kind", "old_cells", "new_cells")


def distinct_by_lsn(df: DataFrame) -> DataFrame:
    """Keep one copy of every message delivered more than once.

    Replays carry the same lsn and payload under a new seq; the copy with the
    lowest seq is kept.  This is a hash aggregation on lsn, which spreads
    evenly because positions are nearly unique.
    """
    cols = [c for c in df.columns if c != "lsn"]
    return (df.groupBy("lsn")
            .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("__m"))
            .select("lsn", *[F.col(f"__m.{c}").alias(c) for c in cols])
            .select(*df.columns))
