"""Moving a dataset to new shards with as few bytes moved as possible.

Which shard gives how many bytes to which is a minimum-cost flow from the sizes of the old
shards to the capacities of the new ones.  It is solved on the driver, as it has one node
for each shard.  The bytes are then cut from the shards: the rows of a shard lie on a line
in a pseudorandom order, and what goes to each new shard is a stretch of it.  A second flow
makes up for rows that lie across a cut, with the smallest rows of each shard.

A row's new shard follows from its old one, its size and a hash of its key, through a
table with a few cuts for each shard.  So texts are read once for their sizes and once
to be written, and move between tasks only once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.running import running_total
from tidewater.session import scratch_path

#: Bytes of a row beside its text, and bytes of text that a file of a shard holds.
ROW_BYTES = 16
FILE_BYTES = 64 << 20

#: A shard that is so near to the equal size, as a share of it, is left as it is.
SLACK = 0.001

#: A row's place on a shard's line has so many bits.  Rows of a size class come before
#: larger ones where the smallest rows are to move.
LINE_BITS = 55


def transfers(sizes: np.ndarray, capacities: np.ndarray, cost: np.ndarray | None = None) -> np.ndarray:
    """How many bytes each old shard (row) gives to each new one (column), at least cost.

    Moving a byte costs 1 and keeping it in the shard of the same number nothing, unless
    ``cost`` says otherwise.  The capacities must hold all sizes.  Bytes are sent along the
    cheapest path that is left, which may take back what was sent before, until none wait.
    """
    n, m = len(sizes), len(capacities)
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards cannot hold all rows")
    cost = 1.0 - np.eye(n, m) if cost is None else np.asarray(cost, float)
    waiting, room, flow = np.array(sizes, np.int64), np.array(capacities, np.int64), np.zeros((n, m), np.int64)
    while waiting.any():
        far_old, far_new = np.where(waiting > 0, 0.0, np.inf), np.full(m, np.inf)
        from_old, from_new = np.zeros(m, int), np.full(n, -1)
        while True:
            there = far_old[:, None] + cost
            best = there.min(0)
            nearer = best < far_new - 1e-9
            from_old[nearer], far_new[nearer] = there.argmin(0)[nearer], best[nearer]
            back = np.where(flow > 0, far_new - cost, np.inf)
            best = back.min(1)
            closer = best < far_old - 1e-9
            from_new[closer], far_old[closer] = back.argmin(1)[closer], best[closer]
            if not nearer.any() and not closer.any():
                break
        end = new = int(np.argmin(np.where(room > 0, far_new, np.inf)))
        path, amount = [], room[end]
        while True:
            old = int(from_old[new])
            path.append((old, new, 1))
            if from_new[old] < 0:
                break
            new = int(from_new[old])
            path.append((old, new, -1))
            amount = min(amount, flow[old, new])
        amount = min(amount, waiting[old])
        for a, b, sign in path:
            flow[a, b] += sign * amount
        waiting[old] -= amount
        room[end] -= amount
    return flow


def equal_capacities(sizes: dict[int, int], shards: int, slack: float) -> np.ndarray:
    """What each of ``shards`` new shards is to hold of the old ``sizes``: those within
    ``slack`` of an equal share what they have, the others equal parts of the rest."""
    total = sum(sizes.values())
    near = {i: n for i, n in sizes.items() if i < shards and abs(n * shards - total) <= slack * total}
    others = [i for i in range(shards) if i not in near]
    if not others and sum(near.values()) < total:  # rows of shards that are given up
        near, others = {}, list(range(shards))
    rest, found = total - sum(near.values()), np.zeros(shards, np.int64)
    found[list(near)] = list(near.values())
    found[others] = [rest * (k + 1) // len(others) - rest * k // len(others) for k in range(len(others))]
    return found


def _line(small_first: bool) -> Column:
    """Where on its shard's line a row lies."""
    place = F.shiftrightunsigned("key", 64 - LINE_BITS)
    # Eight size classes for every power of two: below 2^8 classes in all.
    size_class = F.least(F.lit(255), F.floor(8 * F.log2(F.col("size"))))
    return F.shiftleft(size_class.cast("long"), LINE_BITS) + place if small_first else place


def _moved(rows: DataFrame, cuts: DataFrame, small_first: bool) -> DataFrame:
    """``rows`` (shard, key, size) in the shards that ``cuts`` (of, cuts) sends them to."""
    passed = F.filter("cuts", lambda cut: cut["line"] <= _line(small_first))
    return rows.join(F.broadcast(cuts), F.col("shard") == F.col("of")).withColumn(
        "shard", F.element_at(passed, -1)["to"]).drop("of", "cuts")


def _cuts(rows: DataFrame, shards: int, slack: float, small_first: bool) -> tuple[DataFrame, set[int]]:
    """Where the line of each shard is cut: one row for each, with line and new shard of
    every stretch.  Also, the shards that rows leave or enter."""
    spark = rows.sparkSession
    found = {r["shard"]: r["size"] for r in rows.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    sizes = np.array([found.get(i, 0) for i in range(max([shards - 1, *found]) + 1)], np.int64)
    flow = transfers(sizes, equal_capacities(found, shards, slack))
    changed = {int(i) for pair in zip(*np.nonzero(flow)) if pair[0] != pair[1] for i in pair}
    stretches = []
    for old in found:
        start = 0
        # What stays lies behind what moves, so the smallest rows move if they lie in front.
        for new in sorted(np.flatnonzero(flow[old]).tolist(), key=lambda new: (new == old, new)):
            stretches.append((old, new, start, start := start + int(flow[old, new])))
    line = rows.select("shard", "size", _line(small_first).alias("line"))
    line = running_total(line, ["shard"], ["line"], "size", "before", part=F.shiftright("line", LINE_BITS - 8))
    schema = "of int, to int, start long, end long"
    middle = F.col("before") + F.col("size") / 2
    within = (F.col("shard") == F.col("of")) & (middle >= F.col("start")) & (middle < F.col("end"))
    first = line.join(F.broadcast(spark.createDataFrame(stretches, schema)), within).groupBy("of", "to").agg(
        F.min("line").alias("line")).collect()
    cuts: dict[int, list] = {}
    for r in sorted(first, key=lambda r: r["line"]):
        cuts.setdefault(r["of"], []).append((r["line"] if r["of"] in cuts else 0, r["to"]))
    return spark.createDataFrame(list(cuts.items()), "of int, cuts array<struct<line: long, to: int>>"), changed


def reshard(docs: DataFrame, shard: Column, shards: int, path: str, key: str = "doc_id", text: str = "text",
            only_changed: bool = False, slack: float = SLACK, file_bytes: int = FILE_BYTES) -> set[int]:
    """Write ``docs`` to ``path`` in ``shards`` shards whose sizes are near equal.

    ``shard`` tells the shard from 0 that a row lies in now, of which there may be more or
    fewer; it must not depend on the order of rows.  The size of a row is its UTF-8 text,
    none if null, and ``ROW_BYTES``.  ``path`` becomes a Parquet folder with a folder for
    each shard, made of files of about ``file_bytes``.  It has the columns shard, old_shard,
    slot (from 0 within the shard, without gaps), size and row (all columns of ``docs``).
    Returns the shards that rows left or entered; with ``only_changed``, no others are
    written, as their files can stay.  A shard within ``slack`` of the equal size stays.  Rows with the same key, or without one and with the
    same text, stay together if they lay in one shard.
    """
    of_key = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.concat(F.lit("text "), text), F.lit("")))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    rows = docs.select(F.struct(*docs.columns).alias("row"), shard.cast("int").alias("old_shard"),
                       of_key.alias("key"), size.alias("size")).withColumn("shard", F.col("old_shard"))
    store = scratch_path(docs.sparkSession, "sizes")
    rows.select("shard", "key", "size").write.parquet(store)
    sizes, changed = docs.sparkSession.read.parquet(store), set()
    for small_first in (False, True):
        cuts, moved = _cuts(sizes, shards, slack, small_first)
        sizes, rows = _moved(sizes, cuts, small_first), _moved(rows, cuts, small_first)
        changed |= moved
    if only_changed:
        rows = rows.where(F.col("shard").isin(changed))
    # Files hold ranges of keys, so a row's slot is that within its file and the rows of earlier files.
    total = sizes.agg(F.sum("size")).first()[0] or 0
    file = F.floor(F.shiftrightunsigned("key", 32) * max(1, round(total / shards / file_bytes)) / 2 ** 32).cast("int")
    earlier = Window.partitionBy("of").orderBy("in_file").rowsBetween(Window.unboundedPreceding, -1)
    counts = sizes.groupBy(F.col("shard").alias("of"), file.alias("in_file")).agg(F.count("*").alias("n")).select(
        "of", "in_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "file").orderBy(F.shiftrightunsigned("key", 1), "key", "size")) - 1
    placed = rows.withColumn("file", file).withColumn("slot", within).join(
        counts, (F.col("shard") == F.col("of")) & (F.col("file") == F.col("in_file")))
    placed.select("shard", "old_shard", (F.col("slot") + F.col("before")).alias("slot"), "size", "row").write.partitionBy(
        "shard").parquet(path)
    return changed


def file_number(name: Column, most: int) -> Column:
    """A shard from 0 to ``most - 1`` for the rows of a file, by the number that Spark put
    in its ``name``; 0 without one."""
    number = F.regexp_extract(name, r"part-(\d+)[^/]*$", 1).try_cast("long")
    return F.coalesce(number, F.lit(0)) % most
