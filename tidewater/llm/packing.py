"""Packing documents into training sequences of a fixed capacity.

The packing is planned on the number of pieces of each length, which is all
that matters and never more than ``capacity`` numbers, and is then applied to
the pieces by their rank within their length.

The plan follows linear grouping.  Large lengths are dealt to groups of equal
cardinality and rounded up to the longest of their group.  For these few sizes
the fullest configuration is sought again and again and used as often as the
pieces last.  Real lengths then take the places of the rounded ones, and the
small pieces go where they fit best.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.encoding import TextEncoder
from tidewater.llm.running import running_total
from tidewater.llm.texts import slices, utf8

#: Groups that large lengths are rounded within.
GROUPS = 64

#: Shares of the capacity up to which a length is small; the best is taken.
SMALL = (1 / 4, 1 / 3, 1 / 2)


class Placement(NamedTuple):
    """Pieces ``rank``, ``rank + 1``, ... of a length go to sequences
    ``sequence``, ``sequence + 1``, ..., each at ``offset``."""

    length: int
    rank: int
    sequence: int
    offset: int


class _Plan:
    """Open sequences in runs of equal fill, by the room that is left."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = dict(counts), capacity
        self.used: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.placements: list[Placement] = []
        self.sequences = 0

    def new(self, n: int) -> tuple[int, int]:
        self.sequences += n
        return self.sequences - n, n

    def put(self, length: int, run: tuple[int, int], room: int) -> tuple[int, int]:
        """Put a piece into each sequence of ``run`` and return the run's
        sequences that got none because the pieces ran out."""
        first, n = run
        k = min(n, self.left[length])
        self.placements.append(Placement(length, self.used[length], first, self.capacity - room))
        self.used[length] += k
        self.left[length] -= k
        self.open[room - length].append((first, k))
        return first + k, n - k

    def best_fit(self, length: int) -> None:
        """Place all pieces of a length, fullest sequences first."""
        for room in range(length, self.capacity + 1):
            while self.left[length] and self.open[room]:
                rest = self.put(length, self.open[room].pop(), room)
                if rest[1]:
                    self.open[room].append(rest)
        while self.left[length]:
            per = self.capacity // length
            run = self.new(-(-self.left[length] // per))
            room = self.capacity
            while self.left[length] and room >= length:
                rest = self.put(length, run, room)
                if rest[1]:
                    self.open[room].append(rest)
                run = self.open[room - length].pop()
                room -= length
            self.open[room].append(run)


def _fullest(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How often each size stands in the fullest configuration that
    the counts allow."""
    last = np.full(capacity + 1, -1)  # the size that reached this fill first
    last[0] = len(sizes)
    for k, (size, count) in enumerate(zip(sizes, counts)):
        before = last >= 0
        for _ in range(min(count, capacity // size)):
            reached = np.flatnonzero(before[:capacity + 1 - size]) + size
            reached = reached[last[reached] < 0]
            if not len(reached):
                break
            last[reached] = k
            before = np.zeros(capacity + 1, bool)
            before[reached] = True
    fill, times = int(np.flatnonzero(last >= 0)[-1]), [0] * len(sizes)
    while fill:
        times[last[fill]] += 1
        fill -= sizes[last[fill]]
    return times


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS,
         small: tuple[float, ...] = SMALL) -> list[Placement]:
    """Where the pieces go, given how many there are of each length."""
    plans = [_plan(counts, capacity, groups, share) for share in small]
    return min(plans, key=lambda p: p.sequences).placements


def _plan(counts: dict[int, int], capacity: int, groups: int, small: float) -> _Plan:
    out = _Plan(counts, capacity)
    large = sorted((n for n, c in counts.items() if c and n > capacity * small), reverse=True)
    each = max(1, -(-sum(counts[n] for n in large) // groups))
    members: list[dict[int, int]] = []
    room = 0
    for n in large:  # a length that fills several groups is cut at their bounds
        rest = counts[n]
        while rest:
            if not room:
                members.append({})
                room = each
            members[-1][n] = take = min(rest, room)
            rest, room = rest - take, room - take
    sizes = [max(m) for m in members]
    left = [sum(m.values()) for m in members]
    while any(left):
        times = _fullest(sizes, left, capacity)
        n = min(c // t for c, t in zip(left, times) if t)
        runs = [(*out.new(n), capacity)]
        for k, t in enumerate(times):
            left[k] -= n * t
            for _ in range(t):
                runs = _substitute(out, members[k], runs)
        for first, m, rest in runs:
            out.open[rest].append((first, m))
    for length in sorted((n for n in counts if out.left[n]), reverse=True):
        out.best_fit(length)
    return out


def _substitute(out: _Plan, members: dict[int, int], runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Give every sequence of ``runs`` (first, number, room) a real piece of a
    group: the longest pieces go where there is most room."""
    done = []
    for first, n, room in sorted(runs, key=lambda r: -r[2]):
        while n:
            length = max(members)
            k = min(n, members[length])
            out.placements.append(Placement(length, out.used[length], first, out.capacity - room))
            out.used[length] += k
            out.left[length] -= k
            members[length] -= k
            if not members[length]:
                del members[length]
            done.append((first, k, room - length))
            first, n = first + k, n - k
    return done


def _shrunk(ids: bytes, codec: pa.Codec) -> bytes:
    """Ids compressed: the first bytes of all, then the second.  The upper ones are mostly zero."""
    return codec.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, shrink: bool = False) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) in pieces of at most ``capacity``.

    A document is its text's ids and ``end_id``.  One that is longer is cut into
    full pieces, the first of which may be shorter.  Null texts are empty.
    Returns row (a number for each row of ``docs``, as a doc_id may come up again),
    doc_id, piece, start, length, ids_crc32 and ids (little-endian unsigned 32-bit;
    compressed for ``sequences`` if ``shrink`` says so).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer_path, plain=False), np.array([end_id], "<u4").tobytes()
        codec = pa.Codec("zstd", 1)
        for batch in slices(batches):
            rows = []
            for row, doc_id, ids in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), encoder.encode(utf8(batch["text"]))):
                ids += end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((row, doc_id, piece, a, b - a, zlib.crc32(part), _shrunk(part, codec) if shrink else part))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["row", "doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "row long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence.

    ``packed`` is what ``pack`` returns for the shrunk pieces of ``token_pieces``.  Returns sequence_id, length, ids (little-endian
    unsigned 32-bit) and pieces: where each piece lies, and which part of which text it is.
    """
    names = ["offset", "length", "row", "doc_id", "start"]
    whole = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct(*names, "ids"))).alias("held"))
    whole = whole.select("sequence_id", F.transform("held", lambda p: F.struct(*[p[n].alias(n) for n in names])).alias("pieces"),
                         F.col("held.length").alias("lengths"), F.col("held.ids").alias("ids"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in slices(batches):
            lengths, found = batch["lengths"].to_pylist(), []
            for sizes, parts in zip(lengths, batch["ids"].to_pylist()):
                planes = (np.frombuffer(codec.decompress(p, 4 * n), np.uint8).reshape(4, n) for n, p in zip(sizes, parts))
                found.append(np.concatenate(list(planes), axis=1).T.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["sequence_id"], pa.array(map(sum, lengths), pa.int64()), pa.array(found, pa.binary()), batch["pieces"]],
                ["sequence_id", "length", "ids", "pieces"])

    places = ", ".join(f"{n}: long" for n in names)
    return whole.mapInArrow(join, f"sequence_id long, length long, ids binary, pieces array<struct<{places}>>")


def pack(pieces: DataFrame, capacity: int, key: tuple[str, ...] = ("doc_id", "piece", "ids_crc32")) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which has a column ``length``
    from 1 to ``capacity``.

    Sequences have no gaps between their pieces.  ``pieces`` is read three
    times, so store it first if it is costly.  Only the number of pieces of
    each length reaches the driver.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 4)
    lengths, ranks, sequences, offsets = placed.T.copy()
    lookup = (lengths << 48) + ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "__rank"))
            at = np.searchsorted(lookup, (length.astype(np.int64) << 48) + rank, "right") - 1
            rest = [n for n in batch.schema.names if n != "__rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in rest), pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                [*rest, "sequence_id", "offset"])

    ranked = running_total(pieces.withColumn("__one", F.lit(1).cast("long")), ["length"], list(key), "__one", "__rank")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.drop("__one").mapInArrow(place, schema)
