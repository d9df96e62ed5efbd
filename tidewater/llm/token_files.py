"""Token files with direct access to any token.

Ids are stored as directly addressable codes: every id is cut into 8-bit
chunks.  The lowest chunks of all ids form the first level.  A bitmap beside
each level marks the ids that go on, and a rank directory counts the marks
before every block of the bitmap, which gives a chunk's place in the next
level.  Reading token *i* touches one chunk per level and decodes nothing else.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.encoding import TextEncoder
from tidewater.llm.texts import slices, utf8

#: Bytes of a bitmap that share one entry of the rank directory.
BLOCK = 64

#: Tokens after which a segment of a file is closed.
SEGMENT_TOKENS = 1 << 20

SEGMENT_SCHEMA = ("shard int, segment int, n_tokens long, doc_ids array<bigint>, "
                  "lengths array<bigint>, codes binary")


def pack_codes(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids; the header holds the size of each level."""
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little").tobytes()
        ones = np.add.reduceat(more, np.arange(0, len(more), 8 * BLOCK)) if len(more) else np.zeros(0, int)
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<u4")
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes(), bits, ranks.tobytes()))
        rest = rest[more] >> 8
    head = struct.pack(f"<I{len(levels)}I", len(levels), *(n for n, *_ in levels))
    return head + b"".join(part for _, *parts in levels for part in parts)


class Codes:
    """Reads packed codes in place."""

    def __init__(self, data: bytes):
        n_levels, = struct.unpack_from("<I", data)
        sizes, at, self.levels = struct.unpack_from(f"<{n_levels}I", data, 4), 4 + 4 * n_levels, []
        for n in sizes:
            n_bits, n_ranks = -(-n // 8), -(-n // (8 * BLOCK)) + 1
            chunks = np.frombuffer(data, np.uint8, n, at)
            bits = np.frombuffer(data, np.uint8, n_bits, at + n)
            self.levels.append((chunks, bits, np.frombuffer(data, "<u4", n_ranks, at + n + n_bits)))
            at += n + n_bits + 4 * n_ranks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Marks before place ``i``."""
        block = i // (8 * BLOCK)
        rest = np.unpackbits(bits[block * BLOCK:-(-i // 8)], count=i - block * 8 * BLOCK, bitorder="little")
        return int(ranks[block]) + int(rest.sum())

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``."""
        ids, places = np.zeros(end - start, "<u4"), slice(None)
        for shift, (chunks, bits, ranks) in enumerate(self.levels):
            if start == end:
                break
            level = chunks[start:end].astype(np.uint32) << (8 * shift)
            ids[places] |= level
            first = start // 8
            more = np.unpackbits(bits[first:-(-end // 8)], count=end - 8 * first, bitorder="little")
            more = more[start - 8 * first:].astype(bool)
            places = np.arange(len(ids))[places][more]
            start = self._rank(bits, ranks, start)
            end = start + len(places)
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to ``path`` in
    ascending doc_id order, each followed by ``end_id``.

    ``path`` becomes a Parquet folder, so that Spark's commit protocol covers
    lost tasks.  A row is a segment: whole documents of a range of doc_ids,
    their token counts and the codes of their ids.  Shards are numbered in
    doc_id order, segments within a shard.  Null texts are empty documents;
    documents without an id come first.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, segment = TextEncoder(tokenizer_path, plain=True), TaskContext.get().partitionId(), 0
        end = struct.pack("<I", end_id)
        doc_ids, lengths, ids, total = [], [], [], 0

        def closed() -> pa.RecordBatch:
            codes = pack_codes(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([total], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                pa.array([codes], pa.binary())],
                ["shard", "segment", "n_tokens", "doc_ids", "lengths", "codes"])

        for batch in slices(batches):
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.encode(utf8(batch["text"]))):
                doc_ids.append(doc_id)
                ids.append(found + end)
                lengths.append(len(found) // 4 + 1)
                total += lengths[-1]
                if total >= segment_tokens:
                    yield closed()
                    segment += 1
                    doc_ids, lengths, ids, total = [], [], [], 0
        if doc_ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encoded, SEGMENT_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``: doc_id, the number of ids
    before it, its number of ids and their CRC-32."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            codes, lengths = Codes(batch["codes"][0].as_py()), batch["lengths"][0].as_py()
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(codes.read(e - n, e).tobytes()) for e, n in zip(ends.tolist(), lengths)]
            at = [pa.array(batch[c].to_pylist() * len(lengths), pa.int32()) for c in ("shard", "segment")]
            yield pa.RecordBatch.from_arrays([
                *at, batch["doc_ids"].flatten(), pa.array(ends - lengths, pa.int64()),
                pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["shard", "segment", "doc_id", "start", "n_tokens", "ids_crc32"])

    segments = spark.read.parquet(path)
    # One row per shard, of which there are as many as tasks that wrote.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("of_shard"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("of_shard").over(earlier), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("shard", "segment", F.coalesce(
        F.sum("n_tokens").over(earlier), F.lit(0)).alias("in_shard")).join(shards, "shard")
    found = segments.select("shard", "segment", "doc_ids", "lengths", "codes").mapInArrow(
        decoded, "shard int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long")
    start = F.col("before") + F.col("in_shard") + F.col("start")
    return found.join(starts, ["shard", "segment"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
