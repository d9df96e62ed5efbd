"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a distance of bits are found by meeting in the middle: each
one stands for all variants of itself with up to half that many bits changed.
Two fingerprints within the distance share a variant, and fingerprints that
share one are within it.

A fingerprint has thousands of variants, so they are not shipped one by one.
Variants are dealt to buckets by parity bits, and a fingerprint goes once to
each bucket that holds some of its variants, which the bucket's task makes anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.texts import slices, utf8
from tidewater.session import checkpoint_root

BITS = 64

#: Variants that one task holds at a time.
BUCKET_VARIANTS = 1 << 22

#: Buckets are numbered with so many bits at most.  With 14, a fingerprint goes to 106 of them.
MOST_BUCKET_BITS = 14


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text's word shingles: a bit is set if more than half
    of the shingles' hashes have it.  Shorter texts are one shingle; texts
    without a word have fingerprint 0."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(words) + 1 - size)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (signed 64-bit) of ``docs`` (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in utf8(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _parity(values: np.ndarray, bits: int) -> np.ndarray:
    """A bucket of 2**``bits`` for each value: the parities of ``bits`` groups of its bits.

    The bucket of a variant is that of the fingerprint XOR that of the changed bits, so
    the variants with up to two changed bits lie in 1 + bits + bits * (bits - 1) / 2
    buckets."""
    out = np.zeros(len(values), np.int64)
    for row in range(bits):
        mask = np.uint64(sum(1 << i for i in range(row, BITS, bits)))
        out |= (np.bitwise_count(values & mask).astype(np.int64) & 1) << row
    return out


def _changes(radius: int) -> np.ndarray:
    """All values with up to ``radius`` bits set."""
    sets = (c for n in range(radius + 1) for c in combinations(range(BITS), n))
    return np.array([sum(1 << i for i in c) for c in sets], np.uint64)


def _links(values: np.ndarray, first: np.ndarray, n: np.ndarray, changes: np.ndarray, turn: int,
           turns: int) -> np.ndarray:
    """Link the owners of equal variants to the smallest: two places in ``values`` a link,
    in the upper and lower 32 bits.

    Value i has the variants of ``changes`` from ``first[i]``, ``n[i]`` in all.  Only one
    in ``turns`` variants, chosen by its own value, is kept in each turn.
    """
    held, owners = [], []
    for at in range(0, len(values), 1 << 16):
        part = slice(at, at + (1 << 16))
        size = n[part]
        owner = np.repeat(np.arange(at, at + len(size), dtype=np.int32), size)
        variants = changes[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first[part], size)] ^ values[owner]
        if turns > 1:
            kept = (variants * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(turns) == turn
            variants, owner = variants[kept], owner[kept]
        held.append(variants)
        owners.append(owner)
    variants, owner = np.concatenate(held), np.concatenate(owners)
    order = np.argsort(variants)
    variants, owner = variants[order], owner[order]
    if not len(variants):
        return np.zeros(0, np.int64)
    heads = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
    least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(heads, append=len(variants)))
    linked = least != owner
    return np.unique((least[linked].astype(np.int64) << 32) | owner[linked])


def close_fingerprints(prints: DataFrame, distance: int = 4, bucket_variants: int = BUCKET_VARIANTS) -> DataFrame:
    """Links (a, b) that join all fingerprints within an even ``distance``.

    ``prints`` has distinct values in ``fingerprint``.  Fingerprints that share
    a variant are all linked to the smallest of them, not to each other, which
    leaves the same components.  The number of buckets follows the number of
    fingerprints up to a bound, which also bounds the buckets that each one is sent to.
    A bucket with too many variants is worked off in passes, so that the variants held
    at a time stay the same.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    changes = _changes(distance // 2)
    bits = min(MOST_BUCKET_BITS, max(4, (prints.count() * len(changes) // bucket_variants).bit_length()))
    of_change = _parity(changes, bits)
    order = np.argsort(of_change, kind="stable")
    changes, of_change = changes[order], of_change[order]
    buckets = np.unique(of_change)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            targets = (_parity(values, bits)[:, None] ^ buckets).ravel()
            order = np.argsort(targets, kind="stable")
            found, first = np.unique(targets[order], return_index=True)
            parts = np.split(values[order // len(buckets)], first[1:])
            yield pa.RecordBatch.from_arrays([
                pa.array(found), pa.array([p.tobytes() for p in parts], pa.binary())], ["bucket", "fingerprints"])

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        values = np.unique(np.frombuffer(b"".join(table["fingerprints"].to_pylist()), np.uint64))
        needed = _parity(values, bits) ^ key[0].as_py()
        first = np.searchsorted(of_change, needed)
        n = np.searchsorted(of_change, needed, "right") - first
        passes = max(1, -(-int(n.sum()) // (2 * bucket_variants)))
        links = np.unique(np.concatenate([_links(values, first, n, changes, i, passes) for i in range(passes)]))
        return pa.table({"a": values[links >> 32].view(np.int64), "b": values[links & 0xFFFFFFFF].view(np.int64)})

    dealt = prints.select("fingerprint").where("fingerprint is not null").mapInArrow(
        deal, "bucket long, fingerprints binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked at ``distance`` bits or fewer.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the
    smallest doc_id that can be reached.  Null and empty texts have fingerprint
    0 and are linked like any other.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(close_fingerprints(distinct, distance))
    groups = distinct.join(groups, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    first = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = groups.join(first, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
