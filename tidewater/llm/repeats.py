"""Removing passages that documents share.

A passage of ``window`` words is kept in the document with the smallest doc_id
and removed from all others.  Every place of a text starts a suffix; suffixes
that share their first ``window`` words hold the same passage.

Suffixes are dealt to groups that fit in memory by a prefix that is as long as it
must be: one word where few suffixes share it, two, four or eight words where more do.
No tree is built within a group: the first ``window`` words of each suffix are
kept as a 64-bit hash, and equal hashes count as equal passages.  A false match is
expected once in some billions of distinct passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import slices, utf8

#: Lengths of prefixes, in words, and the cells that those of a length are counted in.
PREFIXES = (1, 2, 4, 8)
CELL_BITS = 12

#: Suffixes of a group, and words of the documents that a task handles at a time.
GROUP_SUFFIXES = 1 << 20
BUCKET_WORDS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordCodes(dict):
    """A 64-bit code for each word."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 1_000_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


class _Suffixes:
    """The suffixes of some documents that have ``window`` words or more."""

    def __init__(self, documents: list[list[bytes]], window: int, codes: _WordCodes):
        sizes = np.fromiter(map(len, documents), np.int64, len(documents))
        words = np.fromiter((codes[w] for d in documents for w in d), np.uint64, int(sizes.sum()))
        whole = np.maximum(sizes - window + 1, 0)
        #: Of each suffix, its document and its first word there.
        self.document = np.repeat(np.arange(len(documents)), whole)
        self.word = np.arange(len(self.document)) - np.repeat(np.cumsum(whole) - whole, whole)
        start = self.word + np.repeat(np.cumsum(sizes) - sizes, whole)
        path, n = np.zeros(max(0, len(words) - window + 1), np.uint64), max(0, len(words) - window + 1)
        #: The cells of its prefixes, by prefix length, and the hash of its whole path.
        self.cells = []
        for i in range(window):
            path = (path ^ (path >> np.uint64(29))) * _STEP + words[i:i + n]
            if i + 1 in PREFIXES:
                self.cells.append((path * _STEP >> np.uint64(64 - CELL_BITS)).astype(np.int32)[start])
        self.path = (path ^ (path >> np.uint64(32)))[start]


class Groups:
    """Which group each suffix belongs to, given the number of suffixes in each
    cell of each prefix length."""

    def __init__(self, counts: np.ndarray, capacity: int = GROUP_SUFFIXES):
        self.first, self.parts, n = [], [], 0
        for level in counts:
            last = len(self.first) + 1 == len(counts)
            fits = level <= capacity
            # Cells that fit share groups; of the longest prefix, the others are
            # split by the whole path.  All else is left to longer prefixes.
            self.first.append(np.where(fits, n + np.cumsum(np.where(fits, level, 0)) // capacity, -1))
            self.parts.append(np.ones(len(level), np.int64))
            n = max(n, int(self.first[-1].max(initial=-1)) + 1)
            if last:
                self.parts[-1] = np.where(fits, 1, -(-level // capacity))
                more = np.where(fits, 0, self.parts[-1])
                self.first[-1] = np.where(fits, self.first[-1], n + np.cumsum(more) - more)

    def of(self, suffixes: _Suffixes) -> np.ndarray:
        group = np.full(len(suffixes.path), -1)
        for cells, first, parts in zip(suffixes.cells, self.first, self.parts):
            mine = first[cells] + (suffixes.path % parts[cells].astype(np.uint64)).astype(np.int64) * (first[cells] >= 0)
            group = np.where(group < 0, mine, group)
        return group


def _prefix_counts(docs: DataFrame, window: int) -> np.ndarray:
    """How many suffixes fall in each cell, for each prefix length: a table of
    fixed size, whatever the documents are."""
    cells = 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = _WordCodes(), np.zeros((len(PREFIXES), cells), np.int64)
        for batch in slices(batches):
            suffixes = _Suffixes([t.split() for t in utf8(batch["text"])], window, codes)
            for row, found in zip(total, suffixes.cells):
                row += np.bincount(found, minlength=cells)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["cell", "n"])

    total = np.zeros(len(PREFIXES) * cells, np.int64)
    for row in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total.reshape(len(PREFIXES), cells)


def _by_document(table: pa.Table) -> tuple[np.ndarray, list[list[bytes]]]:
    """doc_ids, ascending, and the documents' words."""
    table = table.sort_by("doc_id")
    return table["doc_id"].to_numpy(), [t.split() for t in utf8(table["text"])]


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` (doc_id, text) without the passages that an earlier document has.

    A word goes if any ``window`` consecutive words around it also stand in a
    document with a smaller doc_id; all passages are judged on the texts as they
    came in.  Returns doc_id, n_words, n_removed and ``kept``, the other words
    joined by single spaces.  Null texts have no words.  Rows without a doc_id are
    passed over.  ``window`` must be at least 8.
    """
    if window < PREFIXES[-1]:
        raise ValueError(f"window must be at least {PREFIXES[-1]}")
    counts = _prefix_counts(docs, window)
    groups, buckets = Groups(counts), int(counts[0].sum()) // BUCKET_WORDS + 1

    def deal(table: pa.Table) -> pa.Table:
        """Every distinct path of a bucket with its smallest document, by group."""
        bucket = table["bucket"][0].as_py()
        doc_ids, documents = _by_document(table)
        suffixes = _Suffixes(documents, window, _WordCodes())
        _, first = np.unique(suffixes.path, return_index=True)
        group = groups.of(suffixes)[first]
        first = first[np.lexsort((first, group))]
        group = np.sort(group)
        found, starts = np.unique(group, return_index=True)
        rows = []
        for part in np.split(first, starts[1:]) if len(found) else []:
            owners, at = np.unique(suffixes.document[part], return_index=True)
            rows.append((doc_ids[owners].tobytes(), np.diff(at, append=len(part)).astype(np.uint32).tobytes(),
                         suffixes.path[part].tobytes()))
        columns = [pa.array(c, pa.binary()) for c in (zip(*rows) if rows else [[]] * 3)]
        return pa.table([pa.array(found, pa.int64()), pa.array([bucket] * len(found), pa.int64()), *columns],
                        ["group", "bucket", "doc_ids", "n_paths", "paths"])

    def meet(table: pa.Table) -> pa.Table:
        """The paths that each bucket shares with a smaller document of another."""
        read = lambda name, kind: [np.frombuffer(b, kind) for b in table[name].to_pylist()]
        parts = read("paths", np.uint64)
        paths, sizes = np.concatenate(parts), [len(p) for p in parts]
        owner = np.concatenate([np.repeat(d, n) for d, n in zip(read("doc_ids", np.int64), read("n_paths", np.uint32))])
        bucket = np.repeat(table["bucket"].to_numpy(), sizes)
        order = np.argsort(paths)
        paths, owner, bucket = paths[order], owner[order], bucket[order]
        heads = np.flatnonzero(np.concatenate([[True], paths[1:] != paths[:-1]]))
        least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(heads, append=len(paths)))
        later = least < owner
        paths, bucket = paths[later], bucket[later]
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        split = np.split(paths[order], starts[1:]) if len(found) else []
        return pa.table({"bucket": pa.array(found, pa.int64()), "repeated": pa.array([p.tobytes() for p in split], pa.binary())})

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        doc_ids, documents = _by_document(table)
        suffixes = _Suffixes(documents, window, _WordCodes())
        repeated = np.sort(np.frombuffer(b"".join(found["repeated"].to_pylist()), np.uint64))
        _, first, same = np.unique(suffixes.path, return_index=True, return_inverse=True)
        goes = doc_ids[suffixes.document[first]][same] < doc_ids[suffixes.document]
        if len(repeated):
            at = np.minimum(np.searchsorted(repeated, suffixes.path), len(repeated) - 1)
            goes |= repeated[at] == suffixes.path
        bounds = np.searchsorted(suffixes.document, np.arange(len(documents) + 1))
        removed, kept = [], []
        for words, a, b in zip(documents, bounds, bounds[1:]):
            starts = suffixes.word[a:b][goes[a:b]]
            if len(starts):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                stays = np.cumsum(change)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                words = [w for w, s in zip(words, stays.tolist()) if s]
            else:
                removed.append(0)
            kept.append(b" ".join(words))
        return pa.table({"doc_id": doc_ids, "n_words": pa.array([len(d) for d in documents], pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("long")
    dealt = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", bucket.alias("bucket"))
    parts = dealt.groupBy("bucket").applyInArrow(
        deal, "group long, bucket long, doc_ids binary, n_paths binary, paths binary")
    repeated = parts.groupBy("group").applyInArrow(meet, "bucket long, repeated binary")
    return dealt.groupBy("bucket").cogroup(repeated.groupBy("bucket")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")
