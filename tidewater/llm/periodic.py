"""Stretches of text that repeat themselves over and over, in words.

A run has a period: words that far apart are the same.  Every word of a run with four
periods or more occurs at least four times in it.  So a word that is rarer in its
segment lies in no run and splits the segment; the parts have fewer words, more become
rare, and so on.  Little of an ordinary text is left, and only that is searched for words
that come back after a fixed lag.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import slices, utf8

#: A run has so many periods and words at least.
PERIODS, LEAST_WORDS = 4, 6


class Run(NamedTuple):
    start: int
    length: int
    period: int

    def rank(self) -> tuple:
        """Order by exponent, the greatest first, then by start and period."""
        return -Fraction(self.length, self.period), self.start, self.period


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches of ``words`` that may hold a run.

    ``words`` are numbers; ``segment`` numbers the text that each one is from, ascending.
    Words that occur less than ``PERIODS`` times within their segment end it.  As every
    split is only there to save work, it ends once hardly any word is split off.
    """
    at = np.arange(len(words))
    while len(at):
        _, group, size = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        kept = size[group] >= PERIODS
        n, at = len(at), at[kept]
        if not len(at):
            return
        # A gap or another text starts a new segment, and short ones hold no run.
        first = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(segment[kept]) > 0)])
        segment = np.cumsum(first) - 1
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        at, segment = at[long], segment[long]
        if n - len(at) <= n // 256:
            break
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    yield from zip(at[starts].tolist(), (at[np.append(starts[1:], len(at)) - 1] + 1).tolist() if len(at) else [])


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in steps of 1 or -1, equal the one ``lag`` later."""
    found, width = 0, 64
    while True:
        low, high = (at + found, at + found + width) if step > 0 else (at - found - width + 1, at - found + 1)
        low, high = max(low, 0), min(high, len(words) - lag)
        if low >= high:
            return found
        differ = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if len(differ):
            return found + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        found, width = found + high - low, 2 * width


def runs_of(words: np.ndarray) -> list[Run]:
    """All runs of a stretch by start and period: words with a smallest period, as many
    as ``PERIODS`` of it and ``LEAST_WORDS`` at least, which no word next to them extends.

    A run of period q covers ``PERIODS`` places in a row that are multiples of q.  Only
    those are compared at first, so that a lag costs as many steps as it fits the stretch.
    """
    found: dict[tuple[int, int], Run] = {}
    for lag in range(1, len(words) // PERIODS + 1):
        grid = words[::lag]
        same = grid[1:] == grid[:-1]
        hits = same[:-2] & same[1:-1] & same[2:]
        reached = 0
        for hit in np.flatnonzero(hits).tolist() if hits.any() else ():
            at = hit * lag
            if at < reached:
                continue
            start = at - _reach(words, at - 1, lag, -1) if at else 0
            reached = at + _reach(words, at, lag, 1)
            length = reached + lag - start
            # A stretch found before has a smaller period, of which this one is a multiple.
            if length >= max(LEAST_WORDS, PERIODS * lag) and (start, length) not in found:
                found[start, length] = Run(start, length, lag)
    return sorted(found.values(), key=lambda r: (r.start, r.period))


def text_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as words."""
    number = defaultdict(count().__next__)
    sizes = [len(t) for t in texts]
    words = np.fromiter((number[w] for t in texts for w in t), np.int64, sum(sizes))
    first = np.cumsum([0, *sizes])
    found: list[list[Run]] = [[] for _ in texts]
    for start, end in frequent_segments(words, np.repeat(np.arange(len(texts)), sizes)):
        text = int(np.searchsorted(first, start, "right")) - 1
        found[text] += [r._replace(start=r.start + start - int(first[text])) for r in runs_of(words[start:end])]
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with only the first period of every run."""
    goes = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        goes[start + period] += 1
        goes[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(goes).tolist()) if not n]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text of ``docs`` (doc_id, text), and the text with only
    the first period of each.

    Returns one row for each of ``docs``: doc_id, runs (start, length and period in words,
    by start and period), top (the run with the most periods; ties go to the smallest start,
    then period; null without a run) and kept (the words left, joined by one space).
    Null and empty texts have no word and no run.
    """
    run = pa.struct([(n, pa.int64()) for n in Run._fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            words = [t.split() for t in utf8(batch["text"])]
            found = text_runs(words)
            top = [min(runs, key=Run.rank)._asdict() if runs else None for runs in found]
            kept = [b" ".join(collapse(w, runs) if runs else w) for w, runs in zip(words, found)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([[r._asdict() for r in runs] for runs in found], pa.list_(run)),
                 pa.array(top, run), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "top", "kept"])

    kind = "struct<start: long, length: long, period: long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, runs array<{kind}>, top {kind}, kept string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row of numbers and digests for each row of ``collapse_runs``."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
