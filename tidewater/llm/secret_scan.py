"""Finding secrets in text: known forms, and strings too random to be words.

Known forms are matched by pattern.  Everything else is a candidate string of
one character class whose Shannon entropy is measured in a sliding window.  The
window's character counts are updated as it moves, one character in and one
out, so a long string costs no more per character than a short one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import slices


class Span(NamedTuple):
    start: int
    end: int
    kind: str


#: Known forms: pattern, and the length that a group of it must have.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ASSIGNED_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Order of kinds at equal starts.
KINDS = ("assign", "access", "hex", "entropy")


#: Strings that may hold a secret, in which the classes are looked for.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")


class CharacterClass(NamedTuple):
    """Strings of one character class, and the bits per character that a window
    of ``window`` characters must reach."""

    string: re.Pattern
    window: int
    bits: float


CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])"), 24, 3.2),
    CharacterClass(re.compile(r"[A-Za-z0-9]{24,}"), 24, 3.9),
    CharacterClass(CANDIDATE, 24, 4.0),
)

#: Candidates that are known to be harmless although they look random.
ALLOWED = tuple(re.compile(p) for p in (
    r"[^0-9]+",  # words and names without a digit
    r"[0-9]+",  # numbers
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"(?i:.*(example|sample|placeholder|changeme|xxxx).*)",
    r"[A-Za-z]*([-_/][A-Za-z]*|[-_/][0-9]{1,4})+",  # paths, slugs and dates
))


def random_parts(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """The joined windows of ``text`` whose entropy is at least ``bits``."""
    weight = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # of c * log2(c) over the window's character counts c
    start = end = -1
    for i, char in enumerate(text):
        c = counts[char] = counts.get(char, 0) + 1
        total += weight[c] - weight[c - 1]
        if i + 1 < window:
            continue
        if log2(window) - total / window >= bits - 1e-9:
            if i + 1 - window > end:
                if end > 0:
                    yield start, end
                start = i + 1 - window
            end = i + 1
        out = text[i + 1 - window]
        c = counts[out]
        counts[out] = c - 1
        total += weight[c - 1] - weight[c]
    if end > 0:
        yield start, end


def find_secrets(text: str, classes: tuple[CharacterClass, ...] = CLASSES,
                 allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[Span]:
    """All secrets of a text by start and kind, places in code points."""
    spans = [Span(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text)
             if m.end(2) - m.start(2) >= ASSIGNED_LENGTH]
    spans += [Span(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [Span(*m.span(), "hex") for m in HEX.finditer(text)]
    entropy = set()
    for candidate in CANDIDATE.finditer(text):
        for string, window, bits in classes:
            for m in string.finditer(text, *candidate.span()):
                if not any(a.fullmatch(m[0]) for a in allowed):
                    entropy.update((m.start() + a, m.start() + b) for a, b in random_parts(m[0], window, bits))
    # Only the widest of nested spans, and none within a known form.
    known, reached, covered = sorted(spans, reverse=True), 0, 0
    for a, b in sorted(entropy, key=lambda s: (s[0], -s[1])):
        while known and known[-1].start <= a:
            covered = max(covered, known.pop().end)
        if b > reached and b > covered:
            spans.append(Span(a, b, "entropy"))
        reached = max(reached, b)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def spans_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document of ``docs`` (doc_id, text).

    Returns doc_id, the number of finds of each known form, ``base_sha256`` over
    those finds and ``spans`` with all finds.  Null and empty texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(t or "") for t in batch["text"].to_pylist()]
            base = [[s for s in spans if s.kind != "entropy"] for spans in found]
            counts = [pa.array([sum(s.kind == k for s in spans) for spans in base], pa.int64()) for k in KINDS[:3]]
            sums = [hashlib.sha256(spans_text(b).encode()).hexdigest() for b in base]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(sums, pa.string()), pa.array(map(spans_text, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced by ``mark``.

    Overlapping finds are replaced as one.  All other columns, and null texts,
    stay as they are.
    """

    def clean(value: str | None) -> str | None:
        if not value or not (spans := find_secrets(value)):
            return value
        parts, at = [], 0
        for s in spans:
            if s.start >= at:
                parts += [value[at:s.start], mark]
            at = max(at, s.end)
        return "".join([*parts, value[at:]])

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            i = batch.schema.get_field_index(text)
            cleaned = pa.array([clean(t) for t in batch[i].to_pylist()], batch.schema.field(i).type)
            yield batch.set_column(i, batch.schema.field(i), cleaned)

    return docs.mapInArrow(redact, docs.schema)
