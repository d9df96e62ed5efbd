"""Finding licence text in documents by matching statistics.

Templates are licence notices and the paragraphs of whole licence texts.  The words of
all templates form one generalised suffix automaton.  A
document's words are streamed through it: at every word the automaton's state
is the longest run of words ending there that some template holds.  Long runs
are chained into spans of each template that they cover.  The automaton depends
on the templates alone, so it is small whatever the documents are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import slices, utf8

#: Phrases that name a licence, and the label each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that place a work under a licence, and typical passages.
TEMPLATES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so",
    ),
    "apache": (
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license you may obtain a copy of the license at",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version",
        "this program is distributed in the hope that it will be useful but without any warranty without even "
        "the implied warranty of merchantability or fitness for a particular purpose",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
    ),
    "mpl": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
        "was not distributed with this file you can obtain one at",
    ),
    "cc-by": (
        "this work is licensed under a creative commons attribution 4 0 international license",
        "licensed under cc by 4 0",
    ),
    "cc-by-nc": (
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
        "licensed under cc by nc 4 0",
    ),
    "cc-by-sa": (
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        "this work is licensed under a creative commons attribution share alike 4 0 international license",
        "licensed under cc by sa 4 0",
    ),
    "cc-by-nd": (
        "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
        "licensed under cc by nd 4 0",
    ),
}

#: Whole licence texts.  A file's name up to the first dash is its label.
TEXTS = Path(__file__).with_name("license_texts")

#: Words of the shortest paragraph that tells a licence.
PARAGRAPH_WORDS = 15

#: Words that a text and a template must share in a row.
LEAST_RUN = 5

#: Words are runs of letters and digits of ASCII and of all other characters;
#: this table turns everything else into spaces.
_SEPARATE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case."""
    return text.lower().translate(_SEPARATE).split()


def paragraphs(folder: Path = TEXTS) -> list[tuple[str, list[bytes]]]:
    """The label and words of every paragraph of the licence texts in ``folder``."""
    found = [(path.stem.split("-")[0], words(part)) for path in sorted(folder.glob("*.txt"))
             for part in re.split(rb"\n\s*\n", path.read_bytes())]
    return [(label, sequence) for label, sequence in found if len(sequence) >= PARAGRAPH_WORDS]


class Match(NamedTuple):
    """Words ``start`` to before ``end`` cover ``share`` of a label's template."""

    start: int
    end: int
    label: str
    share: float
    covered: int


class LicenseAutomaton:
    """Generalised suffix automaton over the words of phrases and templates."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                 texts: Path | None = TEXTS):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ids: dict[bytes, int] = {}
        self.templates = [(label, words(t.encode())) for label, ts in templates.items() for t in ts]
        self.templates += paragraphs(texts) if texts else []
        places: dict[int, set[tuple[int, int]]] = {}
        named = [(label, words(p.encode())) for p, label in phrases.items()]
        for i, (_, sequence) in enumerate([*self.templates, *named]):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = self._extend(state, self.ids.setdefault(word, len(self.ids)))
                if i < len(self.templates):
                    places.setdefault(state, set()).add((i, end))
        #: Of each state, the phrases (number of words, label) that end its words.
        self.ends: list[tuple] = [()] * len(self.next)
        for label, sequence in named:
            state = 0
            for word in sequence:
                state = self.next[state][self.ids[word]]
            self.ends[state] += ((len(sequence), label),)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in by_length:
            self.ends[state] += self.ends[self.link[state]]
        for state in reversed(by_length):
            if self.length[self.link[state]] >= LEAST_RUN:
                places.setdefault(self.link[state], set()).update(places.get(state, ()))
        #: Of each state of enough words, all places (template, end) where they stand.
        self.places = {state: sorted(found) for state, found in places.items() if self.length[state] >= LEAST_RUN}

    def _add(self, length: int, follows: dict[int, int], link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state of the words of ``p`` and ``word``, which is made if it
        shares one with longer words."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._add(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, p = self._add(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def scan(self, text: list[bytes], gap: int = 4,
             least_share: float = 0.6) -> tuple[list[tuple[int, str]], list[Match]]:
        """Places of phrases (first word, label), and covered template spans.

        Runs of ``LEAST_RUN`` words or more that follow each other in text and
        template, at most ``gap`` words apart in the text, form a span; it counts
        if it holds ``least_share`` of the template's words.  Where spans of several
        templates lie on each other, those that cover most words count.
        """
        phrases, runs = [], []
        state = length = 0
        ids, follow, links, lengths, ends = self.ids, self.next, self.link, self.length, self.ends
        for i, word in enumerate(map(ids.get, text)):
            if word is None:
                if length >= LEAST_RUN:
                    runs.append((i, state, length))
                state = length = 0
                continue
            if word not in follow[state]:
                if length >= LEAST_RUN:
                    runs.append((i, state, length))
                while state and word not in follow[state]:
                    state = links[state]
                    length = lengths[state]
            if word in follow[state]:
                state, length = follow[state][word], length + 1
                if ends[state]:
                    phrases += [(i + 1 - n, label) for n, label in ends[state] if n <= length]
        if length >= LEAST_RUN:
            runs.append((len(text), state, length))
        return phrases, self._chain(runs, gap, least_share)

    def _chain(self, runs: list[tuple[int, int, int]], gap: int, least_share: float) -> list[Match]:
        chains: list[list[int]] = []  # template, first word, end, end in the template, words covered
        latest: dict[int, list[int]] = {}
        for end, state, length in runs:
            for template, places in groupby(self.places[state], key=lambda place: place[0]):
                ends, last = [at for _, at in places], latest.get(template)
                if last and end - length <= last[2] + gap and ends[-1] > last[3]:
                    at = next(at for at in ends if at > last[3])
                    last[4] += min(length, end - last[2], at - last[3])
                    last[2:4] = end, at
                else:
                    latest[template] = [template, end - length, end, ends[0], length]
                    chains.append(latest[template])
        found = []
        for template, start, end, _, covered in chains:
            label, sequence = self.templates[template]
            if covered >= least_share * len(sequence):
                found.append(Match(start, end, label, covered / len(sequence), covered))
        return _strongest(found)


def _strongest(matches: list[Match]) -> list[Match]:
    """``matches`` without those that lie mostly on one of the same label, or on one that
    covers more words."""
    kept: list[Match] = []
    together: list[Match] = []  # of matches that touch each other, the ones to keep

    def add(group: list[Match]) -> None:
        together.clear()
        for m in sorted(group, key=lambda m: (-m.covered, -m.share, m)):
            if not any(2 * (min(k.end, m.end) - max(k.start, m.start)) > m.end - m.start
                       and (k.label == m.label or k.covered > m.covered) for k in together):
                together.append(m)
        kept.extend(sorted(together))

    group, reach = [], 0
    for m in sorted(matches):
        if group and m.start >= reach:
            add(group)
            group = []
        group.append(m)
        reach = max(reach, m.end) if len(group) > 1 else m.end
    add(group)
    return kept


def scan_licenses(docs: DataFrame, automaton: LicenseAutomaton | None = None) -> DataFrame:
    """The licences that every document of ``docs`` (doc_id, text) names or holds.

    Returns doc_id, n_words, the number of places of phrases with their smallest
    and largest first word, the labels of the phrases, the labels with those of
    covered templates, and a score: the largest covered share of a template, at
    least 0.5 where a phrase stands.  ``spans`` lists covered templates as
    label:start:end, in words.  Null and empty texts have no words.
    """
    automaton = automaton or LicenseAutomaton()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                sequence = words(text)
                phrases, matches = automaton.scan(sequence)
                starts = [p for p, _ in phrases]
                named, held = {label for _, label in phrases}, {m.label for m in matches}
                score = max([0.5 * bool(phrases), *(min(1.0, m.share) for m in matches)])
                rows.append((doc_id, len(sequence), len(phrases), min(starts, default=None),
                             max(starts, default=None), ",".join(sorted(named)), ",".join(sorted(named | held)),
                             score, ",".join(f"{m.label}:{m.start}:{m.end}" for m in matches)))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.string()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [
                "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, spans string")
