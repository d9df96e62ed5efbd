"""Token ids of whole texts, with each distinct piece encoded once."""

from __future__ import annotations

import os
import re
import sys
import types
from itertools import islice

import numpy as np

#: White space of the Unicode standard, which tokenizers split at.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Pieces that a byte-level tokenizer encodes independently: a word with at
#: most one white-space character before it, or the rest of a longer gap.
WITH_SPACE = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")

#: Distinct pieces that a Python worker keeps, and the bytes of a piece worth keeping.
KEPT_PIECES = 1_000_000
KEPT_BYTES = 64


def _kept(path: str) -> tuple:
    """The tokenizer of a file, its model alone, and the pieces encoded so far.

    They outlive the task: Spark's Python workers run many tasks, and most words
    of the next one are known by then.  Functions are shipped by value, so their
    module's globals would not last; a module of the worker's own does.
    """
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    state = sys.modules.setdefault("tidewater_worker_state", types.ModuleType("tidewater_worker_state"))
    encoders = state.__dict__.setdefault("encoders", {})
    if path not in encoders:
        model = Tokenizer.from_file(path)
        model.normalizer, model.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        encoders[path] = Tokenizer.from_file(path), model, {}
    return encoders[path]


def _is_word(piece: bytes) -> bool:
    """Whether a piece holds only lower-case Latin letters, which no tokenizer
    changes or splits before its model sees them."""
    word = piece.decode()
    return word.isalpha() and word.islower() and max(word) < "\u0180"


class TextEncoder:
    """Encodes texts as the tokenizer in ``path`` does, as little-endian
    unsigned 32-bit ids.

    ``plain`` says that the tokenizer drops white space, lowers its input and
    marks the ends of words; else it must be a byte-level one that keeps both.  Texts that may hold a
    special token's string are encoded as a whole.
    """

    def __init__(self, path: str, plain: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.plain = plain
        self.tokenizer, self.model, self.known = _kept(path)
        if plain:
            suffix, vocabulary = self.model.model.end_of_word_suffix or " ", self.tokenizer.get_vocab()
            self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: set) -> None:
        """Encode new pieces, each on its own."""
        if not self.plain:
            self._add(self.tokenizer, list(pieces))
            return
        marked = {p for p in pieces if p[-1] in b".,;:!?" and _is_word(p[:-1])}
        words = {p for p in pieces if _is_word(p)}.union(p[:-1] for p in marked).difference(self.known)
        self._add_words(list(words))
        marks = {p[-1:] for p in marked}.difference(self.known)
        self._add(self.tokenizer, list((pieces - marked - words) | marks))
        self.known.update((p, self.known[p[:-1]] + self.known[p[-1:]]) for p in marked)

    def _add_words(self, words: list[bytes]) -> None:
        """Encode words in one go and part their ids where a word's last token is."""
        found = self.model.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids
        ids = np.array(found, "<u4")
        bounds, data = [0, *(4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()], ids.tobytes()
        if len(bounds) != len(words) + 1:
            raise ValueError("the tokenizer does not mark the ends of words")
        self.known.update(zip(words, (data[a:b] for a, b in zip(bounds, bounds[1:]))))

    def _add(self, tokenizer, pieces: list) -> None:
        texts = [p.decode() for p in pieces] if self.plain else pieces
        found = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        bounds = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces) + 1))).tolist()
        self.known.update(zip(pieces, (ids[a:b] for a, b in zip(bounds, bounds[1:]))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text."""
        split = (lambda t: t.lower().split()) if self.plain else (lambda t: WITH_SPACE.findall(t.decode()))
        known = self.known
        if len(known) > KEPT_PIECES:  # common words were met first
            first = list(islice(known.items(), KEPT_PIECES // 2))
            known.clear()
            known.update(first)
        pieces = [[] if any(s in t for s in self.special) else split(t) for t in texts]
        found = [list(map(known.get, each)) for each in pieces]
        new = {p for each, ids in zip(pieces, found) if None in ids for p, i in zip(each, ids) if i is None}
        if new:
            self._learn(new)
            found = [[known[p] if i is None else i for p, i in zip(each, ids)] if None in ids else ids
                     for each, ids in zip(pieces, found)]
            for piece in new:
                if len(piece) > KEPT_BYTES:
                    del known[piece]
        return [b"".join(ids) if ids or not t else self._whole(t) for t, ids in zip(texts, found)]
