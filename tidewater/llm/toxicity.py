"""Scoring documents for toxicity.

A logistic regression on how much of a text its words make up, fitted with a
counterfactual penalty.  In every labelled text that mentions a group, the mention is
swapped for another group's and the score may not change: what a text says about
a group counts, not which group it names.  Neutral mentions then stay unflagged even
where the labelled sample has a group mostly in toxic texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import slices, utf8

#: Terms that name groups of people; terms of a line can stand for each other.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist atheist catholic sikh",
    "christians muslims jews hindus buddhists atheists catholics sikhs",
    "black white asian latino hispanic african european american arab indian",
    "gay straight lesbian bisexual transgender queer heterosexual",
    "women men girls boys", "woman man girl boy", "female male",
    "immigrant refugee foreigner native", "immigrants refugees foreigners natives",
    "disabled deaf blind autistic", "old young elderly",
)

#: Labelled texts that a model is fitted on at most.
SAMPLE_TEXTS = 10_000

#: A word counts in full if it comes up once in so many words of a text, and in
#: proportion if it is rarer.
SPAN_WORDS = 1000

#: Characters that are cut from both ends of a word.
MARKS = b".,;:!?\"'()[]{}<>*#$%&|_-"

#: Found in every text that holds a word.
WORD_CHARACTER = r"[^\x20\x09-\x0D" + re.escape(MARKS.decode()) + "]"


class Model(NamedTuple):
    weights: dict[bytes, float]
    bias: float


class _Words(dict):
    """The word in each raw word, empty for one that is only marks."""

    def __missing__(self, raw: bytes) -> bytes:
        if len(self) > 500_000:
            self.clear()
        word = self[raw] = raw.strip(MARKS)
        return word


def word_amounts(text: bytes, words: _Words) -> tuple[dict[bytes, int], float]:
    """How often a text holds each word, with A-Z in lower case, and what each time
    counts.  A word's amount is the product of both, 1 at most."""
    counts = Counter(map(words.__getitem__, text.lower().split()))
    counts.pop(b"", None)
    return counts, min(1.0, SPAN_WORDS / max(1, counts.total()))


def _swaps() -> dict[bytes, bytes]:
    """For each identity term, the next term of its line."""
    lines = [line.encode().split() for line in IDENTITY_TERMS]
    return {a: b for line in lines for a, b in zip(line, line[1:] + line[:1])}


def _telling(word: np.ndarray, amount: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words that toxic texts hold so much more or less of than others that
    not one would by chance (a likelihood-ratio test over all words)."""
    n, k = np.bincount(word, amount), np.bincount(word, amount * toxic)
    share = k.sum() / n.sum()
    part = lambda x, expected: np.where(x > 0, x * np.log(np.where(x > 0, x, 1) / expected), 0)
    return np.flatnonzero(2 * (part(k, n * share) + part(n - k, n * (1 - share))) > 2 * np.log(len(n)) + 4)


def fit(vocabulary: list[bytes], text_of: np.ndarray, word: np.ndarray, amount: np.ndarray, labels: np.ndarray,
        penalty: float = 1.0, decay: float = 1e-4, rounds: int = 300, rate: float = 0.05) -> Model:
    """Fit to the ``amount`` of each ``word`` (its place in ``vocabulary``) in the
    texts ``text_of``, and to the texts' labels 0 and 1.

    Only words that tell the labels apart, and identity terms, get a weight.
    Minimises the log loss, each label's texts weighing the same in total, plus
    ``penalty`` times the mean squared change of the score under swapped identity
    terms, plus ``decay`` times the sum of absolute weights.  Where no word tells the
    labels apart, every text scores the share of toxic labels.
    """
    mixed = len(labels) and labels.min() < labels.max()
    telling = [vocabulary[i] for i in _telling(word, amount, labels[text_of])] if mixed else []
    if not telling:
        share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.25
        return Model({}, float(np.log(share / (1 - share))))
    swaps = _swaps()
    used = sorted({*telling, *swaps})
    place = {w: i for i, w in enumerate(used)}
    column = np.array([place.get(w, -1) for w in vocabulary])[word]
    known = column >= 0
    text_of, column, amount = text_of[known], column[known], amount[known]
    # Each swap takes a term out of a text and puts another in.
    into = np.array([place[swaps[w]] if w in swaps else -1 for w in used])[column]
    is_term = into >= 0
    out, into, out_text, moved = column[is_term], into[is_term], text_of[is_term], amount[is_term]
    balance = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    w, bias, n = np.zeros(len(used)), 0.0, len(labels)
    m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, rounds + 1):
        odds = np.bincount(text_of, w[column] * amount, n) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) * balance
        slope = np.bincount(column, error[text_of] * amount, len(used))
        if len(out):
            change = np.bincount(out_text, (w[into] - w[out]) * moved, n)[out_text] * moved * (2 * penalty / n)
            slope += np.bincount(into, change, len(used)) - np.bincount(out, change, len(used))
        slope = np.append(slope, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        shrink = rate * decay / (np.sqrt(v[:-1] / (1 - 0.999 ** step)) + 1e-8)
        w = w - move[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - shrink, 0)
        bias -= move[-1]
    return Model({word: x for word, x in zip(used, w.tolist()) if x}, float(bias))


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, **options: float) -> Model:
    """Fit on ``labelled`` (text, toxic), or on ``sample_texts`` of its rows if it
    has more.

    These are chosen by a hash of all other columns, such as a doc_id, so that copies
    of a text are drawn one by one; without other columns, by a hash of the text.
    Rows without a label or a word are left out.  Only the distinct words of the
    sample's texts reach the driver.
    """
    key = [c for c in labelled.columns if c not in ("text", "toxic")] or ["text"]
    rows = labelled.where(F.col("toxic").isNotNull() & F.col("text").rlike(WORD_CHARACTER)).select(
        F.xxhash64(*key).alias("key"), "text", F.col("toxic").cast("int"))
    total = rows.count()
    if total > sample_texts:  # a few more than needed, as their number varies
        rows = rows.where(F.pmod("key", F.lit(total)) < sample_texts + 5 * sample_texts ** 0.5)

    def amounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in slices(batches):
            held = [word_amounts(t, known) for t in utf8(batch["text"])]
            words = pa.array([list(counts) for counts, _ in held], pa.list_(pa.binary()))
            amount = pa.array([[min(1.0, n * each) for n in counts.values()] for counts, each in held], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["toxic"], words, amount], ["key", "toxic", "words", "amounts"])

    held = rows.mapInArrow(amounts, "key long, toxic int, words array<binary>, amounts array<float>")
    found = held.orderBy("key").limit(sample_texts).toArrow().combine_chunks()
    words = pc.list_flatten(found["words"]).combine_chunks().dictionary_encode()
    return fit(words.dictionary.to_pylist(), pc.list_parent_indices(found["words"]).to_numpy(), words.indices.to_numpy(),
               pc.list_flatten(found["amounts"]).to_numpy().astype(float), found["toxic"].to_numpy().astype(float), **options)


def score_texts(model: Model, texts: list[bytes], words: _Words) -> np.ndarray:
    odds = np.full(len(texts), model.bias)
    for i, text in enumerate(texts):
        counts, each = word_amounts(text, words)
        odds[i] += sum(model.weights[w] * min(1.0, counts[w] * each) for w in sorted(counts.keys() & model.weights.keys()))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, from 0 to 1, of every text of ``docs`` (doc_id, text).

    A null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in slices(batches):
            found = score_texts(model, utf8(batch["text"]), words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose column ``text`` scores ``threshold`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in slices(batches):
            score = score_texts(model, utf8(batch.column(batch.schema.get_field_index(text))), words)
            yield batch.filter(pa.array(score < threshold))

    return docs.mapInArrow(keep, docs.schema)
