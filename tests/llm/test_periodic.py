"""Periodic runs against a search that compares all words at all lags."""

import random
from fractions import Fraction

import pytest

from tidewater.llm import periodic


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        same = [i + lag < len(words) and words[i] == words[i + lag] for i in range(len(words))]
        for i, hit in enumerate(same):
            if hit and (i == 0 or not same[i - 1]):
                length = same.index(False, i) + lag - i
                if length >= max(6, 4 * lag):
                    found.setdefault((i, length), lag)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def made_up_text(rng):
    size, kinds = rng.randrange(120), rng.choice([1, 2, 3, 6, 40])
    words = [b"%d" % rng.randrange(kinds) for _ in range(size)]
    if words and rng.random() < 0.6:
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.randrange(3, 11)
        words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
    return words + [b"end"] * rng.randrange(3) + words[:10]


def test_runs_equal_a_full_search():
    rng = random.Random(11)
    for _ in range(400):
        texts = [made_up_text(rng) for _ in range(4)]
        found = periodic.text_runs(texts)
        assert [list(map(tuple, runs)) for runs in found] == [
            sorted(plain_runs(t), key=lambda r: (r[0], r[2])) for t in texts]


def test_long_texts_of_few_words():
    rng = random.Random(12)
    words = [b"%d" % rng.randrange(500) for _ in range(3000)]
    assert periodic.text_runs([words * 40])[0] == [(0, 120_000, 3000)]


def test_rows(spark):
    texts = [None, "", "a b c", "x " + "la " * 7 + "y", "go on " * 4, "same " * 6, "ab cd\tab\ncd " * 3 + "z " * 6]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[3], ""), (3, texts[3], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic.collapse_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["kept"] for i in range(7)] == ["", "", "a b c", "x la y", "go on", "same", "ab cd z"]
    assert tuple(by_id[6]["top"]) == (0, 12, 2) and by_id[0]["top"] is None and by_id[2]["runs"] == []
    assert by_id[None]["kept"] == by_id[3]["kept"]
    digest = {r["doc_id"]: r for r in periodic.run_digests(periodic.collapse_runs(docs)).collect()}
    assert (digest[6]["n_runs"], digest[6]["exponent_milli"], digest[0]["start"]) == (2, 6000, None)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("runs", [[(0, 9, 2), (9, 12, 3)], [(0, 8, 2), (5, 8, 1)]])
def test_the_most_repeated_run_comes_first(runs):
    runs = [periodic.Run(*r) for r in runs]
    assert min(runs, key=periodic.Run.rank) == max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period))
