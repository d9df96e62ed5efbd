import random

import pytest

from pyspark.sql import functions as F

from tidewater.operators.carry import carry_forward


def _brute(rows, backward, include_current):
    out = {}
    by_key = {}
    for seq, key, val in rows:
        by_key.setdefault(key, []).append((seq, val))
    for key, items in by_key.items():
        items.sort()
        for i, (seq, _) in enumerate(items):
            if backward:
                cand = items[i if include_current else i + 1:]
            else:
                cand = list(reversed(items[:i + 1 if include_current else i]))
            out[seq] = next((v for _, v in cand if v is not None), None)
    return out


@pytest.mark.parametrize("width", [1, 7, 1000])
@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
def test_carry_matches_brute_force(spark, width, backward, include_current):
    rng = random.Random(width * 10 + backward * 2 + include_current)
    rows = []
    for seq in range(300):
        # key 7 is hot: about a third of the rows; some keys are NULL
        key = 7 if rng.random() < 0.33 else rng.choice([1, 2, 3, None])
        val = rng.choice([None, None, rng.randint(0, 99)])
        rows.append((seq, key, val))
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    got = carry_forward(df, "seq", F.col("v"), "out", keys=["k"], width=width,
                        include_current=include_current, backward=backward)
    result = {r.seq: r.out for r in got.collect()}
    assert result == _brute(rows, backward, include_current)


def test_carry_without_keys_and_several_values(spark):
    rows = [(i, i if i % 5 == 0 else None, -i if i % 3 == 0 else None) for i in range(50)]
    df = spark.createDataFrame(rows, "seq long, a long, b long")
    got = carry_forward(df, "seq", {"pa": F.col("a"), "pb": F.col("b")}, width=4)
    res = {r.seq: (r.pa, r.pb) for r in got.collect()}
    for i in range(50):
        assert res[i] == ((i // 5) * 5, -((i // 3) * 3))
