"""Comparing two copies of a table bucket by bucket against comparing all rows."""

import random

from tidewater.operators.reconcile import compare_buckets, differing_rows

SHAPE = "id long, a string, b decimal(9,2), _lsn long"


def copies():
    rng = random.Random(5)
    source = {i: (rng.choice(["x", "X", None, ""]), rng.choice([None, 1, 2])) for i in range(400)}
    source[-2**63], source[2**63 - 1] = ("low", 1), ("high", None)
    replica = dict(source)
    for i in (3, 50, 2**63 - 1):
        del replica[i]
    replica |= {1000: ("new", 1), 7: (None if source[7][0] else "y", source[7][1]), 8: ("both", 9)}
    return source, replica


def test_only_differing_keys_are_found(spark):
    source, replica = copies()
    frames = [spark.createDataFrame([(i, a, None if b is None else str(b), n) for i, (a, b) in rows.items()],
                                    "id long, a string, b string, _lsn long").selectExpr("id", "a", f"cast(b as {kind}) b", "_lsn")
              for n, (rows, kind) in enumerate(((source, "decimal(9,2)"), (replica, "decimal(12,4)")))]
    found, rows = differing_rows(*frames, ["id"], buckets=64)
    expected = {(str(i), "missing", ()) for i in source.keys() - replica.keys()}
    expected |= {(str(i), "extra", ()) for i in replica.keys() - source.keys()}
    expected |= {(str(i), "stale", tuple(c for c, x, y in zip("ab", source[i], replica[i]) if x != y))
                 for i in source.keys() & replica.keys() if source[i] != replica[i]}
    assert {(r["row_key"], r["status"], tuple(r["diff_columns"])) for r in found.collect()} == expected
    assert rows == (len(source), len(replica))
    changed = compare_buckets(frames[0].drop("b"), frames[1].drop("b"), ["id"], ["a"], 64).where("not same").count()
    assert 0 < changed <= 6


def test_a_null_in_another_column_is_a_difference(spark):
    sides = [spark.createDataFrame([row], "id long, a string, b string") for row in ((1, "x", None), (1, None, "x"))]
    assert [r["diff_columns"] for r in differing_rows(*sides, ["id"])[0].collect()] == [["a", "b"]]
