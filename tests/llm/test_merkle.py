"""Proofs against a tree built in plain Python, and changed rows that must not pass."""

import hashlib

from pyspark.sql import functions as F

from tidewater.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root and, for each node, what stands before and behind it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[i].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
            at[i] = place // 16
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_row_hash_tells_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "é"), (None, None)], "a string, b string")
    found = [r[0] for r in rows.select(merkle.row_hash("a", "b")).collect()]
    assert found == [sha("2:é", "-"), sha("0:", "2:é"), sha("--")]


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 1, "b": 300, "é": 17, "a": 16, "": 2, **{f"s{i:02}": 1 for i in range(15)}}
    rows = [(i, s, sha(f"{s} {i}"), "clash") for s, n in sizes.items() for i in range(n)]
    rows += [(None, "b", sha("no id"), "clash"), (5, "b", sha("b 5"), "clash")]
    frame = spark.createDataFrame(rows, "id long, source string, leaf string, root string").repartition(5)
    found = merkle.prove(frame, "source", "id", "leaf")
    assert found.columns == ["id", "source", "leaf", "subroot", "root", "path"]
    found = [(r["source"], -1 if r["id"] is None else r["id"], r["leaf"], r["subroot"], r["root"],
              tuple(map(tuple, r["path"]))) for r in found.collect()]
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    held = [sorted((-1 if i is None else i, leaf) for i, s, leaf, _ in rows if s == source) for source in order]
    trees = [tree([leaf for _, leaf in group]) for group in held]
    root, tops = tree([subroot for subroot, _ in trees])
    expected = [(source, i, leaf, subroot, root, tuple(path + top)) for source, group, (subroot, paths), top in
                zip(order, held, trees, tops) for (i, leaf), path in zip(group, paths)]
    key = lambda r: (r[0] or "", r[0] is None, r[1:3], r[5])
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = spark.range(40).select("id", (F.col("id") % 3).cast("string").alias("source"), merkle.row_hash("id").alias("leaf"))
    found = merkle.prove(rows, "source", "id", "leaf")
    seen = F.when(F.col("id") % 7 == 0, merkle.row_hash(F.col("id") + 1)).otherwise(F.col("leaf"))
    found = found.select("id", (merkle.fold(seen, F.col("path")) == F.col("root")).alias("same")).collect()
    assert {r["id"] for r in found if not r["same"]} == set(range(0, 40, 7)) and len(found) == 40


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "x")], "id long, source string, leaf string")
    row = merkle.prove(one, "source", "id", "leaf").first()
    assert (row["subroot"], row["root"], row["path"]) == ("x", "x", [])
    assert merkle.prove(one.limit(0), "source", "id", "leaf").count() == 0
