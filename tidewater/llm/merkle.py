"""A manifest that proves what a dataset holds: a Merkle tree over its rows.

The rows of a source, in the order of their ids, are the leaves of a tree in which
every node hashes up to ``FANOUT`` children.  The roots of the sources' trees are in turn
the leaves of one tree, whose root stands for the whole dataset.

A level of the tree is one aggregation: conditional aggregates spread the children of each
parent into as many columns as there are slots.  All columns joined give the parent's
hash; all but a child's own are its siblings, which prove the child to whoever knows the
root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import scratch_path

#: Children of a node.
FANOUT = 16

#: What stands next to a node on the way up: the hashes before and behind it, joined.
STEP = "struct<before: string, behind: string>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length in front, or ``-`` for a null."""
    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that ``node`` leads to with the siblings on its ``path``."""
    return F.aggregate(path, node, lambda h, step: F.sha2(F.concat(step["before"], h, step["behind"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a ``path`` as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["behind"])), "")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(df: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row, from 0, among those of the same ``tree``
    (never null).  Nulls come first; equal rows take any order.

    The rows are dealt to tasks by ranges, so a large tree is spread over many; only
    the counts of the ranges are summed up in order.
    """
    part, tie = "__part", "__tie"
    ranges = [F.col(c).asc_nulls_first() for c in (tree, *order, tie)]
    df = df.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*ranges)
    df = _stored(df.withColumn(part, F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(tree).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(tree, part).agg(F.count("*").alias("__n")).select(
        tree, part, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(tree, part).orderBy(*ranges[1:])) - 1
    return df.withColumn(name, within).join(counts, [tree, part]).withColumn(
        name, F.col(name) + F.col("__before")).drop(part, tie, "__before")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from their leaves ``nodes``: tree, place, n (of leaves in the tree), hash.

    Returns the levels above the leaves, lowest first, each with the children of every
    node, and the root of every tree.
    """
    slot, levels = F.col("place") % FANOUT, []
    roots = nodes.where("n = 1").select("tree", "hash")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        spread = [F.max(F.when(slot == s, F.col("hash"))).alias(f"c{s}") for s in range(FANOUT)]
        parents = nodes.where("n > 1").groupBy(
            "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("n") / FANOUT).alias("n")).agg(*spread)
        columns = [f"c{s}" for s in range(FANOUT)]
        nodes = _stored(parents.select("tree", "place", "n", F.array(*columns).alias("children"),
                                       F.sha2(F.concat_ws("", *columns), 256).alias("hash")), "level")
        levels.append(nodes)
        roots = roots.union(nodes.where("n = 1").select("tree", "hash"))
        most = -(-most // FANOUT)
    return levels, roots


def _descend(levels: list[DataFrame], leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Add path and subroot to ``leaves``, given those of every tree's root in ``above``."""
    slot, parents = (F.col("place") % FANOUT).cast("int"), None
    for nodes in [*reversed(levels), leaves]:
        found = nodes.where("n = 1").join(above, "tree")
        if parents is not None:
            inner = nodes.where("n > 1").withColumn("parent", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "parent"])
            step = F.struct(F.array_join(F.slice("run", F.lit(1), slot), "").alias("before"),
                            F.array_join(F.slice("run", slot + 2, F.lit(FANOUT)), "").alias("behind"))
            inner = inner.withColumn("path", F.concat(F.array(step), "path")).drop("parent", "run")
            found = found.unionByName(inner)
        if nodes is not leaves:
            parents = found.select("tree", F.col("place").alias("parent"), F.col("children").alias("run"), "path", "subroot")
    return found


def prove(rows: DataFrame, source: str, order: str, leaf: str) -> DataFrame:
    """Add subroot, root and path to ``rows``, which has the hash of each row in ``leaf``.

    Leaves ascend by ``order`` within their ``source``, and sources by their UTF-8 bytes;
    nulls come first, and rows that are equal in ``order`` follow their hashes.
    ``subroot`` is the root of the source's tree and ``root`` that of all.  ``path`` lists
    what stands next to the row's node on every level.  A source with one row, and a
    dataset with one source, add no level.  Columns of ``rows`` with those three names are
    replaced.  Without rows there is no result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    rows = _stored(rows.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), F.col(order).alias("order"),
                               F.col(leaf).alias("hash")), "leaves")
    sources = rows.groupBy("source").agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    sources = _stored(_numbered(sources, "all", ["source"], "tree").withColumnRenamed("source", "of"), "sources")
    leaves = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).select("row", "tree", "n", "order", "hash")
    leaves = _stored(_numbered(leaves, "tree", ["order", "hash"], "place"), "leaves")
    levels, subroots = _grow(leaves.select("tree", "place", "n", "hash"))
    # The sources' roots are the leaves of the uppermost tree.
    tops = _stored(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                   F.lit(sources.count()).alias("n"), "hash"), "subroots")
    top_levels, roots = _grow(tops)
    root = roots.first()
    above = rows.sparkSession.range(1).select(
        F.lit(0).alias("tree"), F.array().cast(f"array<{STEP}>").alias("path"), F.lit("").alias("subroot"))
    tops = _descend(top_levels, tops, above).select(F.col("place").alias("tree"), "path", F.col("hash").alias("subroot"))
    return _descend(levels, leaves, tops).select("row.*", "subroot", F.lit(root and root["hash"]).alias("root"), "path")
