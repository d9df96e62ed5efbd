"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that every node of ``links`` (a, b: long) can reach.

    Returns node and component.  Alternates between linking every node's larger
    neighbours and all its smaller neighbours to its smallest one, which needs
    few rounds however long the chains are.  Each round is an aggregate and a
    join on nodes, and is stored in the shared checkpoint folder, so that a lost
    executor costs no earlier round.
    """
    checkpoint_root(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = now.distinct().checkpoint()
    before = None
    while True:
        large = _to_smallest(now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger=True)
        now = _to_smallest(large, larger=False).checkpoint()
        # Two rounds with the same links are the end: every node points at its component.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = state


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours ``b`` of each node ``a`` to its smallest neighbour or
    itself: those larger than the node, or, where all are smaller, all of them
    and the node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = edges.join(least, "a")
    if larger:
        found = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return found.where("a <> b").distinct()
