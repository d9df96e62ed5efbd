"""Resharding: the cheapest flow, near equal shards, and files that can stay."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import sharding


def cheapest(sizes, capacities, cost):
    """The least cost of sending single bytes, by trying every way."""
    slots = [j for j, n in enumerate(capacities) for _ in range(n)]
    units = [i for i, n in enumerate(sizes) for _ in range(n)]
    return min(sum(cost[i][j] for i, j in zip(units, way)) for way in itertools.permutations(slots, len(units)))


def test_no_flow_is_cheaper():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes, capacities = rng.integers(0, 3, 3), rng.integers(1, 3, 4)
        if sizes.sum() > capacities.sum():
            with pytest.raises(ValueError):
                sharding.transfers(sizes, capacities)
            continue
        cost = rng.integers(0, 6, (3, 4)).astype(float)
        flow = sharding.transfers(sizes, capacities, cost)
        assert (flow.sum(1) == sizes).all() and (flow.sum(0) <= capacities).all() and (flow >= 0).all()
        assert (flow * cost).sum() == cheapest(sizes, capacities, cost)


def test_only_what_is_too_much_moves():
    flow = sharding.transfers(np.array([10, 7, 3, 4]), np.array([8, 8, 8]))
    assert np.diag(flow).tolist() == [8, 7, 3] and flow.sum() == 24


@pytest.fixture
def docs(spark):
    rows = [(i, "é" * (i * 37 % 200) if i % 9 else None, i % 3, "clash") for i in range(3000)]
    rows += [(None, "no id", 0, ""), (None, None, 0, ""), (7, "twice", 1, ""), (7, "twice", 1, ""), (8, "long " * 900, 2, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, size string").repartition(4)


def test_shards_are_near_equal(spark, docs, tmp_dir):
    path = os.path.join(tmp_dir, "shards")
    sharding.reshard(docs, F.col("shard"), 7, path, file_bytes=20_000)
    rows = spark.read.parquet(path).select("row.*").collect()
    assert sorted(map(str, rows)) == sorted(map(str, docs.collect()))
    found = spark.read.parquet(path).drop("row").toPandas()
    bytes_of = found.groupby("shard")["size"].sum()
    assert len(bytes_of) == 7 and bytes_of.max() - bytes_of.min() < 200
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    # The three old shards keep what fits them.
    stays = found[found.shard == found.old_shard]["size"].sum()
    assert stays > 0.97 * 3 * bytes_of.mean()


def test_shards_that_stay_are_not_written(spark, docs, tmp_dir):
    first, second = os.path.join(tmp_dir, "first"), os.path.join(tmp_dir, "second")
    sharding.reshard(docs, F.lit(0), 4, first)
    old = spark.read.parquet(first)
    # One more row goes to shard 2, which is then too large.
    more = old.where("shard = 2").limit(1).withColumn("row", F.col("row").withField("text", F.lit("x" * 30_000)))
    rows = old.unionByName(more.withColumn("row", F.col("row").withField("doc_id", F.lit(9_999).cast("long"))))
    rows = rows.select("row.doc_id", "row.text", F.col("shard").alias("lies_in"))
    changed = sharding.reshard(rows, F.col("lies_in"), 4, second, only_changed=True, slack=0.02)
    assert {r["shard"] for r in spark.read.parquet(second).select("shard").distinct().collect()} == changed
    assert sharding.reshard(old.select("row.*", F.col("shard").alias("lies_in")), F.col("lies_in"), 4,
                            os.path.join(tmp_dir, "third"), only_changed=True, slack=0.02) == set()


def test_no_rows(spark, docs, tmp_dir):
    assert sharding.reshard(docs.limit(0), F.col("shard"), 5, os.path.join(tmp_dir, "none")) == set()


def test_file_numbers(spark):
    names = ["s3://b/part-00041-ab.snappy.parquet", "/x/part-7.parquet", "/x/part-3/docs.parquet", ""]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in frame.select(sharding.file_number(F.col("name"), 40)).collect()] == [1, 7, 0, 0]
