"""Reading the captured and landed tables from a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan because every
    job selects and filters declaratively on the returned DataFrame.
    """
    return spark.read.parquet(table_path(base_dir, name))
