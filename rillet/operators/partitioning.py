"""Explicit repartitioning: by key, evenly at random, or into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Add the index of the partition holding each row."""
    return df.withColumn(name, F.spark_partition_id())


def key_by(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys (NULL included) share a partition.
    An explicit partition count is kept as given by adaptive execution."""
    return df.repartition(n, *keys)


def shuffle_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions whatever the keys: round-robin from a random
    start in each input partition.  The input is sorted first, so a retried task sends every
    row where it went the first time."""
    return df.repartition(n)


def gather_rows(df: DataFrame) -> DataFrame:
    """All rows in one partition.  Unlike ``coalesce(1)``, the upstream stage stays parallel."""
    return df.repartition(1)
