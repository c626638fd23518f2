"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillet.session import run_folder


def saved(df: DataFrame, job: str = "corpus") -> DataFrame:
    """Write ``df`` once and return it as read back.  Later steps neither repeat its work nor
    depend on the executors that did it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
