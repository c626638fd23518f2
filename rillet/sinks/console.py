"""Showing rows: a bounded number for tables, every micro-batch for streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.records import with_label


def labeled_lines(df: DataFrame, text: str | Column, label: str | None = None) -> DataFrame:
    """One printable line per row: ``label> text`` (no prefix without a label)."""
    return df.select(with_label(text, label).alias("text"))


def print_rows(df: DataFrame, text: str | Column, label: str | None = None, n: int = 20) -> None:
    """Show at most ``n`` labelled lines of a table."""
    labeled_lines(df, text, label).show(n, truncate=False)


def print_stream(stream: DataFrame, text: str | Column, label: str | None, checkpoint: str, **trigger) -> StreamingQuery:
    """Print every micro-batch of a stream to the console, labelled."""
    return (
        labeled_lines(stream, text, label).writeStream.format("console").option("truncate", "false")
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )
