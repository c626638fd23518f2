"""Token-level operators over text lines: tokenize, annotate, measure, filter and count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import contains_text, split_keep_inner, utf16_length
from rillet.operators.ordered import running


def tokenize(
    df: DataFrame,
    text: str = "line",
    keep: Sequence[str] = ("line_id",),
    token: str = "token",
    position: str = "position",
    sep: str = " ",
) -> DataFrame:
    """One row per token: the ``keep`` columns, the 0-based ``position`` and the ``token``.

    Lines split at every ``sep`` with Java semantics (inner and leading empty tokens kept,
    trailing ones dropped); tokens are verbatim and compared exactly.
    """
    return df.select(
        *keep, F.posexplode(split_keep_inner(text, sep)).alias(position, token)
    ).withColumn(position, F.col(position).cast("int"))


def annotate(df: DataFrame, constants: dict[str, Column | object]) -> DataFrame:
    """Attach constant columns, e.g. ``{"one": 1}`` or ``{"tag": "x", "one": 1}``."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in constants.items()})


def with_length(df: DataFrame, token: str = "word", length: str = "length") -> DataFrame:
    """Add the token length in UTF-16 code units."""
    return df.withColumn(length, utf16_length(token))


def drop_containing(df: DataFrame, needle: str, token: str = "word") -> DataFrame:
    """Keep tokens that do not contain ``needle`` (case-sensitive)."""
    return df.where(~contains_text(token, needle))


def count_tokens(df: DataFrame, by: Sequence[str] = ("word",), count: str = "count") -> DataFrame:
    """Occurrences per distinct value of ``by``; partial counts are combined before the
    shuffle, so a frequent token costs no more than a rare one."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count))


def approx_distinct_tokens(
    df: DataFrame, by: Sequence[str], token: str = "word", out: str = "distinct_words", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(token, rsd).alias(out))


def lines_before_files(df: DataFrame) -> DataFrame:
    """One row per file: ``_before``, the lines of the files that landed earlier."""
    files = df.groupBy("file_time", "file_name").agg(F.max("line_no").alias("_lines"))
    earlier = Window.orderBy("file_time", "file_name").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.select("file_time", "file_name", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))


def with_line_position(df: DataFrame, out: str = "line_position", files: DataFrame | None = None) -> DataFrame:
    """Add the number of the line over all files in order of landing: the lines of earlier files
    plus ``line_no``.  It rises within a file too, so one large file can be cut into slices.
    ``files`` is ``lines_before_files(df)`` where a job has it stored already."""
    files = lines_before_files(df) if files is None else files
    return df.join(files, ["file_time", "file_name"]).withColumn(out, F.col("_before") + F.col("line_no")).drop("_before")


def running_token_count(
    df: DataFrame,
    order: Sequence[str],
    by: str | Column,
    token: str = "word",
    out: str = "running_count",
) -> DataFrame:
    """At every occurrence, the number of occurrences of the same token so far in ``order``.

    ``by`` is a numeric column that rises with ``order`` (for files: the line position); it cuts the
    ordering into slices so a very frequent token is counted by many tasks.
    """
    return running(df, [token], order, by, {out: ("count", F.lit(1))})
