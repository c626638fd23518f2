"""Stateless record operators: projection, rendering, filters, routing, merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.records import format_student
from rillet.functions.text import contains_text, equals_ignore_case

MAIN = "main"


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep only ``columns``; Spark prunes the rest at the scan."""
    return df.select(*columns)


def render(df: DataFrame, keep: Sequence[str] = (), out: str = "text", **fields: str) -> DataFrame:
    """Render each record in the ``Student{...}`` text form (field names map through ``fields``)."""
    return df.select(*keep, format_student(**fields).alias(out))


def with_label(text: str | Column, label: str | None) -> Column:
    """Prefix ``label> `` to a printed row; no prefix without a label."""
    c = F.col(text) if isinstance(text, str) else text
    return c if label is None else F.concat(F.lit(f"{label}> "), c)


def where_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` anywhere, case-sensitive."""
    return df.where(contains_text(column, needle))


def where_equals_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` after lower-casing both; NULL never matches."""
    return df.where(equals_ignore_case(column, value))


def route_column(predicate: Column, side: str, main: str = MAIN) -> Column:
    """The route of a row: ``side`` where ``predicate`` holds, else ``main`` (NULL goes to main)."""
    return F.when(predicate, F.lit(side)).otherwise(F.lit(main))


def split_routes(df: DataFrame, predicate: Column, side: str, route: str = "route", main: str = MAIN) -> DataFrame:
    """Tag every row with its route; the routes partition the input."""
    return df.withColumn(route, route_column(predicate, side, main))


def route_outputs(df: DataFrame, routes: Sequence[str], route: str = "route") -> dict[str, DataFrame]:
    """Each route as its own DataFrame (a filter over the tagged rows)."""
    return {r: df.where(F.col(route) == r).drop(route) for r in routes}


def co_map(a: DataFrame, fa, b: DataFrame, fb) -> DataFrame:
    """Map two inputs each with its own function into one output; rows are never matched.

    ``fa`` and ``fb`` take a DataFrame and return DataFrames with the same column names.
    """
    return fa(a).unionByName(fb(b))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Concatenate same-shaped inputs by column name, keeping duplicates."""
    out = first
    for o in others:
        out = out.unionByName(o)
    return out
