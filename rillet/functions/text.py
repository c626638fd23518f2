"""Tokenizing and measuring text with Java string semantics, as JVM-side column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(text: str | Column, sep: str = " ") -> Column:
    """Split at every ``sep`` like Java's ``String.split``: leading and inner empty pieces are
    kept, trailing empty pieces are dropped.

    An empty string gives one empty piece, a string made only of ``sep`` gives none, and NULL
    stays NULL.  ``sep`` is a single literal character.
    """
    c = _col(text)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == "") & (c != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units (Java's ``String.length``): a character outside the basic
    plane counts 2, unlike Spark's ``length`` which counts code points."""
    return F.floor(F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def contains_text(text: str | Column, needle: str) -> Column:
    """Case-sensitive substring test."""
    return _col(text).contains(F.lit(needle))


def equals_ignore_case(text: str | Column, value: str) -> Column:
    """Equality after lower-casing both sides; no trimming or width folding."""
    return F.lower(_col(text)) == F.lower(F.lit(value))
