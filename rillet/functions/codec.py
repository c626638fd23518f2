"""Message payload decoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_or_replaced(value: str | Column) -> Column:
    """Binary payload decoded as UTF-8, each invalid byte sequence replaced by U+FFFD.
    NULL stays NULL and an empty payload is the empty string."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: str | Column) -> Column:
    """True when a binary payload is valid UTF-8 (NULL for a NULL payload)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def utf8_bytes(text: str | Column) -> Column:
    """Text encoded as UTF-8 bytes, the payload of a message."""
    return F.encode(_col(text), "UTF-8")
