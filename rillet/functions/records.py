"""Parsing and rendering the score record ``id name score subject``.

A record line holds space-separated fields.  Fields are split as Java's ``String.split(" ")``
does, taken verbatim (no trimming, case or Unicode change), and extra fields are ignored.  The
score must be ASCII digits with an optional sign, within the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_keep_inner

# A score field: optional sign, then ASCII digits only (full-width digits are rejected).
# \z, not $: that would also match before a line break at the end.
SCORE_PATTERN = r"^[+-]?[0-9]+\z"

# Reasons a line is not a record.
SHORT = "short"
BAD_SCORE = "bad_score"
NOT_UTF8 = "not_utf8"
NULL_VALUE = "null_value"

RECORD_FIELDS = ("id", "name", "score", "subject")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_of(field: Column) -> Column:
    """The 32-bit score a field spells, or NULL if it is not a well-formed score."""
    return F.when(field.rlike(SCORE_PATTERN), field.try_cast("int"))


def parse_record_columns(line: str | Column) -> dict[str, Column]:
    """Column expressions for ``id``, ``name``, ``score``, ``subject``, ``valid`` and ``reason``.

    ``valid`` is true for a well-formed line; for a malformed one the four fields are NULL and
    ``reason`` is ``short`` (fewer than four fields) or ``bad_score``.
    """
    fields = split_keep_inner(line, " ")
    n = F.size(fields)
    raw_score = F.get(fields, 2)
    score = score_of(raw_score)
    is_short = n < 4
    valid = (~is_short) & score.isNotNull()
    reason = F.when(is_short, F.lit(SHORT)).when(score.isNull(), F.lit(BAD_SCORE))

    def keep(c: Column) -> Column:
        return F.when(valid, c)

    return {
        "id": keep(F.get(fields, 0)),
        "name": keep(F.get(fields, 1)),
        "score": keep(score).cast("int"),
        "subject": keep(F.get(fields, 3)),
        "valid": valid,
        "reason": reason,
    }


SEPARATORS = " \t\r\n\u3000\ufeff"
FULL_WIDTH_DIGITS = "".join(chr(0xFF10 + digit) for digit in range(10))


def repaired_record_columns(line: str | Column) -> dict[str, Column]:
    """The fields of a line that only its formatting spoiled, all NULL for other lines.

    Any run of white space separates fields, and a byte-order mark counts as such.  Scores may have full-width
    digits and a fraction of zeros."""
    spaces = f"[{SEPARATORS}]+"
    fields = F.split(F.regexp_replace(_col(line), f"^{spaces}|{spaces}$", ""), spaces)
    digits = F.regexp_replace(F.translate(F.get(fields, 2), FULL_WIDTH_DIGITS, "0123456789"), r"\.0+$", "")
    score = F.when(F.size(fields) >= 4, score_of(digits))
    found = {name: F.when(score.isNotNull(), F.get(fields, place)) for name, place in (("id", 0), ("name", 1), ("subject", 3))}
    return {"id": found["id"], "name": found["name"], "score": score.cast("int"), "subject": found["subject"]}


def parse_records(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: the ``keep`` columns, the four record fields, ``valid`` and ``reason``."""
    cols = parse_record_columns(line)
    return df.select(*keep, *[cols[k].alias(k) for k in (*RECORD_FIELDS, "valid", "reason")])


def well_formed(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the well-formed records of ``df``, with the ``keep`` columns and the four fields."""
    return parse_records(df, line, keep).where("valid").drop("valid", "reason")


def format_student(
    id: str | Column = "id",
    name: str | Column = "name",
    score: str | Column = "score",
    subject: str | Column = "subject",
) -> Column:
    """Render ``Student{id='1', name='x', source=96, classes='y'}``; a NULL field prints as
    ``null`` without quotes, like Java string concatenation."""

    def quoted(c: str | Column) -> Column:
        return F.coalesce(F.concat(F.lit("'"), _col(c), F.lit("'")), F.lit("null"))

    return F.concat(
        F.lit("Student{id="),
        quoted(id),
        F.lit(", name="),
        quoted(name),
        F.lit(", source="),
        F.coalesce(_col(score).cast("string"), F.lit("null")),
        F.lit(", classes="),
        quoted(subject),
        F.lit("}"),
    )


# The delivered form.  The groups marked ?> end at the first separator and are never extended.
STUDENT_PATTERN = (
    r"(?s)\AStudent\{id='(?>(.*?)', name=')(?>(.*?)', source=)(0|-?[1-9][0-9]*), classes='(.*)'\}\z"
)


def parse_student(text: str | Column) -> dict[str, Column]:
    """The fields of a record rendered by ``format_student``; ``score`` is NULL for any other text."""
    def group(i: int) -> Column:
        return F.regexp_extract(_col(text), STUDENT_PATTERN, i)

    return {"id": group(1), "name": group(2), "score": group(3).try_cast("int"), "subject": group(4)}
