"""Words of texts as column expressions and as byte operations.

A *plain word* is a run of digits, letters a-z (A-Z count as a-z) and characters beyond ASCII;
everything else separates words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Maps UTF-8 bytes so that ``text.translate(PLAIN).split()`` gives the plain words.
PLAIN = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters else b if chr(b) in string.digits or b > 127 else 32
    for b in range(256)
)
#: Lower-cases A-Z in UTF-8 bytes.
LOWER = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else b for b in range(256))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` is faster and means the same where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_hashes(text: str) -> Column:
    """64-bit hashes of the plain words in order.  Text that starts or ends with separators has the
    hash of the empty string there."""
    return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), lambda w: F.xxhash64(lower_ascii(w)))


def count_words(text: str) -> Column:
    """Number of plain words; 0 for null."""
    pieces = F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS)
    return F.transform(
        F.array(pieces),
        lambda p: F.greatest(F.size(p) - (p[0] == "").cast("int") - (F.element_at(p, -1) == "").cast("int"), F.lit(0)),
    )[0].cast("long")
