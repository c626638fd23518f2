"""Quality rules: repetition limits and divergence from what a language usually looks like.

Clean text of a language has a steady mix of character classes and of common words.  The mix of
every language is measured over the whole corpus; a document far from all of them, by
Jensen-Shannon distance, is rejected.  Documents in a language that was not measured are left to the
repetition limits.  Short documents have no steady mix, so each comparison has a
minimum length below which it does not judge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.llm.words import PLAIN

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 100
MAX_CLASS_DISTANCE = 0.28
MAX_COMMON_DISTANCE = 0.38
REPEAT_WINDOW = 8

#: The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that for it as was with be by on are this from an at or have not he you",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er sie",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus",
}
_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
_COMMON_INDEX = {w.encode(): i for i, w in enumerate(_COMMON)}
_CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol", "beyond")
_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = _SPACES + bytes(range(0x80, 0xC0))  # continuation bytes are part of a counted character


def _byte_class(b: int) -> int:
    char = chr(b)
    if b > 127:
        return 6
    if char.isalpha():
        return 0 if char.islower() else 1
    return 2 if char.isdigit() else 3 if b in _SPACES else 4 if char in ".,;:!?'\"()-" else 5


_CLASS_OF = np.array([_byte_class(b) for b in range(256)], np.uint8)


def _class_counts(text: bytes) -> np.ndarray:
    return np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES))


def _common_counts(text: bytes) -> np.ndarray:
    """Counts of the common words, and of all other words last.  A-Z count as a-z."""
    words = text.translate(PLAIN).split()
    found = [i for i in map(_COMMON_INDEX.get, words) if i is not None]
    counts = np.bincount(np.array(found, np.int64), minlength=len(_COMMON) + 1)
    counts[-1] = len(words) - len(found)
    return counts


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Shares of character classes and of common words per language, over all documents.

    Only the languages with a list of common words count, so the result is small.  Documents in
    other or unknown languages are left out.
    """
    source = docs.select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text")).where(
        F.col("lang").isin(list(COMMON_WORDS)) & F.col("text").isNotNull()
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for key, value in zip(batch.column("lang").to_pylist(), batch.column("text")):
                both = np.concatenate([_class_counts(value.as_py()), _common_counts(value.as_py())])
                sums[key] = sums[key] + both if key in sums else both
        for key, counts in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(counts)), pa.array(np.arange(len(counts))), pa.array(counts)], names=["lang", "place", "n"]
            )

    totals = source.mapInArrow(run, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for row in totals.collect():  # languages x (classes + common words)
        profiles.setdefault(row["lang"], np.zeros(len(_CLASSES) + len(_COMMON) + 1))[row["place"]] = row["n"]
    return {key: (_shares(c[: len(_CLASSES)]), _shares(c[len(_CLASSES) :])) for key, c in profiles.items()}


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / max(1, counts.sum())


def divergence(p: np.ndarray, references: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) from ``p`` to the nearest row of ``references``."""
    middle = (p + references) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return float(np.sqrt(np.maximum(entropy(middle) - (entropy(p) + entropy(references)) / 2, 0)).min())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of eight words found twice or more."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(REPEAT_WINDOW):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    places: dict[tuple, list[int]] = {}  # equal hashes are compared word for word
    for i in np.union1d(order[1:][same], order[:-1][same]).tolist():
        places.setdefault(tuple(words[i : i + REPEAT_WINDOW]), []).append(i)
    covered = np.zeros(len(words) + 1, np.int64)
    for starts in places.values():
        if len(starts) > 1:
            covered[starts] += 1
            np.subtract.at(covered, np.array(starts) + REPEAT_WINDOW, 1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """All columns of ``docs`` plus a struct ``quality``: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, class_distance, common_distance, base_failed and kept.

    ``base_failed`` marks documents with under 20 words or over 30 % repeated words.  A distance is
    null where the text is too short for it or its language was not measured.  A null text has no
    words, and a very long one is judged whole.  Every row is judged on its own, so repeated rows get
    equal results, and an empty table gives no rows.  An existing column ``quality`` is replaced.
    """
    profiles = language_profiles(docs, text, lang)
    references = [np.array([p[i] for p in profiles.values()]) for i in (0, 1)]
    fields = [pa.field(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [pa.field(n, pa.float64()) for n in ("class_distance", "common_distance")]
    fields += [pa.field(n, pa.bool_()) for n in ("base_failed", "kept")]

    def judge(value: bytes, language: str | None) -> tuple:
        words = value.split()
        lines = [line for line in value.split(b"\n") if line and not line.isspace()]
        chars = len(value.translate(None, _NOT_COUNTED))
        repeated = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
        classes = common = None
        if language in profiles and chars >= MIN_CHARS_FOR_CLASSES:
            classes = divergence(_shares(_class_counts(value)), references[0])
        if language in profiles and len(words) >= MIN_WORDS_FOR_COMMON:
            common = divergence(_shares(_common_counts(value)), references[1])
        far = (classes or 0) > MAX_CLASS_DISTANCE or (common or 0) > MAX_COMMON_DISTANCE
        symbols = len(value) - len(value.translate(None, _SYMBOLS))
        return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, classes, common, failed, not (failed or far)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(lang).to_pylist()
            judged = zip(*[judge((v.as_py() or "").encode(), language) for v, language in zip(batch.column(text), languages)])
            columns = [pa.array(values, field.type) for values, field in zip(judged, fields)]
            if columns:
                quality = pa.StructArray.from_arrays(columns, fields=fields)
                kept = [i for i, name in enumerate(batch.schema.names) if name != "quality"]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i) for i in kept], quality], names=[*[batch.schema.names[i] for i in kept], "quality"]
                )

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    judged = StructType.fromDDL(f"{counts}, class_distance double, common_distance double, base_failed boolean, kept boolean")
    schema = docs.drop("quality").schema.add("quality", judged)
    return docs.mapInArrow(run, schema)
