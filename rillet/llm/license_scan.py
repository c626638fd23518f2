"""License notices in texts, by an exact set-similarity join of text blocks and notice templates.

Templates of similar length are searched together.  For each such group a text is cut into overlapping
blocks of words, so that every passage as long as the group's longest template lies whole in one block.
A block meets a template when it contains at least the template's share of its distinct words.  To find
these pairs without comparing all:

* the templates' words are ordered from globally rarest to most frequent, counted over all texts;
* a block that meets a template must contain one of its few rarest words (its *prefix*);
* the first shared word's places in both orders, and the lengths, bound the overlap still possible.

The templates are a short list, so they travel to the texts, which stay where they are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import license_texts
from rillet.llm.words import PLAIN

SHORT_WORDS = 32  # templates up to this length share one block size; from there each doubling has its own


class Template(NamedTuple):
    """A notice to find.  A ``phrase`` must stand word for word; else ``share`` of its words do."""

    label: str
    text: str
    share: float = 0.9
    phrase: bool = False

    @property
    def words(self) -> list[bytes]:
        return self.text.encode().translate(PLAIN).split()


TEMPLATES = (
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    Template("cc0", "dedicated to the public domain under cc0"),
    Template("mit", license_texts.MIT),
    Template("bsd", license_texts.BSD_2_CLAUSE),
    Template("isc", license_texts.ISC),
    Template("apache-2.0", license_texts.APACHE_2_NOTICE),
    Template("gpl", license_texts.GPL_3_NOTICE),
    Template("mpl-2.0", license_texts.MPL_2_NOTICE),
)


class _Index:
    """Templates of similar length in global word order, reachable by the words of their prefixes."""

    def __init__(self, templates: Sequence[Template], frequency: dict[bytes, int]):
        self.templates = templates
        self.phrases = [t.words for t in templates]
        self.words = [sorted(set(p), key=lambda w: (frequency.get(w, 0), w)) for p in self.phrases]
        self.rank = {w: i for i, w in enumerate(sorted(set().union(*self.phrases), key=lambda w: (frequency.get(w, 0), w)))}
        self.needed = [math.ceil(t.share * len(w) - 1e-9) for t, w in zip(templates, self.words)]
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.words):
            for place in range(len(words) - self.needed[number] + 1):
                self.prefixes[words[place]].append((number, place))
        self.width = max(map(len, self.phrases))

    def block_matches(self, block: list[bytes]) -> dict[int, float]:
        """Templates that the block meets, and the share of their words in it."""
        words = sorted(self.rank.keys() & set(block), key=self.rank.__getitem__)
        seen: set[int] = set()
        matches = {}
        for here, word in enumerate(words):
            for number, place in self.prefixes.get(word, ()):
                template, needed = self.words[number], self.needed[number]
                if number in seen or len(words) < needed:
                    continue
                seen.add(number)
                if min(len(template) - place, len(words) - here) >= needed:
                    overlap = len(set(template).intersection(words))
                    if overlap >= needed:
                        matches[number] = overlap / len(template)
        return matches

    def find(self, words: list[bytes]) -> list[dict]:
        """All matches in a text: phrases at each place where they stand, notices at their block."""
        if self.prefixes.keys().isdisjoint(words):
            return []
        found, phrases = [], set()
        for start in range(0, max(1, len(words) - self.width), self.width):
            block = words[start : start + 2 * self.width]
            for number, share in self.block_matches(block).items():
                template = self.templates[number]
                if template.phrase:
                    phrases.add(number)
                else:
                    found.append(
                        {"label": template.label, "phrase": False, "start": start, "words": len(block), "share": share}
                    )
        for number in phrases:
            phrase = self.phrases[number]
            for start, word in enumerate(words):
                if word == phrase[0] and words[start : start + len(phrase)] == phrase:
                    label = self.templates[number].label
                    found.append({"label": label, "phrase": True, "start": start, "words": len(phrase), "share": 1.0})
        return found


def _by_length(templates: Sequence[Template]) -> list[list[Template]]:
    """Groups of templates that can share a block size: a long block would hold the words of a short notice by chance."""
    groups = defaultdict(list)
    for template in templates:
        groups[(max(SHORT_WORDS, len(template.words)) - 1).bit_length()].append(template)
    return list(groups.values())


def _texts(docs: DataFrame, text: str, *others: str) -> DataFrame:
    return docs.select(*[F.col(c) for c in others], F.col(text).cast("binary").alias("_text"))


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of the (small) vocabulary stands in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for value in batch.column("_text"):
                words = (value.as_py() or b"").translate(PLAIN).split()
                for word in filter(counts.__contains__, words):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    totals = _texts(docs, text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in totals.collect()}


def find_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words`` and ``matches``, an array of struct<label,
    phrase, start, words, share> with places in words from 0.

    A null text has no words, and a very long one is searched whole.  Repeated rows each get their result, and an
    empty table gives no rows.  Other columns are ignored.
    """
    frequency = word_frequencies(docs, set().union(*[t.words for t in templates]), text)
    indexes = [_Index(group, frequency) for group in _by_length(templates)]
    match = pa.struct([
        ("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("words", pa.int64()), ("share", pa.float64())
    ])

    def find(words: list[bytes]) -> list[dict]:
        return [found for index in indexes for found in index.find(words)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(value.as_py() or b"").translate(PLAIN).split() for value in batch.column("_text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(map(len, texts), pa.int64()), pa.array(map(find, texts), pa.list_(match))],
                names=[doc_id, "n_words", "matches"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, n_words long, matches array<struct<label: string, phrase: boolean, start: long, words: long, share: double>>"
    return _texts(docs, text, doc_id).mapInArrow(run, schema)
