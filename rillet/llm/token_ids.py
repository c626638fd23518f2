"""Token ids of whole texts, from a public tokenizer file.

Byte-level BPE never joins text across a space that is followed by a non-space character, nor
across the border between a word and the punctuation after it.  So a text is cut into such pieces
and each distinct piece is tokenized once per task.  Natural text repeats its words, which makes
this several times faster than tokenizing every text from scratch, with the same ids.  Whatever is
not a plain word with optional punctuation goes through the tokenizer's full path, and texts with
runs of white space, where cuts are not safe, or with a special token such as an end mark go there
whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 64 * 2**20
SEGMENT = 2**20  # characters of a long text that are split into pieces at a time
_ENTRY_BYTES = 180  # what a short remembered piece takes beside its text and ids
_PUNCTUATION = ".,;:!?#$%&*|"
_encoders: dict[int, TokenEncoder] = {}


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes every byte as a printable letter: itself where it is printable,
    otherwise the next free letter from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizers library does by default:
    a special token's text becomes that token.  Remembers pieces in up to ``cache_bytes`` of memory."""

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self._id_bytes = [number.to_bytes(4, "little") for number in range(self._tokenizer.get_vocab_size())]
        self._cache_bytes = cache_bytes
        self.forget()

    def forget(self) -> None:
        """Free the remembered pieces."""
        self._ids: dict[str, bytes] = {}
        self._mark_ids: dict[str, bytes] = {}
        self._free = self._cache_bytes

    def _encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _encode_unit(self, letters: str) -> bytes:
        """A word or a run of punctuation, written in byte letters, which the BPE model takes as one unit."""
        return b"".join([self._id_bytes[t.id] for t in self._model.tokenize(letters)])

    def _encode_piece(self, piece: str) -> bytes:
        word = piece.rstrip(_PUNCTUATION)
        bare = word.removeprefix(" ")
        if not bare.isalpha():
            return self._encode_whole(piece)
        if not word.isascii():
            if max(word) > "\u024f":
                return self._encode_whole(piece)
            bare = bare.encode().decode("latin-1").translate(_LETTERS)
        ids = self._ids.get(word) or self._encode_unit(_LETTERS[32] + bare if word[0] == " " else bare)
        if word == piece:
            return ids
        marks = piece[len(word) :]
        if marks not in self._mark_ids:
            self._mark_ids[marks] = self._encode_unit(marks)
        return ids + self._mark_ids[marks]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        special = any(token in text for token in self._special)
        if special or "\0" in text or " ".join(text.split()) != text.replace("\n", " "):
            return self._encode_whole(text)
        segments, at = [], 0
        while at < len(text):
            cut = text.find(" ", at + SEGMENT)
            cut = len(text) if cut < 0 else cut
            segments.append(self._encode_segment(text[at:cut]))
            at = cut
        return segments[0] if len(segments) == 1 else b"".join(segments)

    def _encode_segment(self, text: str) -> bytes:
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        new = set(pieces).difference(self._ids)
        if self._free < 0:
            self.forget()
            new = set(pieces)
        known = self._ids
        for piece in new:
            ids = known[piece] = self._encode_piece(piece)
            self._free -= _ENTRY_BYTES + len(piece) + len(ids)
        return b"".join(map(known.__getitem__, pieces))


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send the tokenizer file (a few MB, whatever the corpus) to the executors.  ``path`` defaults
    to the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@contextmanager
def task_encoder(shared: Broadcast) -> Iterator[TokenEncoder]:
    """The encoder of a shared tokenizer for one task.  A worker keeps the tokenizer between its tasks,
    but the remembered pieces are freed at the end of each."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TokenEncoder(shared.value)
    try:
        yield _encoders[key]
    finally:
        _encoders[key].forget()
