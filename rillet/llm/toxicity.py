"""Toxicity by multiple-instance learning: only documents are labelled, sentences are scored.

A document is toxic when at least one of its sentences is.  Each sentence gets a probability from
the words in it, and a document's probability is their noisy-or: one minus the chance that no
sentence is toxic.  The word weights are fitted so that this agrees with the document labels, and
then the sentence probabilities show where the toxic passages are.  While fitting, a constant leak
absorbs labels that no sentence explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import saved
from rillet.llm.words import PLAIN

MAX_TRAINING_ROWS = 20_000  # labelled documents that the model is fitted on
MIN_DOCUMENTS = 8  # labelled documents that a word must be in
STEM_LETTERS = 4
MIN_ASSOCIATION = 4.0  # standard errors by which a word must tell the labels apart
_SENTENCE_ENDS = b".!?\n"
#: Like PLAIN, but sentence ends become line breaks.
_SENTENCES = bytes(10 if b in _SENTENCE_ENDS else PLAIN[b] for b in range(256))


def _stem(word: bytes) -> bytes:
    if word.isascii():
        return word[:STEM_LETTERS]
    return word.decode()[:STEM_LETTERS].encode()


def _features(words: list[bytes]) -> set[bytes]:
    """The distinct words, and the first four letters of longer ones: a stem keeps its meaning through
    endings and compounds that are too rare to learn one by one."""
    distinct = set(words)
    return distinct | {stem + b"*" for word in distinct if (stem := _stem(word)) != word}


class ToxicityModel(NamedTuple):
    """``weights`` by word, or by stem with an asterisk."""

    bias: float
    weights: dict[bytes, float]

    def sentence_scores(self, text: bytes) -> tuple[int, dict[int, float]]:
        """Number of sentences with a word, and the scores of those with a weighted word."""
        plain = text.translate(_SENTENCES)
        if self.weights.keys().isdisjoint(_features(plain.split())):
            return sum(1 for s in plain.split(b"\n") if s and not s.isspace()), {}
        count, scores = 0, {}
        for place, sentence in enumerate(plain.split(b"\n")):
            words = _features(sentence.split())
            count += bool(words)
            known = self.weights.keys() & words
            if known:
                scores[place] = float(_sigmoid(self.bias + sum(self.weights[w] for w in known)))
        return count, scores

    def score(self, text: bytes) -> tuple[float, int | None, int | None, float | None]:
        """The document's score, and start, end (in characters) and score of its worst sentence."""
        count, scores = self.sentence_scores(text)
        plain = float(_sigmoid(self.bias))
        clean = (1 - plain) ** (count - len(scores)) * float(np.prod([1 - s for s in scores.values()]))
        if not scores:
            return 1 - clean, None, None, None
        worst = max(scores, key=scores.__getitem__)
        if scores[worst] <= plain:
            return 1 - clean, None, None, None
        sentences = text.translate(_SENTENCES).split(b"\n")
        start = sum(len(s) + 1 for s in sentences[:worst])
        first = len(text[:start].decode())
        return 1 - clean, first, first + len(text[start : start + len(sentences[worst])].decode()), scores[worst]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_noisy_or(
    labels: np.ndarray, sentences: np.ndarray, bag_doc: np.ndarray, word_bag: np.ndarray, word: np.ndarray, words: int,
    steps: int = 400, penalty: float = 5e-5,
) -> tuple[float, np.ndarray]:
    """Bias and word weights that maximise the likelihood of the document labels.

    ``sentences`` counts each document's sentences; a *bag* is a sentence with known words:
    ``bag_doc`` is its document, and word entry i says that ``word[i]`` is in bag ``word_bag[i]``.
    """
    docs = len(labels)
    plain_count = sentences - np.bincount(bag_doc, minlength=docs)
    parameters = np.zeros(words + 2)
    parameters[0], parameters[1] = -6.0, -3.0  # bias of a sentence, leak of a document
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        bias, leak, weights = parameters[0], _sigmoid(parameters[1]), parameters[2:]
        plain = _sigmoid(bias)
        bag = _sigmoid(bias + np.bincount(word_bag, weights[word], minlength=len(bag_doc)))
        log_clean = np.log1p(-leak) + plain_count * np.log1p(-plain) + np.bincount(bag_doc, np.log1p(-bag), minlength=docs)
        clean = np.exp(log_clean)
        # d(-log likelihood) / d(log_clean)
        slope = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0) / docs
        by_bag = -slope[bag_doc] * bag
        gradient = np.concatenate([
            [(-slope * plain_count).sum() * plain + by_bag.sum(), -slope.sum() * leak],
            np.bincount(word, by_bag[word_bag], minlength=words) + penalty * weights,
        ])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        parameters -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-10)
    return float(parameters[0]), parameters[2:]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by a hash of their id; their
    texts are read whole.

    Labels that are null or belong to no document are ignored; without any label of either kind no
    word has a weight and every score is near zero.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    sample = saved(
        docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("id"))  # max_rows ids at most
        .select(F.col("label").cast("int").alias("label"), F.col(text).cast("binary").alias("text"))
    )
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(-12.0, {})

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, toxic in zip(batch.column("text"), batch.column("label").to_pylist()):
                found = list(_features((value.as_py() or b"").translate(PLAIN).split()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), pa.array([toxic] * len(found), pa.int32())], names=["word", "toxic"]
                )

    share = totals[1] / (totals[0] + totals[1])
    n = F.col("n")
    telling = sample.mapInArrow(distinct_words, "word binary, toxic int").groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")
    ).where(n >= MIN_DOCUMENTS).withColumn(
        "association", F.abs(F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share))
    ).where(F.col("association") >= MIN_ASSOCIATION)
    words = [bytes(r["word"]) for r in telling.orderBy("word").collect()]  # words of the sample only
    if not words:
        return ToxicityModel(-12.0, {})
    place = {w: i for i, w in enumerate(words)}

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                sentences = [_features(s.split()) for s in (value.as_py() or b"").translate(_SENTENCES).split(b"\n")]
                bags = [[place[w] for w in place.keys() & s] for s in sentences]
                rows.append((sum(map(bool, sentences)), [bag for bag in bags if bag]))
            counts, bags = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(counts, pa.int64()), pa.array(bags, pa.list_(pa.list_(pa.int64())))],
                names=["label", "count", "bags"],
            )

    target, count, bag_doc, word_bag, word = [], [], [], [], []
    for row in sample.mapInArrow(known_words, "label int, count long, bags array<array<long>>").toLocalIterator():
        for bag in row["bags"]:
            word_bag += [len(bag_doc)] * len(bag)
            word += bag
            bag_doc.append(len(target))
        target.append(row["label"])
        count.append(row["count"])
    as_ints = [np.array(x, np.int64) for x in (target, count, bag_doc, word_bag, word)]
    bias, weights = fit_noisy_or(*as_ints, len(words))
    return ToxicityModel(bias, {w: float(v) for w, v in zip(words, weights)})


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` (0 to 1), and ``worst_start``, ``worst_end``
    (characters, end exclusive) and ``worst_score`` of its most toxic sentence, null if none stands
    out.  A text without words scores 0, a very long one is scored whole, repeated rows each get their
    score, and an empty table gives no rows.  Other columns are ignored."""
    source = docs.select(F.col(doc_id), F.col(text).cast("binary").alias("_text"))
    kinds = (pa.float64(), pa.int64(), pa.int64(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = list(zip(*[model.score(value.as_py() or b"") for value in batch.column("_text")])) or [()] * 4
            columns = [pa.array(values, kind) for values, kind in zip(scored, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), *columns], names=[doc_id, "score", "worst_start", "worst_end", "worst_score"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return source.mapInArrow(run, f"`{doc_id}` {kind}, score double, worst_start long, worst_end long, worst_score double")
