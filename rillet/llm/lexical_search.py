"""Rank documents for text queries by the words they share, term by term.

1. One pass over the documents builds an index in blocks: for some ten thousand documents each, which
   of the queries' terms stand in which document, and how often.  Corpus figures (documents, words,
   documents per term) are summed from the blocks.
2. Each block is searched on its own.  A query's terms are taken rarest first, and every document that
   holds one gets an *accumulator* with its partial score.  As soon as the terms left could not lift
   a new document to the k-th best partial score, no more accumulators are created, and the frequent
   terms only update those that can still win.  Their scores are exact.
3. A task hands on what can still be among its k best documents of a query, and Spark ranks the rest.

Scores are whole numbers, so they do not depend on the order of the work.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import saved
from rillet.llm.words import PLAIN

BLOCK_POSTINGS = 2**20  # (document, term) pairs in a block of the index
BLOCK_DOCUMENTS = 2**16
QUERY_BYTES = 16 * 2**20  # of query texts searched in one pass
INDEX_SCHEMA = (
    "doc_ids array<{id}>, lengths array<long>, terms array<int>, sizes array<long>, places array<int>, counts array<long>"
)


def terms_of(text: str | None) -> list[bytes]:
    """The plain words of a text in UTF-8."""
    return (text or "").encode().translate(PLAIN).split()


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Blocks of documents.  ``terms`` lists the block's terms, ``sizes`` how many of its documents hold
    each, and ``places`` and ``counts``, term after term, these documents and the term's occurrences.
    Documents lie in ascending order of their ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # at most QUERY_BYTES of texts
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        ids, lengths, places, terms, counts = [], [], [], [], []

        def copied(column: pa.Array, start: int, end: int) -> pa.Array:
            return column.take(pa.array(range(start, end)))  # a slice would hold on to the batch's texts

        def block() -> pa.RecordBatch:
            keys = pa.concat_arrays(ids)
            order = pc.array_sort_indices(keys).to_numpy()
            place_of = np.empty(len(order), np.int32)
            place_of[order] = np.arange(len(order))
            term, place = np.array(terms, np.int32), place_of[np.array(places, np.int64)]
            by_term = np.lexsort((place, term))
            distinct, sizes = np.unique(term, return_counts=True)
            columns = [keys.take(pa.array(order)), np.array(lengths, np.int64)[order], distinct, sizes, place[by_term], np.array(counts, np.int64)[by_term]]
            arrays = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for c in columns]
            return pa.RecordBatch.from_arrays(arrays, ["doc_ids", "lengths", "terms", "sizes", "places", "counts"])

        for batch in batches:
            first = 0
            for row, value in enumerate(batch.column("text")):
                words = (value.as_py() or b"").translate(PLAIN).split()
                found = Counter(map(number, words))
                found.pop(None, None)
                places += [len(lengths)] * len(found)
                terms += found.keys()
                counts += found.values()
                lengths.append(len(words))
                if len(terms) >= BLOCK_POSTINGS or len(lengths) >= BLOCK_DOCUMENTS:
                    ids.append(copied(batch.column("doc_id"), first, row + 1))
                    yield block()
                    ids, lengths, places, terms, counts = [], [], [], [], []
                    first = row + 1
            if first < batch.num_rows:
                ids.append(copied(batch.column("doc_id"), first, batch.num_rows))
        if ids:
            yield block()

    return source.mapInArrow(run, INDEX_SCHEMA.format(id=source.schema["doc_id"].dataType.simpleString()))


def best_places(postings: list[tuple[np.ndarray, np.ndarray, int]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of a block's ``k`` best documents for one query; ties go to the lower place.

    ``postings`` holds (places, score parts, largest part) per term, rarest first.  Documents that
    score below ``least`` may be left out."""
    scores = np.zeros(size, np.int64)
    remaining = sum(top for _, _, top in postings)
    threshold, survivors = max(least, 1), None
    for places, parts, top in postings:
        remaining -= top
        if survivors is None:
            scores[places] += parts
            made = scores[scores > 0]
            if len(made) >= k:
                threshold = max(threshold, int(np.partition(made, len(made) - k)[len(made) - k]))
            if remaining < threshold:  # no new document can reach the k best
                survivors = np.flatnonzero(scores >= threshold - remaining)
        elif len(survivors):
            at = np.minimum(np.searchsorted(places, survivors), len(places) - 1)
            held = places[at] == survivors
            scores[survivors[held]] += parts[at[held]]
    if survivors is None:
        survivors = np.flatnonzero(scores)
    survivors = survivors[scores[survivors] >= threshold]
    best = survivors[np.lexsort((survivors, -scores[survivors]))][:k]
    return best, scores[best]


def _search(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """Candidates for every query (a list of term numbers, rarest first): query, doc_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((len(queries), k), np.int64)  # the best scores of the task so far, ascending
        for batch in batches:
            for row in range(batch.num_rows):
                column = {name: batch.column(name)[row].values for name in batch.schema.names}
                lengths, terms, sizes, places, counts = (
                    column[name].to_numpy() for name in ("lengths", "terms", "sizes", "places", "counts")
                )
                # Python integers, as the product can pass 64 bits in a large corpus.
                norms = np.array([50 + 50 * n * documents // words if n else 0 for n in lengths.tolist()], np.int64)
                parts = 1_000_000_000 * counts // (1000 * counts + 20 * norms[places]) * np.repeat(weights[terms], sizes)
                ends = np.cumsum(sizes)
                held = {
                    term: (places[end - size : end], parts[end - size : end], int(parts[end - size : end].max()))
                    for term, size, end in zip(terms.tolist(), sizes.tolist(), ends.tolist())
                }
                found = []
                for query, numbers in enumerate(queries):
                    postings = [held[term] for term in numbers.tolist() if term in held]
                    best, scores = best_places(postings, len(lengths), k, int(top[query, 0]))
                    if len(best):
                        top[query] = np.sort(np.concatenate([top[query], scores]))[-k:]
                        found.append((np.full(len(best), query), best, scores))
                if found:
                    query, best, scores = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query), column["doc_ids"].take(pa.array(best)), pa.array(scores)], ["query", "doc_id", "score"]
                    )

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"query long, doc_id {kind}, score long")


def _search_block(docs: DataFrame, rows: list, k: int, doc_id: str, text: str) -> DataFrame:
    wanted = [sorted(set(terms_of(row["text"]))) for row in rows]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*wanted)))}
    index = saved(build_index(docs, vocabulary, doc_id, text))
    totals = index.select(
        F.expr("aggregate(lengths, 0L, (n, x) -> n + int(x > 0))").alias("documents"),
        F.expr("aggregate(lengths, 0L, (n, x) -> n + x)").alias("words"),
    ).agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    per_term = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes"))
    for term, size in per_term.collect():  # one row per term of the queries
        holding[term] = size
    documents, words = totals
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries = []
    for terms in wanted:
        numbers = np.array([vocabulary[term] for term in terms], np.int64)
        queries.append(numbers[np.argsort(holding[numbers], kind="stable")])
    names = docs.sparkSession.createDataFrame(
        [(number, row["item_id"]) for number, row in enumerate(rows)], f"query long, item_id {rows[0]['kind']}"
    )
    found = _search(index, queries, weights, documents, words, k)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")  # at most QUERY_BYTES


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, ``rank`` from 1,
    doc_id and ``score``.  Equal scores rank by ascending doc_id, missing ids last.

    A score sums, over the item's distinct terms, a weight that falls with the number of documents
    holding the term, times a part that grows with its occurrences and falls with the document's length.
    Terms are runs of digits, letters (A-Z count as a-z) and characters beyond ASCII.

    Null, empty and word-less texts match nothing and do not count as documents.  Repeated documents are
    ranked each on their own.  Rows of ``items`` that repeat both id and text are one item; an id with two
    texts gets a ranking for each.  Very long texts are read whole.  Empty tables give no rows, and other
    columns are ignored.  Items are searched in passes of about QUERY_BYTES of their texts, which is all of
    them that a task or the driver holds.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / QUERY_BYTES))
    kind = items.schema["item_id"].dataType.simpleString()
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema[doc_id].dataType.simpleString()}, score long")
    for number in range(passes):
        rows = items.where(turn == number).withColumn("kind", F.lit(kind)).collect()
        if rows:
            result = result.unionByName(_search_block(docs, rows, k, doc_id, text))
    return result
