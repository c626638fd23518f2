"""Ranked search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from rillet.llm import jobs, lexical_search

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _words(text):
    return TERMS.findall((text or "").translate(AZ))


def _plain(docs, items, k):
    texts = [(key, _words(text)) for key, text in docs]
    texts = [(key, words) for key, words in texts if words]
    count, total = len(texts), sum(len(words) for _, words in texts)
    holding = Counter(term for _, words in texts for term in set(words))
    result = []
    for item, text in items:
        scored = []
        for key, words in texts:
            m = 100 - 50 + (50 * len(words) * count) // total
            score = 0
            for term in set(_words(text)):
                tf = words.count(term)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding[term] + 1)))
                score += weight * (1000000000 * tf // (1000 * tf + 20 * m))
            scored += [(-score, key)] if score > 0 else []
        result += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


def _tables():
    pick = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Über", "ÉTÉ", "x-y", "C3PO", "the", "THE."]
    weights = [1 / (i + 1) for i in range(60)] + [0.3] * 4 + [4, 4]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randint(1, 60)))) for i in range(250)]
    docs += [(250, None), (251, ""), (252, " -- "), (253, docs[0][1]), (254, docs[0][1]), (255, "the " * 5000 + "w59")]
    items = [(i, " ".join(pick.choices(words, k=12))) for i in range(12)] + [(20, "the"), (21, None), (22, "?"), (23, "unknown")]
    return docs, items


def test_ranking_equals_scoring_every_document(spark, tmp_path, monkeypatch):
    docs, items = _tables()
    spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, rank int").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([*items, items[0]], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = jobs.ranked_documents(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _plain(docs, items, 50)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)  # several passes
    few = lexical_search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, few.collect())) == _plain(docs, items, 3)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0


def test_best_places_with_few_accumulators():
    random_numbers = np.random.default_rng(2)
    for size in (1, 30, 400):
        for k in (1, 5, 50):
            postings, full = [], np.zeros(size, np.int64)
            for share in (0.02, 0.1, 0.5, 0.9, 1):
                places = np.flatnonzero(random_numbers.random(size) <= share)
                if len(places):
                    parts = random_numbers.integers(1, int(10 / share), len(places))
                    postings.append((places, parts, int(parts.max())))
                    full[places] += parts
            order = np.lexsort((np.arange(size), -full))[:k]
            best, scores = lexical_search.best_places(postings, size, k, 0)
            assert best.tolist() == order[full[order] > 0].tolist() and scores.tolist() == full[best].tolist()
