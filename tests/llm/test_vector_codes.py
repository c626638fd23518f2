"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from rillet.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _rows(vectors=90, dimensions=32):
    pick = random.Random(11)
    rows = [(i * 3 % vectors, [pick.gauss(0, 0.2) for _ in range(dimensions)], pick.choice([1, 2, None]), "x") for i in range(vectors)]
    rows[7] = (rows[7][0], rows[8][1], 1, "x")
    odd = [None, [], [None] * dimensions, [math.nan] + [0.0] * (dimensions - 1), [math.inf] + [0.0] * (dimensions - 1)]
    return rows + [(i - 5, v, 1, "x") for i, v in enumerate(odd)] + [(500, [0.25] * dimensions, 1, "x")] * 3


def _plain(rows, parts=16, entries=64, rounds=2):
    kept = [(key, np.floor(np.array(v, np.float32) * 256).astype(int).tolist(), label)
            for key, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    books = [[v[p * width : (p + 1) * width] for _, v, _ in kept[:entries]] for p in range(parts)]

    def assign(v):
        found = []
        for p, book in enumerate(books):
            part = v[p * width : (p + 1) * width]
            found.append(min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book)))
        return found

    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for _, v, _ in kept:
            for p, (_, i) in enumerate(assign(v)):
                members[p][i].append(v[p * width : (p + 1) * width])
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else entry for entry, m in zip(book, ms)] for book, ms in zip(books, members)]
    coded = [(key, label, assign(v)) for key, v, label in kept]
    sums = {}
    for _, label, found in coded:
        sums[label] = sums.get(label, 0) + sum(e for e, _ in found)
    checksum = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(
        (key, "".join(f"{i:02x}" for _, i in found), sum(e for e, _ in found), sums[label], checksum) for key, label, found in coded
    )


def test_codes_equal_a_comparison_with_every_entry(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.vector_code_errors(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == _plain(rows)


def test_few_none_and_uneven_vectors(spark):
    few = spark.createDataFrame([(2, [0.1, 0.2], 1, ""), (1, [0.5, -0.5], 1, ""), (3, [1.0], 1, ""), (None, [9e9, 0.0], 1, "")], SCHEMA)
    coded, codebooks = vector_codes.compress_vectors(few, parts=2)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0), None: (b"\2\2", 0)}
    assert codebooks.shape == (2, 3, 1)
    assert np.allclose(vector_codes.restore_vector(b"\1\1", codebooks), [0.1, 0.2], atol=1 / 256)
    coded, codebooks = vector_codes.compress_vectors(few.limit(0))
    assert coded.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(few, parts=16)
