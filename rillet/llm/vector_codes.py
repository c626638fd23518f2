"""Compress vectors to short codes: one byte for each part of a vector.

Components become integers, a vector is cut into equal parts, and every part is replaced by the
number of the nearest entry in its part's codebook.  Codebooks are fitted by a few rounds of
assigning all vectors and averaging.

Quantised components repeat a lot, so each task builds a *value dictionary* per dimension: it
tabulates the squared difference of every distinct integer to all entries once.  The distance of a
part is then gathered from the tables by dictionary code and added up, without any multiplication
per vector.  Only codebooks and their sums, whose size does not depend on the corpus, reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import saved

SCALE = 256
LARGEST = 2**27  # integer components beyond this are set to it, so that squared distances fit 64 bits
_CHUNK = 4096  # vectors whose distances are held at a time


def integer_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``values`` (floor of each component times ``scale``) of all vectors
    without a null or non-finite component."""
    source = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("vector").is_valid())
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
            rows = np.repeat(np.arange(len(lengths)), lengths)
            good = (np.bincount(rows[~np.isfinite(numbers)], minlength=len(lengths)) == 0) & (lengths > 0)
            whole = np.clip(np.floor(numbers[good[rows]] * scale), -LARGEST, LARGEST).astype(np.int32)
            batch = batch.filter(pa.array(good))
            ends = np.concatenate([[0], np.cumsum(lengths[good])]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(whole))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), values], ["vec_id", "label", "values"])

    kinds = [f"{name} {source.schema[name].dataType.simpleString()}" for name in ("vec_id", "label")]
    return source.mapInArrow(run, f"{', '.join(kinds)}, values array<int>")


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part, the nearest entry and its squared distance; ties go to the lower entry.

    ``vectors`` is (vectors, dimensions), ``codebooks`` is (parts, entries, dimensions of a part)."""
    parts, entries, width = codebooks.shape
    best = np.empty((len(vectors), parts), np.int64)
    error = np.empty((len(vectors), parts), np.int64)
    for part in range(parts):
        tables, codes = [], []
        for place in range(width):
            values, code = np.unique(vectors[:, part * width + place], return_inverse=True)
            tables.append((values[:, None].astype(np.int64) - codebooks[part, :, place]) ** 2)
            codes.append(code)
        for start in range(0, len(vectors), _CHUNK):
            rows = slice(start, start + _CHUNK)
            distances = tables[0][codes[0][rows]]
            for table, code in zip(tables[1:], codes[1:]):
                distances += table[code[rows]]
            best[rows, part] = chosen = distances.argmin(axis=1)
            error[rows, part] = distances[np.arange(len(chosen)), chosen]
    return best, error


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().reshape(-1, dimensions)


def _averaged(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the floored mean of the parts assigned to it."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch, parts * width)
            best, _ = nearest_entries(vectors, codebooks)
            for part in range(parts):
                counts[part] += np.bincount(best[:, part], minlength=entries)
                for place in range(width):  # a batch's sums are whole numbers below 2**53, so doubles are exact
                    added = np.bincount(best[:, part], vectors[:, part * width + place], entries)
                    sums[part, :, place] += added.astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))],
            ["entry", "count", "sums"],
        )

    partial = whole.select("values").mapInArrow(run, "entry long, count long, sums array<long>")
    total = partial.groupBy("entry").agg(
        F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    )
    after = codebooks.reshape(-1, width).copy()
    for row in total.collect():  # one row per codebook entry
        after[row["entry"]] = [s // row["count"] for s in row["sums"]]
    return after.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (parts, entries, dimensions of a part).

    One row per vector: ``vec_id``, ``label``, ``code`` (one byte per part) and ``error``, the squared
    distance to the coded vector in integer components.  Codebooks start from the ``entries`` vectors
    with the smallest ids (null ids last) and are refined over ``rounds`` rounds; an entry without
    vectors stays as it is.

    Vectors that are null or empty or hold a null or non-finite component are left out, and so are
    those whose length differs from that of the first vector by id.  Components beyond 2**27 in integer
    form count as 2**27.  Repeated rows each count and each get their code.  Fewer vectors than
    ``entries`` give smaller codebooks, and a table without vectors gives no rows and empty codebooks.
    Other columns are ignored.  ``parts`` must divide the vector length, and ``entries`` is at most 256.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code byte names 1 to 256 entries, not {entries}")
    whole = saved(integer_vectors(vectors, vec_id, vector, label, scale))

    def smallest(rows: DataFrame) -> list[list[int]]:
        ordered = rows.orderBy(F.asc_nulls_last("vec_id"), "values").select("values").limit(entries)
        return [r["values"] for r in ordered.collect()]

    first = smallest(whole)
    dimensions = len(first[0]) if first else parts
    if dimensions % parts:
        raise ValueError(f"{parts} equal parts cannot be cut from {dimensions} dimensions")
    whole = whole.where(F.size("values") == dimensions)
    if any(len(values) != dimensions for values in first):
        first = smallest(whole)
    start = np.array(first, np.int64).reshape(-1, parts, dimensions // parts)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        codebooks = _averaged(whole, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, error = nearest_entries(_matrix(batch, dimensions), codebooks)
                codes = pa.array([row.tobytes() for row in best.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), codes, pa.array(error.sum(axis=1))],
                    ["vec_id", "label", "code", "error"],
                )

    kinds = [f"{name} {whole.schema[name].dataType.simpleString()}" for name in ("vec_id", "label")]
    return whole.mapInArrow(run, f"{', '.join(kinds)}, code binary, error long"), codebooks


def restore_vector(code: bytes, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for: the middle of its entries' integer steps."""
    return (codebooks[np.arange(len(code)), list(code)].ravel() + 0.5) / scale
