"""Pack documents into fixed-length training sequences with column generation.

Every document is cut into full sequences and one last piece.  Packing the last pieces is the
cutting-stock problem: a *pattern* says how many pieces of each length share a sequence, and a
linear program over the length histogram picks how often each pattern is used.  Patterns are
generated as needed: a knapsack over the current prices of the lengths finds the best new one.

The histogram has at most ``capacity / step`` classes however large the corpus is, so the program
is solved on the driver.  Pieces are then ranked within their class, and a piece's rank tells its
sequence; ranks come from counts per partition, so no class is sorted or gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import saved
from rillet.llm.token_ids import TokenEncoder, share_tokenizer, task_encoder

CAPACITY = 2048
HELD_BYTES = 4 * 2**20  # of ids that a task holds before it hands on the pieces
STEP = 16  # lengths are rounded up to a multiple of this for the linear program


def _best_pattern(prices: np.ndarray, widths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack: the most valuable multiset of widths that fits, and its value."""
    best = np.zeros(room + 1)
    last = np.full(room + 1, -1)
    for space in range(1, room + 1):
        fitting = np.searchsorted(widths, space, "right")
        best[space] = best[space - 1]
        if fitting:
            values = best[space - widths[:fitting]] + prices[:fitting]
            top = int(values.argmax())
            if values[top] > best[space] + 1e-12:
                best[space], last[space] = values[top], top
    pattern, space = np.zeros(len(widths)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= widths[last[space]]
    return float(best[room]), pattern


def solve_patterns(widths: np.ndarray, demand: np.ndarray, room: int, gap: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, so that every width is used as often as
    demanded, with nearly the fewest sequences (within ``gap`` of the linear optimum)."""
    patterns = np.diag((room // widths).astype(float))
    inverse = np.diag(1.0 / np.diag(patterns))
    amounts = inverse @ demand
    least = widths @ demand / room  # no packing needs fewer sequences than the volume fills
    for _ in range(20 * len(widths)):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, widths, room)
        if value <= 1 + gap or amounts.sum() <= least * (1 + gap):
            break
        direction = inverse @ pattern
        usable = direction > 1e-9
        ratios = np.where(usable, amounts / np.where(usable, direction, 1), np.inf)
        out = int(ratios.argmin())
        amounts -= ratios[out] * direction
        amounts[out] = ratios[out]
        patterns[:, out] = pattern
        inverse[out] /= direction[out]
        others = np.arange(len(widths)) != out
        inverse[others] -= np.outer(direction[others], inverse[out])
    return patterns.astype(int), np.maximum(amounts, 0)


def _fill_one(widths: np.ndarray, left: np.ndarray, room: int) -> dict[int, int]:
    """The fullest sequence that starts with the widest piece left: a subset-sum over the rest."""
    widest = int(np.flatnonzero(left)[-1])
    reach, steps = 1 << int(widths[widest]), []
    for i in range(widest, -1, -1):
        for _ in range(min(int(left[i]) - (i == widest), room // int(widths[i]))):
            steps.append((i, reach))
            reach = (reach | reach << int(widths[i])) & ((1 << room + 1) - 1)
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {widest: 1}
    for i, before in reversed(steps):
        if not before >> total & 1:
            chosen[i] = chosen.get(i, 0) + 1
            total -= int(widths[i])
    return chosen


def plan_sequences(histogram: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """(pattern, times) pairs that use every piece of the histogram {width: pieces} exactly once.
    Amounts of the linear program are rounded down; the few pieces left over are packed one
    sequence at a time."""
    if not histogram:
        return []
    widths = np.array(sorted(histogram))
    left = np.array([histogram[w] for w in widths.tolist()])
    patterns, amounts = solve_patterns(widths, left.astype(float), room)
    plan = []
    for column, amount in zip(patterns.T, np.floor(amounts + 1e-9).astype(int)):
        used = np.flatnonzero(column)
        times = min(int(amount), int((left[used] // column[used]).min()))
        if times:
            plan.append(({int(widths[i]): int(column[i]) for i in used}, times))
            left -= times * column
    while left.any():
        chosen = _fill_one(widths, left, room)
        plan.append(({int(widths[i]): n for i, n in chosen.items()}, 1))
        for i, n in chosen.items():
            left[i] -= n
    return plan


def cut_documents(
    docs: DataFrame, doc_id: str, text: str, end_id: int, capacity: int, step: int, tokenizer: str | None, with_ids: bool
) -> DataFrame:
    """Tokenize and cut every document.  Pieces carry their class (rounded length), their partition
    and their rank among the partition's pieces of the class."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "part", "rank"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(shared) as encoder:
            yield from pieces(batches, encoder)

    def pieces(batches: Iterator[pa.RecordBatch], encoder: TokenEncoder) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows, held = [], 0
            for row, value in enumerate(batch.column("text")):
                ids = encoder.encode(value.as_py() or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    kind = -(-len(piece) // (4 * step))
                    seen[kind] = seen.get(kind, -1) + 1
                    fields = (row, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, kind, part, seen[kind])
                    rows.append((*fields, piece) if with_ids else fields)
                    held += len(piece)
                    if held >= HELD_BYTES:
                        yield as_batch(batch, rows)
                        rows, held = [], 0
            if rows:
                yield as_batch(batch, rows)

    def as_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c) for c in zip(*rows)]
        columns[0] = batch.column("doc_id").take(columns[0])
        return pa.RecordBatch.from_arrays(columns, names=names)

    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, class long, part long, rank long"
    return source.mapInArrow(run, schema + ", ids binary" * with_ids)


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    capacity: int = CAPACITY,
    step: int = STEP,
    tokenizer: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and,
    unless ``with_ids`` is off, the piece's ``ids`` (four little-endian bytes each).

    Every document is followed by ``end_id``; a null or empty text is that id alone.  ``start``
    counts the document's ids before the piece and ``offset`` the sequence's.  The text of a special
    token becomes that token.  Repeated rows are packed each on their own, a very long text gives many
    pieces, and an empty table gives none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = saved(cut_documents(docs, doc_id, text, end_id, capacity, step, tokenizer, with_ids))
    per_part = saved(pieces.groupBy("class", "part").count())
    histogram = {r["class"]: r["n"] for r in per_part.groupBy("class").agg(F.sum("count").alias("n")).collect()}

    # Per class, which ranks belong to which pattern: from rank ``low`` on, ``copies`` in a row per sequence.
    slots: dict[int, list] = {kind: [] for kind in histogram}
    used, sequences = dict.fromkeys(histogram, 0), 0
    for pattern, times in plan_sequences(histogram, capacity // step):
        for kind, copies in pattern.items():
            slots[kind].append((used[kind], used[kind] + copies * times, copies, sequences))
            used[kind] += copies * times
        sequences += times
    slot_table = spark.createDataFrame(
        list(slots.items()), "class long, slots array<struct<low: long, high: long, copies: long, first: long>>"
    )
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("class", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(offsets, ["class", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    rank = F.col("rank")
    placed = ranked.join(F.broadcast(slot_table), "class").withColumn(  # a row per class at most
        "slot", F.filter("slots", lambda s: (s["low"] <= rank) & (rank < s["high"]))[0]
    ).withColumn("sequence_id", F.col("slot.first") + F.floor((rank - F.col("slot.low")) / F.col("slot.copies")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"),
        *["ids"] * with_ids,
    )
