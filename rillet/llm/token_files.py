"""Token-id files in Simple-8b coding.

Ids are packed into 64-bit words: the top four bits, the *selector*, say how many ids the other
sixty bits hold and how wide each is.  An id over sixty bits wide goes to the row's ``escapes`` and
its word holds the position there.  Ids are coded in blocks of a fixed number; the word at which
each block starts is stored, so a reader decodes all blocks at once or any one alone.

A file is a Parquet file whose rows hold consecutive whole documents, written and read by Spark, so
files can lie in any store that Spark reaches, and a lost task is simply written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.token_ids import TokenEncoder, share_tokenizer, task_encoder

#: Ids per word and bits per id of each selector; selector 0 marks an escape.
SELECTORS = ((1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
             (3, 20), (2, 30), (1, 60))
BLOCK = 1024
_PAD = 64  # room after a block for the unused places of its last word
ROW_IDS = 1 << 18
FILE_SCHEMA = (
    "shard int, first_id long, doc_ids array<{id}>, doc_tokens array<long>, "
    "words binary, block_starts array<int>, escapes array<long>"
)


def _selectors_from(blocks: np.ndarray) -> np.ndarray:
    """Per place, the selector that packs the most ids from there on."""
    widths = np.frexp(blocks.astype(np.float64))[1].astype(np.uint8)  # bits of each id, never too few
    widest = {1: widths}  # widest id in the next 1, 2, 4, ... places
    for n in (1, 2, 4, 8, 16):
        widest[2 * n] = widest[n].copy()
        np.maximum(widest[n][:, :-n], widest[n][:, n:], out=widest[2 * n][:, :-n])
    # Where a selector fits, all sparser ones do too, so counting them gives the densest.
    fitting = np.zeros(blocks.shape, np.uint8)
    for count, bits in SELECTORS[1:]:
        part = 1 << count.bit_length() - 1
        fits = widest[part] <= bits
        if count > part:
            fits[:, : part - count] &= fits[:, count - part :]
        fitting += fits
    return np.where(fitting, len(SELECTORS) - fitting, 0).astype(np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, block starts, escapes) of unsigned 64-bit ids."""
    count = -(-len(ids) // BLOCK)
    blocks = np.zeros((count, BLOCK + _PAD), np.uint64)
    padded = np.zeros(count * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    blocks[:, :BLOCK] = padded.reshape(count, BLOCK)
    chosen = _selectors_from(blocks)
    lengths = np.array([n for n, _ in SELECTORS])

    # Walk through all blocks at once, one word of each at a time.
    used = np.full(blocks.shape, 255, np.uint8)
    block, place = np.arange(count), np.zeros(count, np.int64)
    ends = np.minimum(BLOCK, len(ids) - block * BLOCK)
    end = ends
    while len(block):
        selector = chosen[block, place]
        used[block, place] = selector
        place = place + lengths[selector]
        open_blocks = place < end
        block, place, end = block[open_blocks], place[open_blocks], end[open_blocks]
    flat = np.flatnonzero(used != 255)
    selector, values = used.ravel()[flat], blocks.ravel()
    words = selector.astype(np.uint64) << np.uint64(60)
    for number, (per_word, bits) in enumerate(SELECTORS[1:], 1):
        rows = np.flatnonzero(selector == number)
        if len(rows):
            first = flat[rows]
            packed = values[first]
            for i in range(1, per_word):
                packed |= values[first + i] << np.uint64(bits * i)
            words[rows] |= packed
    escaped = np.flatnonzero(selector == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    starts = np.searchsorted(flat, np.arange(count) * (BLOCK + _PAD))
    return words, starts.astype(np.int32), values[flat[escaped]]


def decode_ids(words: np.ndarray, starts: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """The ids that ``encode_ids`` packed; ``size`` is their number."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    lengths = np.array([n for n, _ in SELECTORS])[selector]
    before = np.cumsum(lengths) - lengths
    block = np.searchsorted(starts, np.arange(len(words)), "right") - 1
    place = block * (BLOCK + _PAD) + before - before[starts][block]
    blocks = np.zeros((len(starts), BLOCK + _PAD), np.uint64)
    values = blocks.ravel()
    for number, (per_word, bits) in enumerate(SELECTORS[1:], 1):
        rows = np.flatnonzero(selector == number)
        mask, first, packed = np.uint64((1 << bits) - 1), place[rows], words[rows]
        for i in range(per_word if len(rows) else 0):
            values[first + i] = packed >> np.uint64(bits * i) & mask
    escaped = np.flatnonzero(selector == 0)
    values[place[escaped]] = escapes[words[escaped].astype(np.int64)]
    return blocks[:, :BLOCK].ravel()[:size]


def write_token_files(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2, tokenizer: str | None = None
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``doc_id``.

    A null or empty text is ``end_id`` alone; the text of a special token becomes that token.  Rows
    without an id come first, repeated rows are written each on their own, and an empty table gives
    files without rows.  A very long text is encoded whole, in segments.  Other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(shared) as encoder:
            yield from file_rows(batches, encoder)

    def file_rows(batches: Iterator[pa.RecordBatch], encoder: TokenEncoder) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0

        def row(doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4").astype(np.uint64)
            words, starts, escapes = encode_ids(ids)
            values = [[shard], [first], [doc_ids], [[len(t) // 4 for t in texts]], [words.astype("<u8").tobytes()], [starts], [escapes]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, fields)], schema=fields)

        doc_ids, texts, size = [], [], 0
        fields = None
        for batch in batches:
            fields = fields or pa.schema([
                ("shard", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(batch.schema.field("doc_id").type)),
                ("doc_tokens", pa.list_(pa.int64())), ("words", pa.binary()), ("block_starts", pa.list_(pa.int32())),
                ("escapes", pa.list_(pa.int64())),
            ])
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(key)
                texts.append(encoder.encode(value.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= ROW_IDS:
                    yield row(doc_ids, texts)
                    first += size
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield row(doc_ids, texts)

    ordered.mapInArrow(run, FILE_SCHEMA.format(id=kind.simpleString())).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (four little-endian bytes each)."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch.column("doc_tokens")[row].values.to_numpy()
                ids = decode_ids(
                    np.frombuffer(batch.column("words")[row].as_py(), "<u8"),
                    batch.column("block_starts")[row].values.to_numpy(),
                    batch.column("escapes")[row].values.to_numpy().view(np.uint64),
                    int(lengths.sum()),
                ).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("shard")[row].as_py()] * len(lengths), pa.int32()),
                        batch.column("doc_ids")[row].values,
                        pa.array(batch.column("first_id")[row].as_py() + ends - lengths),
                        pa.array(lengths),
                        pa.array([ids[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                    ],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"],
                )

    # One row per file, so this window and the broadcast below stay small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    row_tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = files.groupBy("shard").agg(F.sum(row_tokens).alias("tokens")).select(
        "shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")
    )
    documents = files.mapInArrow(run, f"shard int, doc_id {kind}, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids"
    )
