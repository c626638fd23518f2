"""SimHash near-duplicates: fingerprints, bit-sliced comparison and connected groups.

Two texts are linked when their 64-bit fingerprints differ in at most ``max_distance`` bits.

1. Every text gets its fingerprint; equal fingerprints are merged before anything is compared.
2. Fingerprints are cut into more bands of bits than ``max_distance``.  The differing bits of two
   within the distance leave some bands untouched, so only those that agree on that many bands are
   compared.  A larger corpus gets more bands and longer keys, so comparison groups keep their size.
   Groups that are still large are cut into tiles, and every pair of tiles is a task of its own.
3. In a group the fingerprints lie as bit planes: one machine word holds the same bit of 64 of them.
   Carry-save counters add up 64 distances at once, and words in which every distance has passed
   the limit are dropped.
4. Each comparison returns a spanning forest, not all pairs, and the groups are the connected
   components of these links, found by repeated joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import saved
from rillet.llm.words import LOWER

BITS = 64
TILE = 4096
_ONES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, words_per_shingle: int) -> list[int]:
    import xxhash

    words = text.translate(LOWER).split()
    if not words:
        return []
    joined = b" ".join(words)
    n = max(1, len(words) - words_per_shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    first = [0, *ends[: n - 1].tolist()]
    last = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], 42) for a, b in zip(first, last)]


def _majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per document (hashes from each start to the next), the bits set in over half its hashes.
    Eight byte-wide counters share a word, so at most 255 hashes are added before they are spread."""
    ends = np.append(starts[1:], len(hashes))
    cuts = np.concatenate([np.arange(a, b, 255) for a, b in zip(starts, ends)])
    first_cut = np.searchsorted(cuts, starts)
    majority = np.zeros(len(starts), np.uint64)
    sizes = (ends - starts)[:, None]
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _ONES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_cut)
        for byte, is_set in enumerate((2 * counts > sizes).T):
            majority |= is_set.astype(np.uint64) << np.uint64(8 * byte + bit)
    return majority


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its 64-bit ``fingerprint`` (as a signed long).

    A-Z are lower-cased, words are separated by white space, and every run of ``shingle_words``
    words counts, repeats included.  A shorter text is one shingle; a null or blank one has
    fingerprint zero.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts, rows = [], [], []
            size = 0
            for row, value in enumerate(batch.column("text")):
                found = _shingle_hashes(value.as_py() or b"", shingle_words)
                if found:
                    rows.append(row)
                    starts.append(size)
                    hashes.append(np.array(found, np.uint64))
                    size += len(found)
            result = np.zeros(batch.num_rows, np.uint64)
            if rows:
                result[rows] = _majority_bits(np.concatenate(hashes), np.array(starts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(result.view(np.int64))], names=["doc_id", "fingerprint"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of 64 fingerprints per word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_distance`` differing bits, by bit-sliced counting."""
    planes = _planes(right)
    counter_bits = (max_distance + 1).bit_length()
    for start in range(0, len(left), 256):
        queries = left[start : start + 256]
        query = np.repeat(np.arange(len(queries)), planes.shape[1])
        word = np.tile(np.arange(planes.shape[1]), len(queries))
        # The counters start so that the one that passes the limit overflows, and stays marked.
        spare = (1 << counter_bits) - 1 - max_distance
        counters = [np.full(len(query), ~np.uint64(0) if spare >> i & 1 else np.uint64(0)) for i in range(counter_bits)]
        passed = np.zeros(len(query), np.uint64)
        for bit in range(BITS):
            flipped = np.where(queries >> np.uint64(bit) & np.uint64(1), ~np.uint64(0), np.uint64(0))
            carry = planes[bit][word] ^ flipped[query]
            for i in range(counter_bits):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            passed |= carry
            if bit % 8 == 7 and bit >= 15:
                open_words = np.flatnonzero(passed != ~np.uint64(0))
                query, word, passed = query[open_words], word[open_words], passed[open_words]
                counters = [c[open_words] for c in counters]
        lanes = np.unpackbits((~passed).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cell, lane = np.nonzero(lanes)
        partner = word[cell] * 64 + lane
        real = partner < len(right)
        yield query[cell][real] + start, partner[real]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``root`` maps every position to its set's smallest one."""
    while len(a):
        a, b = root[a], root[b]
        different = a != b
        a, b = a[different], b[different]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def _link_group(max_distance: int):
    def link(group: pa.Table) -> pa.Table:
        values = group.column("fingerprint").to_numpy().view(np.uint64)
        tile = group.column("tile").to_numpy()
        side = group.column("side").to_numpy()
        order = np.argsort(side, kind="stable")
        values, side = values[order], side[order]
        split = int(np.searchsorted(side, 1))
        left, offset = (values[:split], split) if split < len(values) else (values, 0)
        root = np.arange(len(values))
        if len(tile):
            for a, b in close_pairs(left, values[offset:], max_distance):
                _merge(root, a, b + offset)
        child = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": values[child].view(np.int64), "b": values[root[child]].view(np.int64)})

    return link


def band_keys(max_distance: int, bits: int) -> list[Column]:
    """Keys of ``bits`` bits, at least one of which is equal for any two fingerprints within the distance.

    Of ``bands`` bands, at most ``max_distance`` differ, so there is a key for every choice of the others."""
    if bits <= 0:
        return [F.lit(0).cast("long")]
    bands = max_distance + 1
    while (bands - max_distance) * (BITS // bands) < bits and bands < BITS // 2:
        bands += 1
    width = BITS // bands
    keys = []
    for chosen in combinations(range(bands), bands - max_distance):
        key, left = F.lit(0).cast("long"), bits
        for band in chosen:
            used = min(width, left)
            part = F.shiftrightunsigned("fingerprint", band * width).bitwiseAND(F.lit((1 << used) - 1).cast("long"))
            key, left = F.shiftleft(key, used).bitwiseOR(part), left - used
        keys.append(key)
    return keys


def fingerprint_links(distinct: DataFrame, count: int, max_distance: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one row per ``fingerprint``; ``count`` is their number.
    """
    keys = band_keys(max_distance, math.ceil(math.log2(max(1, count / tile))))
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*keys)).alias("band", "key"))
    sizes = keyed.groupBy("band", "key").count().select(
        "band", "key", F.ceil(F.col("count") / (2 * tile)).cast("int").alias("tiles")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    # Tile t meets every tile u >= t: as the left side of (t, u) and the right side of (u, t).
    tiled = keyed.join(sizes, ["band", "key"]).withColumn("own", own).select(
        "band", "key", "own", "fingerprint",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    ).select(
        "band", "key", "fingerprint",
        F.struct(F.least("own", "other").alias("t"), F.greatest("own", "other").alias("u")).alias("pair"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    ).withColumn("tile", F.concat_ws(":", "pair.t", "pair.u")).drop("pair")
    return tiled.groupBy("band", "key", "tile").applyInArrow(_link_group(max_distance), "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (a, b).

    Every round points each node's neighbours at the smallest of them, first the larger ones and
    then all, which needs a number of rounds that grows with the logarithm of the longest chain.
    Each round is written to the shared folder.
    """
    spark = links.sparkSession
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))
        ).where("u <> v").distinct()
        edges = saved(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    id that can be reached over links of at most ``max_distance`` differing bits.

    Null and blank texts share fingerprint zero and are linked like any other; very long texts count
    whole.  Repeated rows each get their result; rows without an id do not lend theirs to a component.
    An empty table gives no rows.  Other columns are ignored.
    """
    marked = saved(fingerprints(docs, doc_id, text, shingle_words))
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = fingerprint_links(distinct.select("fingerprint"), distinct.count(), max_distance)
    roots = connected_components(links)
    linked = distinct.join(roots, distinct["fingerprint"] == roots["node"])
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = distinct.join(
        linked.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
