"""Shards of near equal size through fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of a fixed number of virtual slots, whatever the number of shards.
Bytes are added up per slot, and a small map places whole slots on shards so that their bytes are
nearly equal.  Growing or rebalancing edits the map, so only the slots that change shard move.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VIRTUAL_SLOTS = 16_384
MAP_SCHEMA = "version int, virtual_slot int, shard int, first_row long"


def virtual_slot(*keys: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    """The record's fixed virtual slot, from a hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Rows and bytes per ``virtual_slot`` of records with a ``size``."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def plan_shards(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every virtual slot, given the bytes per slot.

    Without ``current`` the largest slots are placed first, each on the lightest shard.  With it,
    slots move from the heaviest to the lightest shard only while that brings the two closer.
    """
    if current is None:
        loads = [(0, shard) for shard in range(shards)]
        placed = {}
        for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
            load, shard = heapq.heappop(loads)
            placed[slot] = shard
            heapq.heappush(loads, (load + sizes[slot], shard))
        return placed
    placed = {slot: current.get(slot, slot) % shards for slot in sizes}  # a shard that is gone hands its slots on
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard].append(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in held]
    while True:
        heavy, light = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[heavy] - loads[light]
        movable = [slot for slot in held[heavy] if 0 < sizes[slot] < gap]
        if not movable:
            return placed
        slot = min(movable, key=lambda s: abs(gap - 2 * sizes[s]))
        held[heavy].remove(slot)
        held[light].append(slot)
        loads[heavy] -= sizes[slot]
        loads[light] += sizes[slot]
        placed[slot] = light


def slot_map(
    spark: SparkSession, sizes: DataFrame, shards: int, version: int = 1, current: DataFrame | None = None
) -> DataFrame:
    """The map as a table: version, virtual_slot, shard and ``first_row``, the number of rows that
    the shard's earlier slots hold.

    ``sizes`` (from ``slot_sizes``) and ``current`` (an earlier map) have at most one row per
    virtual slot, so both are planned on the driver.  Save the result under its version.
    """
    found = {r["virtual_slot"]: r for r in sizes.collect()}
    before = None if current is None else {r["virtual_slot"]: r["shard"] for r in current.collect()}
    # Slots that are empty now keep their shard for later rows.
    held = dict.fromkeys(before or (), 0) | {slot: r["bytes"] for slot, r in found.items()}
    placed = plan_shards(held, shards, before)
    filled = [0] * shards
    rows = []
    for slot in sorted(placed):
        rows.append((version, slot, placed[slot], filled[placed[slot]]))
        filled[placed[slot]] += found[slot]["rows"] if slot in found else 0
    return spark.createDataFrame(rows, MAP_SCHEMA)


def latest_map(spark: SparkSession, maps: str) -> DataFrame | None:
    """The map with the highest version in the folder ``maps``; None if there is none yet."""
    try:
        saved = spark.read.schema(MAP_SCHEMA).parquet(maps)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = saved.agg({"version": "max"}).first()[0]
    return None if version is None else saved.where(F.col("version") == version)


def assign_shards(records: DataFrame, placement: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position`` (gapless from 0 within the shard) to records that carry their
    ``virtual_slot``.  Rows are numbered per virtual slot in ``order``, so no shard is sorted whole."""
    row = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    numbered = records.withColumn("row_in_slot", row)
    small = F.broadcast(placement.select("virtual_slot", "shard", "first_row"))  # a row per virtual slot at most
    return numbered.join(small, "virtual_slot").withColumn(
        "position", F.col("first_row") + F.col("row_in_slot")
    ).drop("first_row", "row_in_slot")


def shard_documents(
    docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", maps: str | None = None
) -> DataFrame:
    """Place every row of ``docs`` on a shard: doc_id, size, text_crc32, virtual_slot, shard and
    position.

    ``size`` is the UTF-8 bytes of the text (none if null) plus 16.  Rows hash by id and text, so
    equal rows share a slot.  An empty table gives an empty result.  Other columns are ignored.

    With a folder ``maps``, the latest map there is rebalanced, so few slots change shard, and the
    result is saved there as the next version.  Without it the map is planned anew.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    records = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(value) + 16).cast("long").alias("size"),
        F.crc32(value).alias("text_crc32"),
    ).withColumn("virtual_slot", virtual_slot(F.col("doc_id"), F.col("text_crc32")))
    spark = docs.sparkSession
    current = None if maps is None else latest_map(spark, maps)
    version = 1 if current is None else current.first()["version"] + 1
    placement = slot_map(spark, slot_sizes(records), shards, version, current)
    if maps is not None:
        placement.write.partitionBy("version").mode("append").parquet(maps)
    return assign_shards(records, placement, ["doc_id", "text_crc32"])
