"""Which messages of a topic were received already, kept as ranges of offsets.

A message is named by its partition and offset.  Received offsets lie next to each other but for lost
and compacted ones, so ranges need far less room than a list of ids, and none is ever forgotten: a message
delivered again is recognised however late it comes, in whatever order offsets arrive.

Ranges are kept per block of 65,536 offsets.  A batch reads and rewrites only the blocks that its messages
fall in, and a busy partition is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import running
from rillet.streaming.table_state import BATCH, current_state, earlier_state, save_changes

BLOCK = 2**16
_RANGES = "array<struct<first: long, last: long>>"


def _latest(partition: Sequence[str]):
    """Of the ranges that several batches saved for a block, the last ones hold all."""
    return lambda rows: rows.groupBy(*partition, "block").agg(F.max_by("ranges", BATCH).alias("ranges"))


def _merged(spans: DataFrame, partition: Sequence[str]) -> DataFrame:
    """The spans (``first``, ``last``) of each block as ranges that neither overlap nor touch."""
    block = Window.partitionBy(*partition, "block").orderBy("first", "last")
    reached = F.max("last").over(block.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_range", F.sum("_new").over(block.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = numbered.groupBy(*partition, "block", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy(*partition, "block").agg(  # at most half a block of ranges
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def new_messages(batch: DataFrame, batch_id: int, state: str, partition: Sequence[str], offset: str) -> DataFrame:
    """The messages of a micro-batch that no earlier batch had, each once.  ``partition`` and ``offset`` name
    a message; the ranges received so far are saved in ``state``."""
    partition = list(partition)
    blocks = [*partition, "block"]
    placed = batch.withColumn("block", F.floor(F.col(offset) / BLOCK))
    arrived = placed.select(*blocks, F.col(offset).cast("long").alias("first"), F.col(offset).cast("long").alias("last")).distinct()
    schema = StructType([*arrived.select(blocks).schema.fields, *StructType.fromDDL(f"ranges {_RANGES}").fields])
    before = earlier_state(batch.sparkSession, state, batch_id, schema, _latest(partition))
    touched = join_on_keys(before, arrived.select(blocks).distinct(), blocks, "left_semi")
    spans = touched.select(*blocks, F.inline("ranges"))
    save_changes(_merged(arrived.unionByName(spans), partition), state, batch_id, _latest(partition))
    known = F.exists("ranges", lambda r: (r["first"] <= F.col(offset)) & (F.col(offset) <= r["last"]))
    fresh = join_on_keys(placed, touched, blocks).where(~F.coalesce(known, F.lit(False)))
    return fresh.dropDuplicates([*partition, offset]).select(batch.columns)


def received_ranges(spark: SparkSession, state: str, partition: StructType) -> DataFrame:
    """Per partition, the unbroken ranges of offsets received so far: ``first_offset``, ``last_offset`` and
    ``missing_before``, the offsets missing since the range before (NULL for a partition's first)."""
    keys = partition.names
    schema = StructType([*partition.fields, *StructType.fromDDL(f"block long, ranges {_RANGES}").fields])
    spans = current_state(spark, state, schema, _latest(keys)).select(*keys, F.inline("ranges"))
    reached = running(spans, keys, ["first"], "first", {"reached": ("max", F.col("last"))}, frame="rows_before")
    # Ranges that only a block's border cuts are one.
    starts = reached.withColumn("starts", F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True)).cast("int"))
    numbered = running(starts, keys, ["first"], "first", {"range": ("sum", F.col("starts"))})
    return numbered.groupBy(*keys, "range").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        F.max(F.when(F.col("starts") == 1, F.col("first") - F.col("reached") - 1)).alias("missing_before"),
    ).drop("range")
