"""Windows and sessions of a stream, each appended once when the watermark passes its end.

The watermark moves at every arrival, also within a micro-batch, so results do not depend on how the
stream is cut into batches.  Each batch saves the largest event time seen and what it adds to windows
that are still open; a batch replayed after a failure replaces both.  Use from ``foreachBatch`` with
batches in arrival order.

What is saved for open windows is filed by the time they close.  A batch reads only the files that are
due, and files of closed windows are deleted once the batch that closed them is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rillet.operators import delta as D
from rillet.operators import lateness as L
from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import BUCKET, bucketed
from rillet.session import hadoop_path
from rillet.streaming.table_state import BATCH, earlier_state, latest_snapshot, save_changes, write_state

_LONG_AGO = -(2**62)


def _largest_times(batch: DataFrame, batch_id: int, state: str, time: str) -> tuple[int | None, int | None]:
    """The largest event time before this batch and after it."""
    spark = batch.sparkSession
    top = batch.agg(F.max(F.unix_micros(time)).alias("top"))
    saved = latest_snapshot(batch, f"{state}/top", batch_id, top.schema).first()
    seen, now = saved.top if saved else None, top.first().top
    latest = max((t for t in (seen, now) if t is not None), default=None)
    write_state(spark.createDataFrame([(latest,)], top.schema), f"{state}/top", batch_id)
    return seen, latest


def _watermark(top: int | None, delay_s: float) -> int:
    return _LONG_AGO if top is None else top - int(delay_s * L.SECOND)


def on_time_rows(
    batch: DataFrame, batch_id: int, state: str, time: str, order: str, size_s: float, delay_s: float
) -> tuple[DataFrame, int, int]:
    """The batch's rows that arrive before their window closes, with its bounds ``_ws`` and ``_we`` in microseconds,
    and the watermark before and after the batch."""
    seen, latest = _largest_times(batch, batch_id, state, time)
    rows = L.classify(batch, time, order, size_s, 0, delay_s, seen).where(F.col("status") == L.ON_TIME)
    return rows.select(*batch.columns, "_ws", "_we"), _watermark(seen, delay_s), _watermark(latest, delay_s)


class WindowFiles:
    """Rows of open windows in folders ``closes=<slot>/batch_id=<n>``, where a slot is a stretch of time in which
    windows end.  Rows of windows that end in the batch that brings them are filed under slot -1."""

    _written: ClassVar[set[tuple[str, int]]] = set()  # (folder, batch) of what this process wrote

    def __init__(self, spark: SparkSession, folder: str, slot_s: float = 600):
        self.spark, self.folder, self.slot = spark, folder, int(slot_s * L.SECOND)

    def _children(self, folder: str) -> list[str]:
        files, path = hadoop_path(self.spark, folder)
        return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []

    def add(self, rows: DataFrame, batch_id: int, latest: int) -> None:
        """File the batch's rows by their window end ``_we``, replacing those of an earlier attempt."""
        slot = F.when(F.col("_we") <= latest, F.lit(-1)).otherwise(F.floor((F.col("_we") - 1) / self.slot)).cast("long")
        filed = rows.withColumns({"closes": slot, BATCH: F.lit(batch_id).cast("long")})
        filed.hint("rebalance", "closes").write.partitionBy("closes", BATCH).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(self.folder)
        self._written.add((self.folder, batch_id))

    def due(self, batch_id: int, seen: int, latest: int, schema: StructType) -> DataFrame:
        """All rows of the windows that end after ``seen`` and not after ``latest``."""
        first, last = (seen // self.slot, (latest - 1) // self.slot) if latest > seen else (0, -1)
        slots = [int(name.partition("=")[2]) for name in self._children(self.folder) if name.startswith("closes=")]
        paths = [f"{self.folder}/closes={slot}" for slot in slots if slot >= 0 and first <= slot <= last]
        paths += [f"{self.folder}/closes=-1/{BATCH}={batch_id}"] if f"{BATCH}={batch_id}" in self._children(f"{self.folder}/closes=-1") else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        filed = StructType([*schema.fields, StructField("closes", LongType()), StructField(BATCH, LongType())])
        rows = self.spark.read.option("basePath", self.folder).schema(filed).parquet(*paths)
        return rows.where((F.col("_we") > seen) & (F.col("_we") <= latest)).select(schema.names)

    def drop_closed(self, seen: int, batch_id: int) -> None:
        """Delete the files of windows that batches before ``batch_id`` closed, if this process wrote them."""
        for name in self._children(self.folder):
            slot = int(name.partition("=")[2]) if name.startswith("closes=") else None
            if slot is None or slot >= 0 and (slot + 1) * self.slot > seen:
                continue
            for child in self._children(f"{self.folder}/{name}"):
                written_by = int(child.partition("=")[2])
                if written_by < batch_id and (self.folder, written_by) in self._written:
                    files, path = hadoop_path(self.spark, f"{self.folder}/{name}/{child}")
                    files.delete(path, True)
            files, path = hadoop_path(self.spark, f"{self.folder}/{name}")
            if not files.listStatus(path):
                files.delete(path, False)


def closed_windows(
    batch: DataFrame, batch_id: int, state: str, time: str, order: str, size_s: float, delay_s: float,
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """What arrived in time for the windows that close in this batch, over all batches.

    ``reduce`` turns a batch's rows, with their window bounds ``_ws`` and ``_we`` in microseconds, into
    what is saved for the windows, e.g. partial counts."""
    # Every window end lies between the watermarks of exactly one batch.
    rows, before, after = on_time_rows(batch, batch_id, state, time, order, size_s, delay_s)
    added = reduce(rows)
    files = WindowFiles(batch.sparkSession, f"{state}/open")
    files.drop_closed(before, batch_id)
    files.add(added, batch_id, after)
    return files.due(batch_id, before, after, added.schema)


def closed_last_rows(
    batch: DataFrame, batch_id: int, state: str, keys: Sequence[str], time: str, order: str, value: str,
    size_s: float, delay_s: float, keep: int,
) -> DataFrame:
    """The windows that close in this batch, each with ``last``: the (``order``, ``value``) of its last ``keep``
    rows.  Between batches an open window is one row with that many values, however many it has seen."""
    rows, before, after = on_time_rows(batch, batch_id, state, time, order, size_s, delay_s)
    window = [*keys, "_ws", "_we"]
    newest = Window.partitionBy(*window).orderBy(F.desc(order))  # Spark applies the limit before the shuffle too
    newest_rows = rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= keep)
    item = F.struct(F.col(order).cast("long").alias("order"), F.col(value).cast("long").alias("value"))
    arrived = newest_rows.groupBy(*window).agg(F.array_sort(F.collect_list(item)).alias("last"))

    def still_open(saved: DataFrame) -> DataFrame:
        # What a batch saved for a window includes what earlier ones had.
        return saved.where(F.col("_we") > before).groupBy(*window).agg(F.max_by("last", BATCH).alias("last"))

    saved = earlier_state(batch.sparkSession, f"{state}/last", batch_id, arrived.schema, still_open)
    held = join_on_keys(arrived, saved.withColumnRenamed("last", "_held"), window)
    both = F.array_sort(F.concat("last", F.coalesce("_held", F.array().cast(arrived.schema["last"].dataType))))
    touched = save_changes(held.select(*window, F.slice(both, F.greatest(F.size(both) - keep, F.lit(0)) + 1, keep).alias("last")),
                           f"{state}/last", batch_id, still_open)
    untouched = join_on_keys(saved, touched.select(window), window, "left_anti")
    return touched.unionByName(untouched).where(F.col("_we") <= after)


def closed_sessions(
    batch: DataFrame, batch_id: int, state: str, key: str, time: str, order: str, gap_s: float, delay_s: float
) -> DataFrame:
    """The sessions that close in this batch.  The moments of open sessions are saved for the next."""
    seen, latest = _largest_times(batch, batch_id, state, time)
    now = L.session_moments(batch, key, time, order, gap_s, delay_s, seen)
    before = latest_snapshot(batch, f"{state}/open", batch_id, now.schema)
    gap, watermark = int(gap_s * L.SECOND), _watermark(latest, delay_s)
    # Both are read several times; until the batch's sessions are written, executors keep them on disk.
    marked = L.with_session_ends(L.merged_moments(now.unionByName(before), key), key, gap_s).persist(StorageLevel.DISK_ONLY)
    try:
        numbered = L.numbered_sessions(marked, key, gap_s).persist(StorageLevel.DISK_ONLY)
        try:
            closed = L.session_results(numbered, key, gap_s).where(F.unix_micros("session_end") <= watermark).drop("session")
            write_state(closed, f"{state}/closed", batch_id)
            still_open = numbered.where(F.col("_t") + gap > watermark).select(key, "session").distinct()
            write_state(join_on_keys(numbered, still_open, [key, "session"], "left_semi").select(now.columns), f"{state}/open", batch_id)
        finally:
            numbered.unpersist()
    finally:
        marked.unpersist()
    return latest_snapshot(batch, f"{state}/closed", batch_id + 1, closed.schema)


def delta_reports(
    batch: DataFrame, batch_id: int, state: str, key: str, time: str, order: str, value: str,
    size_s: float, delay_s: float, threshold: int, purge: bool,
) -> DataFrame:
    """The reports that this batch's rows bring about when the value moves by more than ``threshold`` (see
    ``emission.on_delta``).  Between batches an open window is one row with its last reporting value and totals."""
    spark = batch.sparkSession
    rows, before, _ = on_time_rows(batch, batch_id, state, time, order, size_s, delay_s)
    sliced, _ = bucketed(rows.select(key, F.col("_ws").alias("window_start"), order, value), order)
    window = [key, "window_start"]
    schema = StructType([*sliced.select(window).schema.fields, *StructType.fromDDL(D.STATE).fields])
    names = schema.names[len(window):]

    def still_open(saved: DataFrame) -> DataFrame:
        latest = saved.where(F.col("window_start") + int(size_s * L.SECOND) > before).groupBy(*window).agg(
            F.max_by(F.struct(*names), BATCH).alias("_state"))
        return latest.select(*window, "_state.*")

    held = earlier_state(spark, f"{state}/windows", batch_id, schema, still_open)
    pieces = D.piece_states(sliced, key, order, value, threshold, purge, held)
    write_state(pieces, f"{state}/pieces", batch_id)
    pieces = latest_snapshot(batch, f"{state}/pieces", batch_id + 1, pieces.schema)
    ends = pieces.groupBy(*window).agg(F.max_by(F.struct(*[F.col(f"out_{n}").alias(n) for n in names]), F.struct(BUCKET, "part")).alias("_state"))
    save_changes(ends.select(*window, "_state.*"), f"{state}/windows", batch_id, still_open)
    return D.reports(sliced, pieces.where("part = 0"), key, order, value, threshold, purge)
