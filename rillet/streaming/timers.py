"""Window results at fixed times of the wall clock, whether or not new rows arrive.

Every window has a timer in the state store.  It goes off at each multiple of the reporting interval and at the
window's end, so a quiet window reports on time too.  Rows are summed per task before the shuffle, so a busy key
sends few rows to the worker that keeps its totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rillet.operators.windows import assign_window

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        grouped = batch.groupby(["key", "start", "end"], dropna=False, sort=False)["value"]
        sums = grouped.agg(records="size", scored="count", score_sum="sum").reset_index()
        keys = sums["key"].astype(object)
        yield sums.assign(key=keys.where(keys.notna(), None), score_sum=sums["score_sum"].astype("int64"))


class WindowReports(StatefulProcessor):
    """Keeps a window's totals, and reports them whenever its timer goes off."""

    def __init__(self, every_ms: int, keep_ms: int):
        self.every_ms, self.keep_ms = every_ms, keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", "records long, scored long, score_sum long, waiting boolean", self.keep_ms)

    def _wait(self, now: int, end: int) -> None:
        """Set the timer for the next multiple of the interval, or for the window's end if that comes first."""
        tick = now - now % self.every_ms + self.every_ms
        self.handle.registerTimer(min(tick, end) if end > now else tick)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        records, scored, total, waiting = self.totals.get() if self.totals.exists() else (0, 0, 0, False)
        for part in rows:
            records, scored, total = (int(had + part[n].sum()) for had, n in zip((records, scored, total), ("records", "scored", "score_sum")))
        if not waiting:
            self._wait(timerValues.getCurrentProcessingTimeInMs(), key[2] // 1000)
        self.totals.update((records, scored, total, True))
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        if not self.totals.exists():  # kept long enough
            return
        records, scored, total, _ = self.totals.get()
        due, end = expiredTimerInfo.getExpiryTimeInMs(), key[2] // 1000
        if due < end:
            self._wait(max(due, timerValues.getCurrentProcessingTimeInMs()), end)
        self.totals.update((records, scored, total, due < end))
        yield pd.DataFrame({
            "key": [key[0]], "start": [key[1]], "end": [key[2]], "records": [records], "score_sum": pd.array([total if scored else None], "Int64"),
            "due": [due * 1000], "final": [due >= end],
        })

    def close(self) -> None:
        pass


def reports_on_time(
    stream: DataFrame, key: str, time: str, size_s: float, value: str, every_s: float, keep_s: float = 4 * 3600
) -> DataFrame:
    """The stream's windows so far, at every multiple of ``every_s`` seconds of the wall clock and once more,
    marked ``final``, at the window's end: key, window_start, window_end, records, score_sum, ``reported_at``.

    A row that comes after the end brings another final report at the next multiple.  Totals are kept for ``keep_s``
    seconds after the last change.  Run the query in append mode with a trigger at least as frequent as the
    reports; timers need the RocksDB state store, which this function selects for the session."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    kind = stream.schema[key].dataType.simpleString()
    rows = assign_window(stream, time, size_s).select(
        F.col(key).alias("key"), F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("end"), F.col(value).alias("value"))
    sums = rows.mapInPandas(_partial_sums, f"key {kind}, start long, end long, records long, scored long, score_sum long")
    found = sums.groupBy("key", "start", "end").transformWithStateInPandas(
        WindowReports(int(every_s * 1000), int(keep_s * 1000)),
        f"key {kind}, start long, end long, records long, score_sum long, due long, final boolean", "append", "processingTime")
    return found.select(
        F.col("key").alias(key), F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end"),
        "records", "score_sum", F.timestamp_micros("due").alias("reported_at"), "final")
