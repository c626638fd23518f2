"""Reports of a window whenever its value moves far enough from that of the last reporting row.

Whether a row reports depends on the report before it, back to the window's first row.  To share one window
among many tasks anyway, its rows are cut into pieces, and each piece is summarised as a *transition*: for
every reference value that may come in, which row reports first, and what that leads to by the end of the
piece.  Coming from below, only a new largest value can report first, and from above only a new smallest one, so
a transition is short.  Applying the transitions in order gives every piece its incoming state, and then all
pieces find their reports at the same time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rillet.functions.udf import scan_sorted
from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import BUCKET

STATE = "ref long, firing long, records long, score_sum long"
_STATE_NAMES = ["ref", "firing", "records", "score_sum"]


class Reference(NamedTuple):
    """Where a window stands: the value of its last report (at first its first value), its number of reports,
    and the rows and value sum so far or, when purging, since the last report."""

    ref: int | None = None
    firing: int = 0
    records: int = 0
    score_sum: int = 0


def next_changes(values: np.ndarray, threshold: int) -> np.ndarray:
    """Per place, the first later one whose value differs by more than ``threshold``; the length if none."""
    size = len(values)
    spans = [(values, values)]  # smallest and largest of the 1, 2, 4, ... values from each place on
    while 2 ** len(spans) <= size:
        half = 2 ** (len(spans) - 1)
        least, most = spans[-1]
        spans.append((np.minimum(least[:-half], least[half:]), np.maximum(most[:-half], most[half:])))
    at = np.arange(1, size + 1)
    for power in reversed(range(len(spans))):
        least, most = spans[power]
        here = np.minimum(at, len(least) - 1)
        calm = (at + 2**power <= size) & (least[here] >= values - threshold) & (most[here] <= values + threshold)
        at = at + (calm.astype(np.int64) << power)
    return at


def _values(rows: pd.DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows with a value, and the values."""
    places = np.flatnonzero(rows[value].notna().to_numpy())
    return places, rows[value].iloc[places].astype("int64").to_numpy()


def _transition(values: np.ndarray, places: np.ndarray, size: int, threshold: int) -> list[list[int]]:
    """Per row that may report first: its value, whether it is a new largest one, and, at the end of the piece,
    the reports, the reference, and the rows and value sum since the last report."""
    following = next_changes(values, threshold)
    own = np.arange(len(values))
    reports, last = (following < len(values)).astype(np.int64), np.where(following < len(values), following, own)
    while not np.array_equal(last, last[last]):  # follow twice as many reports each time
        reports, last = reports + reports[last], last[last]
    before_high = np.concatenate([[np.iinfo(np.int64).min], np.maximum.accumulate(values)[:-1]])
    before_low = np.concatenate([[np.iinfo(np.int64).max], np.minimum.accumulate(values)[:-1]])
    sums = np.cumsum(values)
    return [
        [int(values[i]), int(high), 1 + int(reports[i]), int(values[last[i]]), size - 1 - int(places[last[i]]), int(sums[-1] - sums[last[i]])]
        for i in np.flatnonzero((values > before_high) | (values < before_low))
        for high in (True, False)
        if (values[i] > before_high[i] if high else values[i] < before_low[i])
    ]


def _after(state: Reference, piece: NamedTuple, threshold: int, purge: bool) -> Reference:
    """The state at the end of a piece that starts with ``state``."""
    whole = state._replace(records=state.records + piece.size, score_sum=state.score_sum + piece.total)
    if piece.first != piece.first or piece.first is None:  # no values
        return whole
    ref = int(piece.first) if state.ref is None else state.ref
    for value, high, reports, last, records, total in piece.steps:
        if value > ref + threshold if high else value < ref - threshold:
            found = whole._replace(ref=int(last), firing=state.firing + int(reports))
            return found._replace(records=int(records), score_sum=int(total)) if purge else found
    return whole._replace(ref=ref)


def _start(row: NamedTuple) -> Reference:
    """The state that a row carries along; an empty one where it carries none."""
    return Reference() if pd.isna(row.firing) else Reference(None if pd.isna(row.ref) else int(row.ref), int(row.firing), int(row.records), int(row.score_sum))


def piece_states(rows: DataFrame, key: str, order: str, value: str, threshold: int, purge: bool, before: DataFrame | None = None) -> DataFrame:
    """The state of every window (``key``, ``window_start``) before and after each of its pieces: the order buckets,
    cut further into ``part`` by the batches that a task reads.  ``before`` has the state that windows start with."""
    window = [rows.schema[key], StructField("window_start", LongType())]
    cut = [StructField(BUCKET, IntegerType()), StructField("part", LongType())]
    transitions = StructType([*window, *cut, *StructType.fromDDL("size long, total long, first long, steps array<array<long>>").fields])

    def summarise(batch: pd.DataFrame, new_slice: np.ndarray, part: int | None):
        starts = np.flatnonzero(new_slice | (np.arange(len(batch)) == 0))
        found = []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            piece = batch.iloc[start:end]
            part = 0 if new_slice[start] else part + 1
            places, values = _values(piece, value)
            name = piece[key].iloc[0]
            found.append((
                None if pd.isna(name) else name, int(piece["window_start"].iloc[0]), int(piece[BUCKET].iloc[0]), part, len(piece), int(values.sum()),
                int(values[0]) if len(values) else None, _transition(values, places, len(piece), threshold) if len(values) else [],
            ))
        return found, part

    pieces = scan_sorted(rows.select(key, "window_start", BUCKET, order, value), [key, "window_start", BUCKET], [order], summarise, transitions)
    empty = rows.sparkSession.createDataFrame([], StructType([*window, *StructType.fromDDL(STATE).fields]))
    pieces = join_on_keys(pieces, before or empty, [key, "window_start"])
    states = StructType([*window, *cut, *[StructField(f"{when}_{n}", LongType()) for when in ("in", "out") for n in _STATE_NAMES]])

    def compose(batch: pd.DataFrame, new_window: np.ndarray, state: Reference | None):
        found = []
        for fresh, piece in zip(new_window, batch.itertuples(index=False)):
            incoming = _start(piece) if fresh else state
            state = _after(incoming, piece, threshold, purge)
            name = piece[0]
            found.append((None if pd.isna(name) else name, int(piece.window_start), int(piece[2]), int(piece.part), *incoming, *state))
        return found, state

    return scan_sorted(pieces, [key, "window_start"], [BUCKET, "part"], compose, states)


def reports(rows: DataFrame, starts: DataFrame, key: str, order: str, value: str, threshold: int, purge: bool) -> DataFrame:
    """All reports of the windows.  ``starts`` has the state (``in_...``) with which an order bucket of a window
    starts; buckets without one start a window."""
    returns = StructType([
        rows.schema[key], StructField("window_start", LongType()), StructField("firing", IntegerType()),
        StructField(order, LongType()), StructField("records", LongType()), StructField("score_sum", LongType()),
    ])
    slices = [key, "window_start", BUCKET]
    started = join_on_keys(rows.select(*slices, order, value), starts.select(
        *slices, *[F.col(f"in_{n}").alias(n) for n in _STATE_NAMES]), slices)

    def scan(batch: pd.DataFrame, new_slice: np.ndarray, state: Reference | None):
        starts = np.flatnonzero(new_slice | (np.arange(len(batch)) == 0))
        ends = np.append(starts[1:], len(batch))
        places, values = _values(batch, value)
        sums = np.cumsum(values)
        following = next_changes(values, threshold).tolist()
        firsts, lasts = np.searchsorted(places, starts).tolist(), np.searchsorted(places, ends).tolist()
        seqs, names, windows = batch[order].to_numpy(), batch[key].to_numpy(dtype=object), batch["window_start"].to_numpy()
        heads = batch[_STATE_NAMES].iloc[starts].itertuples(index=False)
        found = []
        for start, end, first, last, head in zip(starts.tolist(), ends.tolist(), firsts, lasts, heads):
            ref, firing, records, total = _start(head) if new_slice[start] else state
            records, total = records - start, total - (int(sums[first - 1]) if first else 0)  # to add places and sums to
            at = last
            if first < last:
                if ref is None:
                    ref, at = int(values[first]), following[first]
                else:
                    far = np.abs(values[first:last] - ref) > threshold
                    at = first + int(far.argmax()) if far.any() else last
            name = None if pd.isna(names[start]) else names[start]
            while at < last:  # once per report
                firing, ref, place, reached = firing + 1, int(values[at]), int(places[at]), int(sums[at])
                found.append((name, int(windows[start]), firing, int(seqs[place]), records + place + 1, total + reached))
                if purge:
                    records, total = -place - 1, -reached
                at = following[at]
            state = Reference(ref, firing, records + end, total + (int(sums[last - 1]) if last else 0))
        return found, state

    return scan_sorted(started, slices, [order], scan, returns)


def shared_windows(rows: DataFrame, key: str) -> DataFrame:
    """The windows that fall in more than one order bucket."""
    spans = rows.groupBy(key, "window_start").agg(F.min(BUCKET).alias("_least"), F.max(BUCKET).alias("_most"))
    return spans.where("_least < _most").select(key, "window_start")
