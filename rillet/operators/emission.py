"""When a window reports: early results by event-time ticks, every n rows, on a large change,
with purging, and after evicting rows.  Rows are taken within each window in ``order``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators import delta as D
from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import bucketed, running
from rillet.operators.windows import last_rows_at_every_nth, window_start_of

SECOND = 1_000_000


def _windowed(df: DataFrame, time: str, size_s: float) -> DataFrame:
    return df.where(F.col(time).isNotNull()).withColumn("window_start", window_start_of(time, size_s))


def periodic(df: DataFrame, keys: Sequence[str], time: str, size_s: float, tick_s: float, value: str) -> DataFrame:
    """At every tick (window start plus each multiple of ``tick_s``, up to the window end) a window
    with at least one row before the tick reports rows and value sum over those rows.

    Rows are first summed per tick interval, so each window contributes at most
    ``size_s / tick_s`` partial rows to the final expansion."""
    ticks = int(round(size_s / tick_s))
    tick = int(tick_s * SECOND)
    d = _windowed(df, time, size_s)
    d = d.withColumn("_q", F.floor((F.unix_micros(time) - F.unix_micros("window_start")) / tick).cast("int"))
    parts = d.groupBy(*keys, "window_start", "_q").agg(
        F.count(F.lit(1)).alias("_c"), F.sum(value).cast("long").alias("_s")
    )
    fired = parts.withColumn("_k", F.explode(F.sequence(F.col("_q") + 1, F.lit(ticks))))
    g = fired.groupBy(*keys, "window_start", "_k").agg(
        F.sum("_c").cast("long").alias("records"), F.sum("_s").cast("long").alias("score_sum")
    )
    tick_at = F.timestamp_micros(F.unix_micros("window_start") + F.col("_k").cast("long") * tick)
    return g.select(*keys, "window_start", tick_at.alias("tick"), "records", "score_sum")


def periodic_purging(df: DataFrame, keys: Sequence[str], time: str, size_s: float, tick_s: float, value: str) -> DataFrame:
    """At every tick, rows and value sum over the window's rows since the previous tick; a tick
    without such rows reports nothing."""
    tick = int(tick_s * SECOND)
    d = _windowed(df, time, size_s)
    start = F.unix_micros("window_start")
    at = F.timestamp_micros(start + (F.floor((F.unix_micros(time) - start) / tick) + 1) * tick)
    return d.groupBy(*keys, "window_start", at.alias("tick")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(value).cast("long").alias("score_sum"))


def every_n(df: DataFrame, keys: Sequence[str], time: str, size_s: float, order: str, value: str, n: int) -> DataFrame:
    """At every ``n``-th row of a window, the row count and value sum of the window so far."""
    d = _windowed(df, time, size_s)
    r = running(d, [*keys, "window_start"], [order], order,
                {"records": ("count", F.lit(1)), "score_sum": ("sum", F.col(value))})
    return r.where(F.col("records") % n == 0).select(
        *keys, "window_start", F.col("records").cast("long").alias("records"), F.col("score_sum").cast("long")
    )


def every_n_purging(df: DataFrame, keys: Sequence[str], time: str, size_s: float, order: str, value: str, n: int) -> DataFrame:
    """At every ``n``-th row of a window, the result over the rows since the previous firing;
    rows after the last firing report nothing."""
    d = _windowed(df, time, size_s)
    r = running(d, [*keys, "window_start"], [order], order, {"_n": ("count", F.lit(1))})
    r = r.withColumn("firing", (F.floor((F.col("_n") - 1) / n) + 1).cast("int"))
    g = r.groupBy(*keys, "window_start", "firing").agg(
        F.count(F.lit(1)).alias("records"), F.sum(value).cast("long").alias("score_sum")
    )
    return g.where(F.col("records") == n).select(*keys, "window_start", "firing", "records", "score_sum")


def every_n_keeping_last(
    df: DataFrame, keys: Sequence[str], time: str, size_s: float, order: str, value: str, n: int, keep: int
) -> DataFrame:
    """At every ``n``-th row of a window, the result over the rows it holds; after each result all but
    its last ``keep`` rows are removed.  So a result covers the last ``keep + n`` rows."""
    found = last_rows_at_every_nth(_windowed(df, time, size_s), [*keys, "window_start"], order, value, keep + n, n)
    return found.select(*keys, "window_start", (F.col("row_no") / n).cast("int").alias("firing"),
                        F.col("rows").alias("records"), F.col("value_sum").alias("score_sum"))


def evict_to_last(df: DataFrame, keys: Sequence[str], time: str, size_s: float, order: str, value: str, keep: int) -> DataFrame:
    """Per window, the result over only its last ``keep`` rows in ``order``."""
    return evict(df, keys, time, size_s, order, value, keep_last=keep)


def evict(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size_s: float,
    order: str,
    value: str,
    keep_last: int | None = None,
    within_s: float | None = None,
    drop_where: Column | None = None,
) -> DataFrame:
    """Per window, the result after removing rows before it is computed: all but the last
    ``keep_last`` rows in ``order``, rows more than ``within_s`` seconds older than the window's
    latest time, and rows matching ``drop_where``.  Windows left empty report nothing."""
    d = _windowed(df, time, size_s)
    part = [*keys, "window_start"]
    if drop_where is not None:
        d = d.where(~F.coalesce(drop_where, F.lit(False)))
    if keep_last is not None:
        # Spark applies this limit before the shuffle too, so a task sends few rows per window.
        latest_first = Window.partitionBy(*part).orderBy(F.desc(order))
        d = d.withColumn("_n", F.row_number().over(latest_first)).where(F.col("_n") <= keep_last).drop("_n")
    if within_s is not None:
        latest = d.groupBy(*part).agg(F.max(time).alias("_latest"))
        d = join_on_keys(d, latest, part).where(
            F.unix_micros("_latest") - F.unix_micros(time) <= int(within_s * SECOND)).drop("_latest")
    g = d.groupBy(*part).agg(F.count(F.lit(1)).alias("records"), F.sum(value).cast("long").alias("score_sum"))
    end = F.timestamp_micros(F.unix_micros("window_start") + int(size_s * SECOND))
    return g.select(*keys, "window_start", end.alias("window_end"), "records", "score_sum")


def on_delta(
    df: DataFrame, key: str, time: str, size_s: float, order: str, value: str, threshold: int, purge: bool = False
) -> DataFrame:
    """Report when a value moves more than ``threshold`` from the value of the last reporting
    row; the window's first non-NULL value sets the reference and does not report.  Each report
    carries its number within the window (``firing``) and the window's row count and value sum up to
    that row; with ``purge``, those since the previous report.

    Each report depends on the previous one.  A window that a task can hold is scanned in order; one that
    spans several slices of the order is shared by as many tasks (see ``rillet.operators.delta``)."""
    # Window starts travel as microseconds: local times repeat when clocks go back.
    d = _windowed(df, time, size_s).select(key, F.unix_micros("window_start").alias("window_start"), order, value)
    sliced, slices = bucketed(d, order)
    shared = sliced.limit(0)
    if slices > 1:
        shared = join_on_keys(sliced, D.shared_windows(sliced, key), [key, "window_start"], "left_semi")
    starts = D.piece_states(shared, key, order, value, threshold, purge).where("part = 0")
    reports = D.reports(sliced, starts, key, order, value, threshold, purge)
    return reports.withColumn("window_start", F.timestamp_micros("window_start"))
