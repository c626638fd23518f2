"""Time windows (tumbling, sliding, session) and count windows.

Time windows are aligned to the epoch and half-open ``[start, end)``; a window with no rows does
not appear; rows with a NULL time are left out.  Count windows number each key's rows in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import running


def _seconds(s: float) -> str:
    return f"{int(s * 1_000_000)} microseconds"


def assign_window(df: DataFrame, time: str, size_s: float, slide_s: float | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; with a slide each row gets one row per window."""
    w = F.window(time, _seconds(size_s), _seconds(slide_s) if slide_s else None)
    d = df.where(F.col(time).isNotNull()).withColumn("_w", w)
    return d.withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}).drop("_w")


def window_start_of(time: str | Column, size_s: float) -> Column:
    """The start of the tumbling window of ``size_s`` seconds holding ``time``."""
    t = F.col(time) if isinstance(time, str) else time
    size = int(size_s * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(t) / size) * size)


def window_counts(df: DataFrame, keys: Sequence[str], time: str, size_s: float, slide_s: float | None = None) -> DataFrame:
    """Rows per key and window.  For overlapping windows, rows are counted once per *pane*, the stretch of time
    that windows share whole, and only the panes' counts are added to every window that holds them."""
    if slide_s:
        pane_s = math.gcd(int(size_s * 1_000_000), int(slide_s * 1_000_000)) / 1_000_000
        panes = df.where(F.col(time).isNotNull()).groupBy(*keys, window_start_of(time, pane_s).alias("_pane")).agg(
            F.count(F.lit(1)).alias("_rows"))
        d = assign_window(panes, "_pane", size_s, slide_s)
        return d.groupBy(*keys, "window_start", "window_end").agg(F.sum("_rows").alias("records"))
    d = assign_window(df, time, size_s)
    return d.groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias("records"))


def window_stats(df: DataFrame, keys: Sequence[str], time: str, size_s: float, value: str) -> DataFrame:
    """Per key and window: rows, rows with a value, and the sum, min, max and mean of the values."""
    v = F.col(value)
    d = assign_window(df, time, size_s)
    return d.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(v).alias("scored"),
        F.sum(v).cast("long").alias("score_sum"),
        F.min(v).alias("score_min"),
        F.max(v).alias("score_max"),
        (F.sum(v).cast("double") / F.count(v)).alias("score_avg"),
    )


def window_collect(df: DataFrame, keys: Sequence[str], time: str, size_s: float, item: str, out: str = "seqs") -> DataFrame:
    """All ``item`` values of each window, ascending, and their number.  The whole window is
    gathered in one task, so this suits windows whose row count is bounded."""
    d = assign_window(df, time, size_s)
    g = d.groupBy(*keys, "window_start", "window_end").agg(F.array_sort(F.collect_list(item)).alias(out))
    return g.withColumn("records", F.size(out).cast("long"))


def window_summary(df: DataFrame, keys: Sequence[str], time: str, size_s: float) -> DataFrame:
    """Per key and window: the row count and the window bounds in epoch milliseconds."""
    c = window_counts(df, keys, time, size_s)
    return c.select(*keys, "records", F.unix_millis("window_start").alias("start_ms"),
                    F.unix_millis("window_end").alias("end_ms"))


def window_sum_first_row(
    df: DataFrame, keys: Sequence[str], time: str, size_s: float, value: str, order: str, carry: Sequence[str]
) -> DataFrame:
    """Per key and window: the 64-bit sum of ``value`` and the ``carry`` fields of the window's
    first row in ``order``."""
    d = assign_window(df, time, size_s)
    g = d.groupBy(*keys, "window_start", "window_end").agg(
        F.sum(value).cast("long").alias("score_sum"), F.min_by(F.struct(*carry), order).alias("_first")
    )
    return g.select(*keys, "window_start", "window_end", *[F.col("_first")[c].alias(c) for c in carry], "score_sum")


def sessions(df: DataFrame, key: str, time: str, gap_s: float) -> DataFrame:
    """Per key, runs of rows in which each row comes at most ``gap_s`` after the previous one.

    One row per session: ``session_start`` (first time), ``session_end`` (last time plus the gap)
    and ``records``.  Rows are merged into sessions before the shuffle as well as after it, so a
    frequent key sends few rows.
    """
    df.sparkSession.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    rows = df.where(F.col(time).isNotNull() & F.col(key).isNotNull())
    gap = int(gap_s * 1_000_000)
    # The bounds are aggregates, not the grouping window's: Spark would apply a caller's filter on
    # those to single rows, before they are merged into sessions.
    return rows.groupBy(key, F.session_window(time, f"{gap} microseconds")).agg(
        F.min(time).alias("session_start"),
        F.timestamp_micros(F.max(F.unix_micros(time)) + gap).alias("session_end"),
        F.count(F.lit(1)).alias("records"),
    ).drop("session_window")


def row_runs(numbered_rows: DataFrame, keys: Sequence[str], order: str, value: str, length: int) -> DataFrame:
    """Rows numbered by ``_n`` summed per run of ``length`` consecutive ones: ``run`` (from 1), ``rows``,
    ``last`` (largest ``order``), and the sum and count of the non-NULL values."""
    run = (F.floor((F.col("_n") - 1) / length) + 1).alias("run")
    return numbered_rows.groupBy(*keys, run).agg(
        F.count(F.lit(1)).alias("rows"), F.max(order).alias("last"),
        F.sum(value).cast("long").alias("value_sum"), F.count(value).alias("value_count"),
    )


def windows_of_runs(runs: DataFrame, keys: Sequence[str], size: int, slide: int, length: int) -> DataFrame:
    """At every ``slide``-th row of a key, its last ``size`` rows.  Each run is added to the windows that
    hold it, so nothing is joined or buffered per key.

    ``row_no`` is the number of the window's last row and ``last`` its order; ``rows``, ``value_sum`` and
    ``value_count`` cover the window.  ``length`` divides ``size`` and ``slide``."""
    windows = runs.withColumn("end", F.explode(F.sequence("run", F.col("run") + (size // length - 1))))
    is_last = F.col("run") == F.col("end")
    found = windows.where(F.col("end") * length % slide == 0).groupBy(*keys, "end").agg(
        F.max(F.when(is_last, F.col("rows"))).alias("_full"), F.max(F.when(is_last, F.col("last"))).alias("last"),
        F.sum("rows").alias("rows"), F.sum("value_sum").alias("value_sum"), F.sum("value_count").alias("value_count"),
    )
    return found.where(F.col("_full") == length).select(
        *keys, (F.col("end") * length).alias("row_no"), "last", "rows", "value_sum", "value_count")


def last_rows_at_every_nth(df: DataFrame, keys: Sequence[str], order: str, value: str, size: int, slide: int) -> DataFrame:
    """``windows_of_runs`` over the rows of ``df`` in ``order``."""
    length = math.gcd(size, slide)
    rows = running(df, keys, [order], order, {"_n": ("count", F.lit(1))})
    return windows_of_runs(row_runs(rows, keys, order, value, length), keys, size, slide, length)


def sliding_count_average(df: DataFrame, key: str, order: str, value: str, size: int = 50, slide: int = 10) -> DataFrame:
    """At every ``slide``-th row of a key, the mean of the non-NULL values among its last ``size`` rows."""
    found = last_rows_at_every_nth(df, [key], order, value, size, slide)
    return found.select(key, "row_no", F.col("last").alias(order), average().alias("score_avg"))


def average() -> Column:
    """The mean of a window's values; NULL without any."""
    return F.when(F.col("value_count") > 0, F.col("value_sum").cast("double") / F.col("value_count"))


def tumbling_count_window(df: DataFrame, key: str, order: str, value: str, size: int = 50) -> DataFrame:
    """Each consecutive run of ``size`` rows of a key; an incomplete last run emits nothing."""
    found = last_rows_at_every_nth(df, [key], order, value, size, size)
    return found.select(key, (F.col("row_no") / size).cast("long").alias("run_no"), F.col("last").alias("last_seq"),
                        F.col("value_sum").alias("score_sum"))
