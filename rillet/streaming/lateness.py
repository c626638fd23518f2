"""Allowed lateness on a stream: window firings, corrections for late rows and a side output of
rows too late, with the watermark advancing between arrival steps.

A micro-batch is one arrival step, or several, such as its files.  Rows are classified against the
watermark left by the earlier steps (the largest event time seen so far): on time before the window
end, accepted late before end plus lateness, too late after.  Open windows and the watermark are kept
as snapshots per batch id in a state folder, so a replayed batch recomputes the same outputs.

Per batch the job emits

* ``late``: the too-late rows, unchanged;
* ``firings``: firing 0 of every window the new watermark closes (over its on-time rows), and
  firing k for the k-th accepted late row of a window, with the totals so far.

A window is dropped from the state once the watermark passes its end plus the lateness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import running
from rillet.streaming.table_state import latest_snapshot, write_state

SECOND = 1_000_000


def lateness_outputs(
    batch: DataFrame,
    batch_id: int,
    state_folder: str,
    keys: Sequence[str],
    time: str,
    order: str,
    value: str,
    size_s: float,
    lateness_s: float,
    steps: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """The ``firings`` and ``late`` outputs of one micro-batch; writes the new state snapshots.  Rows that
    agree in the columns ``steps`` arrive in one step, and steps follow the order of those columns."""
    keys = list(keys)
    spark = batch.sparkSession
    size, late_us = int(size_s * SECOND), int(lateness_s * SECOND)
    key_fields = [batch.schema[k] for k in keys]
    win_schema = StructType([
        *key_fields, StructField("_ws", LongType()), StructField("_we", LongType()),
        StructField("records", LongType()), StructField("score_sum", LongType()),
        StructField("late_fired", IntegerType()), StructField("fired", BooleanType()),
    ])
    wm_schema = StructType([StructField("wm", LongType())])
    wm_row = latest_snapshot(batch, f"{state_folder}/watermark", batch_id, wm_schema).first()
    wm = wm_row.wm if wm_row else None
    windows = latest_snapshot(batch, f"{state_folder}/windows", batch_id, win_schema)

    d = batch.where(F.col(time).isNotNull()).withColumn("_t", F.unix_micros(time))
    d = d.withColumn("_ws", F.floor(F.col("_t") / size) * size).withColumn("_we", F.col("_ws") + size)
    d = _with_step_watermark(d, steps, wm)
    status = (F.when(F.col("_wm").isNull() | (F.col("_wm") < F.col("_we")), F.lit("on_time"))
              .when(F.col("_wm") < F.col("_we") + late_us, F.lit("late")).otherwise(F.lit("too_late")))
    d = d.withColumn("status", status)
    part = [*keys, "_ws", "_we"]

    late_rows = d.where(F.col("status") == "too_late").select(*[c for c in batch.columns if c not in steps])
    accepted = d.where(F.col("status") != "too_late")
    is_late = F.col("status") == "late"
    now = accepted.groupBy(*part).agg(
        F.count_if(~is_late).alias("_c"), F.sum(F.when(~is_late, F.col(value))).cast("long").alias("_s"),
        F.count_if(is_late).cast("int").alias("_l"), F.sum(F.when(is_late, F.col(value))).cast("long").alias("_ls"),
    )
    merged = _merge(now, windows, part)

    late = accepted.where(is_late)
    late = running(late, part, ["_step", order], "_step", {"_k": ("count", F.lit(1)), "_rs": ("sum", F.col(value))})
    late = join_on_keys(late, merged.select(*part, "_base", "_base_sum", "_base_late"), part)
    refire = late.select(
        *keys, F.timestamp_micros("_ws").alias("window_start"), F.timestamp_micros("_we").alias("window_end"),
        (F.col("_base_late") + F.col("_k")).cast("int").alias("firing"),
        (F.col("_base") + F.col("_k")).alias("records"), _total("_base_sum", "_rs").cast("long").alias("score_sum"),
    )

    new_wm = d.agg(F.max("_t")).first()[0]
    new_wm = wm if new_wm is None else (new_wm if wm is None else max(wm, new_wm))
    # A window that has not fired has no late rows from earlier batches, so the base holds its on-time rows.
    closes = (~F.col("fired")) & (F.col("_we") <= F.lit(new_wm)) & (F.col("_base") > 0)
    first = merged.where(closes).select(
        *keys, F.timestamp_micros("_ws").alias("window_start"), F.timestamp_micros("_we").alias("window_end"),
        F.lit(0).alias("firing"), F.col("_base").alias("records"), F.col("_base_sum").alias("score_sum"),
    ) if new_wm is not None else spark.createDataFrame([], refire.schema)
    state = merged
    if new_wm is not None:
        closed = F.col("_we") <= F.lit(new_wm)
        state = state.withColumn("fired", F.col("fired") | closed).where(F.col("_we") + late_us > F.lit(new_wm))
    write_state(state.select(*win_schema.fieldNames()), f"{state_folder}/windows", batch_id)
    write_state(spark.createDataFrame([(new_wm,)], wm_schema), f"{state_folder}/watermark", batch_id)
    return {"firings": first.unionByName(refire), "late": late_rows}


def _with_step_watermark(d: DataFrame, steps: Sequence[str], wm: int | None) -> DataFrame:
    """Add ``_step``, the number of each row's arrival step in the batch, and ``_wm``, the watermark before it;
    ``wm`` is the one before the batch.  Only one row per step is put in order."""
    seen = F.lit(wm).cast("long")
    if not steps:
        return d.withColumns({"_step": F.lit(1), "_wm": seen})
    in_order = Window.orderBy(*steps)
    tops = d.groupBy(*steps).agg(F.max("_t").alias("_top")).select(
        *steps, F.row_number().over(in_order).alias("_step"),
        F.greatest(seen, F.max("_top").over(in_order.rowsBetween(Window.unboundedPreceding, -1))).alias("_wm"))
    return join_on_keys(d, F.broadcast(tops), steps)


def _total(a: str, b: str) -> Column:
    """The sum of two totals, where NULL stands for no values."""
    return F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b))


def _merge(now: DataFrame, before: DataFrame, part: list[str]) -> DataFrame:
    """Window state after the batch: earlier totals plus this batch's accepted rows.  ``_base``, ``_base_sum`` and
    ``_base_late`` leave out the late rows of this batch."""
    was = before.select(*part, F.col("records").alias("_pc"), F.col("score_sum").alias("_ps"),
                        F.col("late_fired").alias("_pl"), F.col("fired").alias("_pf"))
    touched = join_on_keys(now, was, part).withColumns({
        "_base": F.coalesce("_pc", F.lit(0)) + F.col("_c"), "_base_sum": _total("_ps", "_s"),
        "_base_late": F.coalesce("_pl", F.lit(0)),
    }).select(
        *part, (F.col("_base") + F.col("_l")).alias("records"), _total("_base_sum", "_ls").alias("score_sum"),
        (F.col("_base_late") + F.col("_l")).cast("int").alias("late_fired"),
        F.coalesce(F.col("_pf"), F.lit(False)).alias("fired"), "_base", "_base_sum", "_base_late",
    )
    kept = join_on_keys(before, now.select(*part), part, "left_anti").withColumns({
        "_base": F.col("records"), "_base_sum": F.col("score_sum"), "_base_late": F.col("late_fired")})
    return touched.unionByName(kept)
