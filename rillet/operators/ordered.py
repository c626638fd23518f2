"""Running aggregates over an ordering, without putting a whole key into one task.

A running value ("the sum so far", "the row number", "the largest time seen before") is a prefix
scan.  ``Window.partitionBy(key).orderBy(order)`` computes it, but sends every row of a key to a
single task; a key holding a third of the data would then hold a third of the cluster's work.

Here the ordering is cut into contiguous *order buckets* whose boundaries are approximate
quantiles of a numeric column that rises with the ordering.  Each slice is summarised by a partial
aggregate, and each (key, bucket) slice is then scanned by its own task, starting from the combined
summaries of the earlier buckets of its key.  These starting values, at most ``keys x buckets``, travel
as rows of their own to the front of their slice, so the rows are shuffled once and joined with nothing.

The bucket count grows with the input: ``ceil(rows / rowsPerBucket)``.  Set
``rillet.ordered.rowsPerBucket`` in the session to change the target slice size.  Boundaries are
quantiles of a sample spread over all partitions; the sample only says where to cut, and every row is
used.  At most ``RANGES`` boundaries reach the driver.  Where more slices are needed, each range
between them is cut further by quantiles that executors compute for all ranges at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET_CONF = "rillet.ordered.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
SAMPLED_PER_BUCKET = 50
RANGES = 1000
MAX_CUTS_PER_RANGE = 1024  # so all boundaries together take at most 8 MB; larger inputs get larger slices

BUCKET = "_order_bucket"

# Counts are sums of ones, so a starting value is taken in like any other value.
_FOLD = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows_per_bucket(df: DataFrame) -> int:
    """How many rows one task is to put in order, as set in the session."""
    return max(1, int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET))))


def _bucket_count(df: DataFrame, rows: int) -> int:
    return max(1, math.ceil(rows / rows_per_bucket(df)))


def bucket_count(df: DataFrame) -> int:
    """How many order buckets ``df`` needs for slices of about ``rowsPerBucket`` rows.  The
    count of a plain table scan comes from file metadata."""
    return _bucket_count(df, df.count())


def _quantiles(value: str, parts: int) -> Column:
    """The values that cut ``value`` into ``parts`` parts of about equal row counts."""
    return F.percentile_approx(value, [i / parts for i in range(1, parts)], 10_000)


def with_order_bucket(df: DataFrame, by: str | Column, buckets: int | None = None, name: str = BUCKET) -> DataFrame:
    """Add ``name``: the index of the contiguous range of ``by`` each row falls in.

    ``by`` is numeric and must never decrease along the ordering, so equal values (and rows that
    tie in the ordering) share a bucket.  Boundaries are approximate quantiles, so buckets hold
    similar row counts however bursty ``by`` is.  Rows with NULL ``by`` go to bucket 0.  Without
    ``buckets`` the count follows the row count, and boundaries are computed only when more than
    one bucket is needed.
    """
    return bucketed(df, by, buckets, name)[0]


def bucketed(df: DataFrame, by: str | Column, buckets: int | None = None, name: str = BUCKET) -> tuple[DataFrame, int]:
    """``with_order_bucket`` that also returns the number of buckets, for passing to ``running``
    when several running scans share one slicing."""
    value = _col(by).cast("double")
    rows = df.count() if buckets is None or buckets > 1 else 0
    if buckets is None:
        buckets = _bucket_count(df, rows)
    sample = None
    if buckets > 1:
        share = min(1.0, SAMPLED_PER_BUCKET * buckets / max(1, rows))
        sample = df.select(value.alias("_value")).where("_value IS NOT NULL AND NOT isnan(_value)")
        sample = sample if share == 1 else sample.sample(share, seed=1)
    found = sample.agg(_quantiles("_value", min(buckets, RANGES))).first()[0] if sample else None
    if not found:
        return df.withColumn(name, F.lit(0)), 1
    cuts = sorted(set(found))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_value", outputCol=name, handleInvalid="keep")
    placed = ranges.transform(df.withColumn("_value", F.coalesce(value, F.lit(-math.inf)))).withColumn(name, F.col(name).cast("int"))
    steps = min(math.ceil(math.log2(buckets / min(buckets, RANGES))), int(math.log2(MAX_CUTS_PER_RANGE)))
    if steps:
        placed = _cut_ranges(placed, ranges.transform(sample), name, steps)
    return placed.drop("_value"), (len(cuts) + 1) * 2**steps


def _cut_ranges(placed: DataFrame, sample: DataFrame, name: str, steps: int) -> DataFrame:
    """Cut every range ``name`` into ``2 ** steps`` buckets by its own quantiles of ``_value``."""
    cuts = sample.groupBy(F.col(name).cast("int").alias("_range")).agg(_quantiles("_value", 2**steps).alias("_cuts"))
    found = placed.join(F.broadcast(cuts), F.col(name) == F.col("_range"), "left").withColumn("_at", F.lit(0))
    for step in reversed(range(steps)):  # binary search, one column per step
        reached = F.coalesce(F.get("_cuts", F.col("_at") + (2**step - 1)) <= F.col("_value"), F.lit(False))
        found = found.withColumn("_at", F.col("_at") + F.when(reached, 2**step).otherwise(0))
    return found.withColumn(name, F.col(name) * 2**steps + F.col("_at")).drop("_range", "_cuts", "_at")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    by: str | Column,
    aggs: dict[str, tuple[str, Column]],
    frame: str = "rows",
    buckets: int | None = None,
) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs`` (``name -> (kind, value)``).

    ``kind`` is ``sum``, ``count`` (non-NULL values), ``max`` or ``min``.  ``frame`` chooses which
    earlier rows of the same key a row sees, in ``order``:

    * ``rows``: all earlier rows and the row itself (ties in ``order`` break arbitrarily).
    * ``rows_before``: all earlier rows, not the row itself.
    * ``range_before``: rows whose single numeric ``order`` value is strictly smaller; ties are
      excluded together, so copies of a row see the same value.
    * ``range``: rows whose single ``order`` value is smaller or equal; ties are included together.

    ``by`` must rise with ``order``; it decides the order buckets.  When ``df`` already carries
    the bucket column (from ``bucketed`` on the same ``by``), it is reused, so several running
    scans over one input share one slicing; pass the bucket count as ``buckets`` then.  Sums and counts of nothing are NULL and 0;
    a sum stays NULL while every value seen is NULL.
    """
    keys = list(keys)
    order_cols = [_col(o) for o in order]
    if frame == "rows":
        bounds = (Window.unboundedPreceding, Window.currentRow)
    elif frame == "rows_before":
        bounds = (Window.unboundedPreceding, -1)
    elif frame == "range_before":
        bounds = (Window.unboundedPreceding, -1)
    elif frame == "range":
        bounds = (Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"unknown frame {frame!r}")

    reuse = BUCKET in df.columns
    d, buckets = (df, buckets) if reuse else bucketed(df, by, buckets)
    values = {n: f"_value_{n}" for n in aggs}
    d = d.withColumns({values[n]: F.when(val.isNotNull(), F.lit(1).cast("long")) if kind == "count" else val
                       for n, (kind, val) in aggs.items()})
    folds = {values[n]: _FOLD[kind] for n, (kind, _) in aggs.items()}
    w = Window.partitionBy(*keys, BUCKET)
    several = buckets != 1
    if several:
        starts = _starting_values(d, keys, folds).withColumn("_start", F.lit(True))
        d = d.unionByName(starts, allowMissingColumns=True)
    if frame.startswith("range"):  # a starting value has no order, and NULL comes first
        w = w.orderBy(*order_cols).rangeBetween(*bounds)
    else:
        w = w.orderBy(*([F.desc("_start")] if several else []), *order_cols).rowsBetween(*bounds)
    found = {n: folds[values[n]](values[n]).over(w) for n in aggs}
    d = d.withColumns({n: F.coalesce(found[n], F.lit(0)) if kind == "count" else found[n] for n, (kind, _) in aggs.items()})
    if several:
        d = d.where("_start IS NULL")
    return d.drop(*folds, "_start", *([] if reuse else [BUCKET]))


def _starting_values(d: DataFrame, keys: list[str], folds: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Per key and bucket, each column of ``folds`` folded over the key's earlier buckets; no row for a key's first."""
    totals = d.groupBy(*keys, BUCKET).agg(*[fold(v).alias(v) for v, fold in folds.items()])
    in_order = Window.partitionBy(*keys).orderBy(BUCKET)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, BUCKET, *[fold(v).over(before).alias(v) for v, fold in folds.items()],
                           F.row_number().over(in_order).alias("_place"))
    return starts.where("_place > 1").drop("_place")
