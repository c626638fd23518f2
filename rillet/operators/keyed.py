"""Keyed aggregates: rolling (one result per input row) and final (one result per key).

Rolling aggregates follow a key's rows in ``order``.  The running values come from
``rillet.operators.ordered.running``, so a key holding most of the rows is still scanned by many
tasks.  Fields carried from a key's first row come from a per-key ``min_by``, which Spark combines
partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import running


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_row_fields(df: DataFrame, keys: Sequence[str], order: str, fields: Sequence[str]) -> DataFrame:
    """Per key, the ``fields`` of the row with the smallest ``order``."""
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*fields), order).alias("_first"))
    return first.select(*keys, *[F.col("_first")[f].alias(f) for f in fields])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{i}"]) for i, k in enumerate(keys)]
    out = left.join(renamed, on=cond, how=how)
    return out.drop(*[f"_rk_{i}" for i in range(len(keys))])


def rolling(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    kind: str,
    out: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """At every row, the running ``kind`` (sum, max or min) of ``value`` over the key's rows so
    far, with the ``carry`` fields replaced by those of the key's first row.

    ``order`` is a numeric column; rows that tie in it are copies of each other.
    """
    r = running(df.drop(*carry), [key], [order], order, {out: (kind, F.col(value))})
    if carry:
        r = join_on_keys(r, first_row_fields(df, [key], order, carry), [key])
    return r


def rolling_reduce_max(
    df: DataFrame, key: str, order: str, value: str, blank: Sequence[str] = ()
) -> DataFrame:
    """Pairwise fold in which a key's first row passes unchanged and every later row becomes an
    anonymous row (``blank`` fields set to the empty string) holding the largest ``value`` so far."""
    r = running(df, [key], [order], order, {"_n": ("count", F.lit(1)), "_max": ("max", F.col(value))})
    first = F.col("_n") == 1
    return r.withColumns(
        {**{b: F.when(first, F.col(b)).otherwise(F.lit("")) for b in blank},
         value: F.when(first, F.col(value)).otherwise(F.col("_max"))}
    ).drop("_n", "_max")


def value_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: rows, rows with a value, and the 64-bit sum, min, max and mean of the values."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(v).alias("scored"),
        F.sum(v).cast("long").alias("score_sum"),
        F.min(v).alias("score_min"),
        F.max(v).alias("score_max"),
        (F.sum(v).cast("double") / F.count(v)).alias("score_avg"),
    )


def latest_value(df: DataFrame, keys: Sequence[str], value: str, order: str) -> DataFrame:
    """Per key, the non-NULL ``value`` with the largest ``order`` (last write wins), and that order."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.max_by(value, order).alias(value), F.max(order).alias(order)
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per key, values of the group at the given quantiles; each returned value's rank is within
    ``n / accuracy`` of the target rank.  NULL values are ignored."""
    probs = list(quantiles.values())
    q = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return q.select(*keys, *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(quantiles)])


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per key, a HyperLogLog++ estimate of distinct non-NULL values."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each key, the whole row with the smallest ``order`` (copies tie harmlessly)."""
    cols = df.columns
    kept = df.groupBy(key).agg(F.min_by(F.struct(*cols), order).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) for c in cols])
