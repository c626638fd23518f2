"""Running user-written Python functions on DataFrames, Arrow-batched.

Built-in column expressions are always faster; these runners exist for logic that cannot be
written as one.  Every runner moves rows to Python in Arrow batches (``pandas_udf``,
``mapInPandas``, ``applyInPandas``), never one row per call across the JVM boundary.

* ``map_rows``       one row in, one record out (NULL record allowed).
* ``filter_rows``    a row predicate.
* ``flat_map_rows``  one row in, any number of records out.
* ``process_rows``   one row in, records out to the main or named outputs.
* ``reduce_by_key``  pairwise fold of each key's rows in order (associative function).
* ``rolling_reduce`` the same fold, with the value so far at every row.
* ``aggregate_by_key`` mergeable accumulator: create, add, merge, result.
* ``apply_windows``  a function over each key and time window with all of its rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import BUCKET, with_order_bucket
from rillet.operators.windows import assign_window


def _pandas_dtype(t: DataType):
    if isinstance(t, IntegerType):
        return "Int32"
    if isinstance(t, LongType):
        return "Int64"
    if isinstance(t, BooleanType):
        return "boolean"
    return object


def _frame(records: list[Sequence[Any]], schema: StructType) -> pd.DataFrame:
    cols = {}
    for i, f in enumerate(schema.fields):
        vals = [r[i] if r is not None else None for r in records]
        if isinstance(f.dataType, TimestampType):
            cols[f.name] = pd.Series(pd.to_datetime(vals))
            continue
        dtype = _pandas_dtype(f.dataType)
        cols[f.name] = pd.array(vals, dtype=dtype) if dtype is not object else pd.Series(vals, dtype=object)
    return pd.DataFrame(cols, columns=schema.fieldNames())


def _record(value: Any, schema: StructType) -> tuple | None:
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(value.get(n) for n in schema.fieldNames())
    return tuple(value)


_NULL = object()


def _key_of(row) -> tuple:
    return tuple(None if (v is _NULL or (not isinstance(v, (list, tuple)) and pd.isna(v))) else v for v in row)


def _python_partitions(df: DataFrame) -> int:
    """Partition count for Python-side stages: the shuffle partition setting, given explicitly so
    adaptive execution keeps every Python worker busy instead of coalescing small inputs."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _group_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    k = pdf[keys].astype(object).where(pdf[keys].notna(), _NULL)
    changed = (k != k.shift()).any(axis=1).to_numpy()
    changed[0] = True
    return np.flatnonzero(changed)


def scan_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scan: Callable[[pd.DataFrame, np.ndarray, Any], tuple[list, Any]],
    returns: StructType,
    finish: Callable[[Any], list] | None = None,
) -> DataFrame:
    """Run a state machine over each key's rows in ``order`` without holding a key in memory.

    Rows are shuffled by key and sorted within partitions; ``scan(rows, new_key, state)`` gets
    each Arrow batch, a boolean array marking rows that start a new key, and the state left by
    the previous batch, and returns ``(records, state)``.  ``finish`` turns the state left by a
    partition's last batch into its last records.  Memory is one batch, however large a key is."""
    keys, order = list(keys), list(order)
    d = df.repartition(_python_partitions(df), *keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, last_key = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            k = pdf[keys].astype(object).where(pdf[keys].notna(), _NULL)
            new_key = (k != k.shift()).any(axis=1).to_numpy()
            first = _key_of(tuple(pdf[c].iloc[0] for c in keys))
            new_key[0] = last_key is None or first != last_key
            rows, state = scan(pdf, new_key, state)
            last_key = _key_of(tuple(pdf[c].iloc[-1] for c in keys))
            if rows:
                yield _frame(rows, returns)
        if finish and last_key is not None:
            yield _frame(finish(state), returns)

    return d.mapInPandas(run, returns)


def scan_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scan: Callable[[pd.DataFrame, np.ndarray], list],
    returns: StructType,
) -> DataFrame:
    """Shuffle rows by key, sort them by key and ``order`` within partitions and hand whole
    Arrow batches of complete groups to ``scan(rows, starts)``, where ``starts`` holds the
    index of each group's first row.  ``scan`` returns output records.

    A group cut by batch boundaries is collected piece by piece and joined once when it ends, so
    every group is seen whole and in order, and Python is called once per batch, not once per
    group."""
    keys, order = list(keys), list(order)
    d = df.repartition(_python_partitions(df), *keys).sortWithinPartitions(*keys, *order)

    def key_at(pdf: pd.DataFrame, i: int) -> tuple:
        return _key_of(tuple(pdf[k].iloc[i] for k in keys))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        pending_key = None
        for pdf in batches:
            if not len(pdf):
                continue
            starts = _group_starts(pdf, keys)
            rows: list = []
            if pending and key_at(pdf, 0) == pending_key:
                if len(starts) == 1:
                    pending.append(pdf)
                    continue
                pending.append(pdf.iloc[: starts[1]])
                pdf = pdf.iloc[starts[1]:].reset_index(drop=True)
                starts = starts[1:] - starts[1]
            if pending:
                rows.extend(scan(pd.concat(pending, ignore_index=True), np.array([0])))
            last = starts[-1]
            if last:
                rows.extend(scan(pdf.iloc[:last], starts[:-1]))
            pending, pending_key = [pdf.iloc[last:]], key_at(pdf, last)
            if rows:
                yield _frame(rows, returns)
        if pending:
            rows = scan(pd.concat(pending, ignore_index=True), np.array([0]))
            if rows:
                yield _frame(rows, returns)

    return d.mapInPandas(run, returns)


def grouped_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], Iterable[Any]],
    returns: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``fn(key, rows)`` for every key with the key's rows sorted by ``order`` (a pandas
    DataFrame of ``columns``, all columns by default).  Built on ``scan_sorted_groups``; each
    group is held in memory while ``fn`` runs."""
    keys = list(keys)

    def scan(pdf: pd.DataFrame, starts: np.ndarray) -> list:
        key_rows = list(pdf[keys].itertuples(index=False, name=None))
        body = pdf if columns is None else pdf[list(columns)]
        ends = [*starts[1:], len(pdf)]
        out: list = []
        for a, b in zip(starts, ends):
            out.extend(_record(r, returns) for r in fn(_key_of(key_rows[a]), body.iloc[a:b]))
        return out

    return scan_sorted_groups(df, keys, order, scan, returns)


def map_rows(df: DataFrame, fn: Callable[..., Any], returns: StructType, inputs: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn(*input values)`` to every row; it returns a record (tuple or dict) or None,
    which gives a record of NULLs.  Output: ``keep`` columns then the record fields."""

    @F.pandas_udf(returns)
    def apply(*cols: pd.Series) -> pd.DataFrame:
        return _frame([_record(fn(*vals), returns) for vals in zip(*cols)], returns)

    out = df.select(*keep, apply(*inputs).alias("_r"))
    return out.select(*keep, *[F.col("_r")[n].alias(n) for n in returns.fieldNames()])


def filter_rows(df: DataFrame, predicate: Callable[..., bool], inputs: Sequence[str]) -> DataFrame:
    """Keep the rows for which ``predicate(*input values)`` is true."""

    @F.pandas_udf(BooleanType())
    def keep(*cols: pd.Series) -> pd.Series:
        return pd.Series([bool(predicate(*vals)) for vals in zip(*cols)], dtype=bool)

    return df.where(keep(*inputs))


def flat_map_rows(
    df: DataFrame,
    fn: Callable[..., Iterable[Any]],
    returns: StructType,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
    index: str | None = "position",
) -> DataFrame:
    """Apply ``fn(*input values)``, which yields any number of records per row.  Output: the
    ``keep`` columns, the 0-based ``index`` of each record among its row's outputs, the fields."""
    in_schema = df.select(*keep).schema
    fields = [*in_schema.fields]
    if index:
        fields.append(StructField(index, IntegerType()))
    fields += returns.fields
    out_schema = StructType(fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k, vals in zip(pdf[list(keep)].itertuples(index=False), pdf[list(inputs)].itertuples(index=False)):
                for i, rec in enumerate(fn(*vals)):
                    rows.append((*k, *((i,) if index else ()), *_record(rec, returns)))
            yield _frame(rows, out_schema)

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInPandas(run, out_schema)


def process_rows(
    df: DataFrame,
    fn: Callable[..., Iterable[tuple[str, Any]]],
    returns: StructType,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
    route: str = "route",
) -> DataFrame:
    """Apply ``fn(*input values)``, which yields ``(route, record)`` pairs: each record goes to
    the named output.  Output: ``keep`` columns, ``route`` and the fields; select one output
    with ``rillet.operators.records.route_outputs``."""
    rs = StructType([StructField(route, StringType()), *returns.fields])

    def pairs(*vals):
        for r, rec in fn(*vals):
            yield (r, *_record(rec, returns))

    return flat_map_rows(df, pairs, rs, inputs, keep, index=None)


def reduce_by_key(
    df: DataFrame,
    key: str,
    order: str,
    fn: Callable[[dict, dict], dict],
    returns: StructType,
) -> DataFrame:
    """Fold each key's rows pairwise in ``order`` with ``fn(a, b) -> c`` and return one row per
    key; a key with one row returns it unchanged.

    ``fn`` must be associative (as a combinable reduce is): rows are folded within order slices
    in parallel, then the slice results are folded in slice order, so no key is gathered whole.
    ``returns`` lists the fields ``fn`` produces; ``key`` must be one of them.
    """
    d = with_order_bucket(df.select(*dict.fromkeys([*returns.fieldNames(), order])), order)
    return _folded(slice_folds(d, key, order, fn, returns), [key], BUCKET, fn, returns).drop(BUCKET)


def _folded(df: DataFrame, keys: Sequence[str], order: str, fn: Callable[[dict, dict], dict], fields: StructType) -> DataFrame:
    """One row per ``keys``: the ``fields`` of their rows folded in ``order``, and the last row's slice.  A worker
    holds the value so far, not the rows."""
    names = fields.fieldNames()
    returns = StructType([*fields.fields, df.schema[BUCKET]])

    def fold(pdf: pd.DataFrame, new_key: np.ndarray, state: tuple | None) -> tuple[list, tuple | None]:
        done = []
        for row, bucket, new in zip(pdf[names].to_dict("records"), pdf[BUCKET], new_key):
            if new and state is not None:
                done += finish(state)
            state = (row if new else fn(state[0], row), bucket)
        return done, state

    def finish(state: tuple) -> list:
        value, bucket = state
        return [(*(value[n] for n in names), bucket)]

    return scan_sorted(df, keys, [order], fold, returns, finish)


def slice_folds(df: DataFrame, key: str, order: str, fn: Callable[[dict, dict], dict], returns: StructType) -> DataFrame:
    """Each key's rows folded within each order slice of ``df`` (from ``with_order_bucket``): one row per key and slice."""
    return _folded(df.select(*dict.fromkeys([*returns.fieldNames(), order, BUCKET])), [key, BUCKET], order, fn, returns)


def rolling_reduce(
    df: DataFrame, key: str, order: str, fn: Callable[[dict, dict], dict], returns: StructType,
    earlier: DataFrame | None = None, folds: DataFrame | None = None,
) -> DataFrame:
    """At every row, the key's rows so far folded with ``fn``: ``order`` and the ``returns`` fields.

    Like ``reduce_by_key``, rows are first folded within order slices; each slice then starts from the
    fold of the slices before it.  ``earlier`` holds one value per key to start from.  ``folds`` is
    ``slice_folds(df)`` where a job has it stored already."""
    names = returns.fieldNames()
    d = df if BUCKET in df.columns else with_order_bucket(df, order)
    d = d.select(*dict.fromkeys([*names, order, BUCKET]))
    arrived = (d if folds is None else folds).select(key).distinct()
    folds = slice_folds(d, key, order, fn, returns) if folds is None else folds
    out_schema = StructType([df.schema[order], *returns.fields])

    def starts_of(pdf: pd.DataFrame, new_key: np.ndarray, acc: dict | None) -> tuple[list, dict | None]:
        out = []
        for row, bucket, new in zip(pdf[names].to_dict("records"), pdf[BUCKET], new_key):
            if not new:
                out.append((*(acc[n] for n in names), bucket))
            acc = row if new else fn(acc, row)
        return out, acc

    def scan(pdf: pd.DataFrame, new_slice: np.ndarray, acc: dict | None) -> tuple[list, dict | None]:
        out = []
        for row, at, start, new in zip(pdf[names].to_dict("records"), pdf[order], pdf["_place"] == 0, new_slice):
            acc = row if new else fn(acc, row)
            if not start:
                out.append((at, *(acc[n] for n in names)))
        return out, acc

    if earlier is not None:
        known = join_on_keys(earlier, arrived, [key], "left_semi")
        folds = folds.unionByName(known.select(*names, F.lit(-1).alias(BUCKET)))
    starts = scan_sorted(folds, [key], [BUCKET], starts_of, StructType([*returns.fields, StructField(BUCKET, IntegerType())]))
    # What a slice starts from travels as its first row.
    starts = starts.withColumns({"_place": F.lit(0), order: F.lit(0).cast(df.schema[order].dataType)})
    return scan_sorted(d.withColumn("_place", F.lit(1)).unionByName(starts), [key, BUCKET], ["_place", order], scan, out_schema)


class Accumulator:
    """A mergeable aggregate: ``create`` an empty accumulator, ``add`` a value, ``merge`` two
    accumulators and turn one into the ``result`` (a tuple of the result fields)."""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, value: Any) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> tuple:
        raise NotImplementedError


def aggregate_by_key(df: DataFrame, keys: Sequence[str], value: str, acc: Accumulator, returns: StructType) -> DataFrame:
    """Aggregate ``value`` per key with ``acc``.

    Each batch of rows is first folded into one accumulator per key (map-side combine);
    only those partial accumulators are shuffled and merged per key.  Output: keys and the
    ``returns`` fields."""
    keys = list(keys)
    # Times travel as microseconds: local times repeat when clocks go back.
    times = [f.name for f in df.select(*keys).schema if isinstance(f.dataType, TimestampType)]
    df = df.select(*keys, value).withColumns({k: F.unix_micros(k) for k in times})
    key_schema = df.select(*keys).schema
    partial_schema = StructType([*key_schema.fields, StructField("_acc", BinaryType())])

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            state: dict[tuple, Any] = {}
            for row in pdf[[*keys, value]].itertuples(index=False):
                k, v = tuple(row[:-1]), row[-1]
                a = state.get(k)
                state[k] = acc.add(acc.create() if a is None else a, None if pd.isna(v) else v)
            yield _frame([(*k, pickle.dumps(a)) for k, a in state.items()], partial_schema)

    out_schema = StructType([*key_schema.fields, *returns.fields])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None  # rows come sorted by key, so one accumulator is open at a time
        for pdf in batches:
            done = []
            for row in pdf.itertuples(index=False):
                k = _key_of(pd.Series(row[:-1], dtype=object))
                if k != current:
                    if current is not None:
                        done.append((*current, *acc.result(total)))
                    current, total = k, acc.create()
                total = acc.merge(total, pickle.loads(row[-1]))
            yield _frame(done, out_schema)
        if current is not None:
            yield _frame([(*current, *acc.result(total))], out_schema)

    partials = df.mapInPandas(combine, partial_schema)
    merged = partials.repartition(_python_partitions(df), *keys).sortWithinPartitions(*keys).mapInPandas(merge, out_schema)
    return merged.withColumns({k: F.timestamp_micros(k) for k in times})


def apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size_s: float,
    fn: Callable[[tuple, tuple, pd.DataFrame], Iterable[Any]],
    returns: StructType,
) -> DataFrame:
    """Call ``fn(key, (window_start, window_end), rows)`` once per key and tumbling window with
    all of the window's rows as a pandas DataFrame (window columns included); the bounds are
    UTC-aware timestamps whatever the session time zone.  ``fn`` yields output records.  The
    whole window is held by one Python worker, so windows must be of bounded size."""
    keys = list(keys)
    d = assign_window(df, time, size_s).withColumns(
        {"_ws_us": F.unix_micros("window_start"), "_we_us": F.unix_micros("window_end")})
    part = [*keys, "_ws_us", "_we_us"]

    def run(k: tuple, rows: pd.DataFrame):
        bounds = (pd.Timestamp(k[-2], unit="us", tz="UTC"), pd.Timestamp(k[-1], unit="us", tz="UTC"))
        return fn(k[: len(keys)], bounds, rows)

    visible = [c for c in d.columns if c not in ("_ws_us", "_we_us")]
    return grouped_in_order(d, part, [], run, returns, columns=visible)
