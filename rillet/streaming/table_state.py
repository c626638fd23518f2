"""State of ``foreachBatch`` jobs kept as tables, for keys of any size.

Keyed state in the state store hands all of a key's rows in a micro-batch to one Python call; a key
holding a third of the stream would then sit in one worker.  Here each micro-batch is processed with
the sliced table scan (``rillet.operators.ordered.running``) and continued from saved rows per key:

* every batch writes only the keys it touched, to ``<folder>/changes/batch_id=<n>``;
* every twentieth batch also writes the merged state of all keys to ``<folder>/whole/batch_id=<n>``,
  so later batches need not read changes from before it.

A batch replayed after a failure reads the same earlier state and replaces what it wrote.  Folders are
read by name, so a batch takes as long after a year as on the first day.  What no later batch can need
is deleted once the batch that replaced it is complete, but only if this process wrote it: what a
stopped run left behind stays, for a retention policy of the folder to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import running
from rillet.session import hadoop_path

BATCH = "batch_id"
WHOLE_EVERY = 20
_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, before: Column, now: Column) -> Column:
    if kind == "sum":
        return F.when(before.isNull() & now.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(now, F.lit(0)))
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(now, F.lit(0))
    return F.greatest(before, now) if kind == "max" else F.least(before, now)


_written: set[tuple[str, int]] = set()  # (folder, batch) of the state that this process wrote


def write_state(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's state to ``folder``, replacing that of an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")
    _written.add((folder, batch_id))


def read_state(spark: SparkSession, folder: str, batch_ids: Iterable[int], schema: StructType) -> DataFrame:
    """What the given batches wrote to ``folder``, with their ``batch_id``.  A missing folder is a job's first
    run; anything else that cannot be read stops the job, as starting from nothing would repeat or lose counts."""
    with_batch = StructType([*schema.fields, StructField(BATCH, LongType())])
    paths = [f"{folder}/{BATCH}={n}" for n in batch_ids]
    if not paths:
        return spark.createDataFrame([], with_batch)
    try:
        return spark.read.option("basePath", folder).schema(with_batch).parquet(*paths)
    except AnalysisException as error:
        files, root = hadoop_path(spark, folder)
        if error.getCondition() != "PATH_NOT_FOUND" or files.exists(root):
            raise
        return spark.createDataFrame([], with_batch)


def drop_state(spark: SparkSession, folder: str, before: int) -> None:
    """Delete what this process wrote to ``folder`` for batches before ``before``."""
    for where, batch_id in [w for w in _written if w[0] == folder and w[1] < before]:
        files, path = hadoop_path(spark, f"{where}/{BATCH}={batch_id}")
        files.delete(path, True)
        _written.discard((where, batch_id))


def latest_snapshot(batch: DataFrame, folder: str, batch_id: int, schema: StructType) -> DataFrame:
    """What the batch before ``batch_id`` left in ``folder`` (empty before the first).  That batch is
    complete, so earlier snapshots are deleted."""
    drop_state(batch.sparkSession, folder, batch_id - 1)
    return read_state(batch.sparkSession, folder, [batch_id - 1] if batch_id else [], schema).drop(BATCH)


def _last_whole(batch_id: int) -> int:
    """The latest batch before ``batch_id`` that wrote the merged state of all keys; -1 if none did."""
    return batch_id // WHOLE_EVERY * WHOLE_EVERY - 1


def earlier_state(spark: SparkSession, folder: str, batch_id: int, schema: StructType,
                  merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The state left by the batches before ``batch_id``.  ``merge`` turns rows written by several
    batches (with their ``batch_id``) into the current ones."""
    return merge(_since_whole(spark, folder, _last_whole(batch_id), batch_id, schema))


def current_state(spark: SparkSession, folder: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The state left by all batches so far."""
    files, path = hadoop_path(spark, f"{folder}/changes")
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    batches = [int(name.partition("=")[2]) for name in names if name.startswith(f"{BATCH}=")]
    return earlier_state(spark, folder, max(batches, default=-1) + 1, schema, merge)


def _since_whole(spark: SparkSession, folder: str, whole: int, until: int, schema: StructType) -> DataFrame:
    changes = read_state(spark, f"{folder}/changes", range(whole + 1, until), schema)
    return changes if whole < 0 else changes.unionByName(read_state(spark, f"{folder}/whole", [whole], schema))


def save_changes(changes: DataFrame, folder: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write the rows of the keys that this batch touched, and return them as read back."""
    spark, whole = changes.sparkSession, _last_whole(batch_id)
    drop_state(spark, f"{folder}/changes", whole + 1)
    drop_state(spark, f"{folder}/whole", whole)
    write_state(changes, f"{folder}/changes", batch_id)
    if _last_whole(batch_id + 1) == batch_id:
        write_state(merge(_since_whole(spark, folder, whole, batch_id + 1, changes.schema)), f"{folder}/whole", batch_id)
    return read_state(spark, f"{folder}/changes", [batch_id], changes.schema).drop(BATCH)


def continue_running(
    batch: DataFrame,
    batch_id: int,
    state_folder: str,
    keys: Sequence[str],
    order: Sequence[str | Column],
    by: str | Column,
    aggs: dict[str, tuple[str, Column]],
    carry: Sequence[str] = (),
    first_by: str | None = None,
) -> DataFrame:
    """The batch's rows with running ``aggs`` per key continued across batches, and (when
    ``carry`` is given) the ``carry`` fields of each key's first row ever, first by ``first_by``.
    Saves the batch's totals of the keys it touched to ``state_folder``."""
    keys, carry = list(keys), list(carry)

    def merge(rows: DataFrame) -> DataFrame:
        first = [F.min_by("_first", BATCH).alias("_first")] if carry else []
        return rows.groupBy(*keys).agg(*[_MERGE[k](n).alias(n) for n, (k, _) in aggs.items()], *first)

    first = [F.min_by(F.struct(*carry), first_by).alias("_first")] if carry else []
    totals = batch.groupBy(*keys).agg(*[_AGG[k](v).alias(n) for n, (k, v) in aggs.items()], *first)
    before = earlier_state(batch.sparkSession, state_folder, batch_id, totals.schema, merge)
    now = save_changes(totals, state_folder, batch_id, merge)

    was = before.select(*keys, *[F.col(n).alias(f"_was_{n}") for n in aggs],
                        *([F.col("_first").alias("_was_first")] if carry else []))
    # Only keys with an earlier value are left to join, unless every key brings its first row's fields.
    known = join_on_keys(now.select(*keys, "_first"), was, keys) if carry else join_on_keys(was, now.select(*keys), keys, "left_semi")
    rows = join_on_keys(running(batch.drop(*carry), keys, order, by, aggs), known, keys)
    rows = rows.withColumns({n: _combine(k, F.col(f"_was_{n}"), F.col(n)) for n, (k, _) in aggs.items()})
    if carry:
        rows = rows.withColumn("_first", F.coalesce("_was_first", "_first"))
        rows = rows.withColumns({c: F.col("_first")[c] for c in carry})
    return rows.drop(*[f"_was_{n}" for n in aggs], "_was_first", "_first")
