"""Streaming writes that survive restarts.

* ``to_files``: Spark's file sink; its metadata log makes every micro-batch land exactly once.
* ``to_batch_tables``: ``foreachBatch`` writing each micro-batch's outputs to folders named by
  the batch id with overwrite, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.sinks.console import print_rows

BATCH = "batch_id"


def _trigger(w, trigger: dict | None):
    return w.trigger(**(trigger or {"availableNow": True}))


def to_files(stream: DataFrame, folder: str, checkpoint: str, partition_by: Sequence[str] = (),
             fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Append the stream to a folder of files, optionally partitioned by columns."""
    w = stream.writeStream.format(fmt).option("path", folder).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, trigger).start()


def to_batch_tables(
    stream: DataFrame,
    outputs: Callable[[DataFrame, int], dict[str, DataFrame]],
    folders: dict[str, str],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    cache: bool = True,
    show: dict[str, Column] | None = None,
) -> StreamingQuery:
    """For each micro-batch, write every DataFrame that ``outputs(batch, batch_id)`` returns to
    ``<folder>/batch_id=<id>``, replacing what an earlier attempt of that batch wrote.  With
    ``cache`` the batch is persisted while its outputs are written, so several outputs read the
    source once (leave it off for the output of a streaming aggregation, which cannot be cached
    here).  ``show`` names outputs whose lines (a column each) are also printed, some of every batch, under
    the output's name.  Read a table back with ``spark.read.parquet(folder)``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if cache:
            batch = batch.persist()
        try:
            for name, df in outputs(batch, batch_id).items():
                path = f"{folders[name]}/{BATCH}={batch_id}"
                df.write.mode("overwrite").parquet(path)
                if name in (show or {}):
                    print_rows(df.sparkSession.read.schema(df.schema).parquet(path), show[name], name)
        finally:
            if cache:
                batch.unpersist()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(output_mode)
    return _trigger(w, trigger).start()

