"""User-written row sinks with setup, per-row write and teardown.

A ``RowWriter`` follows Structured Streaming's ``ForeachWriter`` protocol: ``open`` once per task
(one connection per task), ``process`` every row, ``close`` always, with the error when the task
failed.  ``write_rows`` runs it over a table from ``foreachPartition``; ``write_stream_rows``
hands it to ``writeStream.foreach``.

A ``JobWriter`` also has a say once all tasks are done: ``write_job`` calls its ``commit`` when every row was
written, and its ``abort`` when the job failed, so a store can show all of a job's rows or none.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


class RowWriter:
    """Base class of a row sink."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row: Row) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


def write_rows(df: DataFrame, make_writer: Callable[[], RowWriter], epoch_id: int = 0) -> None:
    """Run a fresh writer in every task of a table write; ``close`` runs even when a row fails."""

    df.foreachPartition(lambda rows: _write_partition(make_writer(), rows, epoch_id))


def _write_partition(writer: RowWriter, rows: Iterator[Row], epoch_id: int) -> None:
    ctx = TaskContext.get()
    error = None
    try:
        if writer.open(ctx.partitionId() if ctx else 0, epoch_id):
            for row in rows:
                writer.process(row)
    except BaseException as e:
        error = e
        raise
    finally:
        writer.close(error)


def write_stream_rows(stream: DataFrame, writer: RowWriter, checkpoint: str, **trigger) -> StreamingQuery:
    """Start a streaming query that hands every row to ``writer``."""
    return (
        stream.writeStream.foreach(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


class JobWriter(RowWriter):
    """Base class of a row sink that publishes a job's rows together."""

    def commit(self) -> None:
        """Show what all tasks wrote."""
        raise NotImplementedError

    def abort(self) -> None:
        """Remove what the tasks of a failed job wrote."""
        raise NotImplementedError


class _JobSinkWriter(DataSourceWriter):
    def __init__(self, writer: JobWriter):
        self.writer = writer

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        _write_partition(self.writer, iterator, 0)
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.writer.commit()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.writer.abort()


def write_job(df: DataFrame, writer: JobWriter) -> None:
    """Write a table with one copy of ``writer`` per task, and publish its rows when all tasks succeeded."""

    class JobSink(DataSource):
        @classmethod
        def name(cls) -> str:
            return "rillet_job_sink"

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
            return _JobSinkWriter(writer)

    df.sparkSession.dataSource.register(JobSink)
    df.write.format(JobSink.name()).mode("append").save()


class FolderStore(RowWriter):
    """A record store in a folder of any file system that all tasks reach (``hdfs:``, ``s3:`` or a
    shared mount).  Each task writes its rows as JSON lines to a file named by the epoch and partition,
    published only when the task succeeds, so a retried task replaces its file.  Read the store with
    ``stored_rows``."""

    def __init__(self, folder: str):
        self.folder = folder
        self._file = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        # Hadoop writes local folders as file:/x, which this client does not read.
        self._fs, root = FileSystem.from_uri(re.sub("^file:/+", "/", self.folder))
        self._fs.create_dir(root, recursive=True)
        self._final = f"{root}/part-{epoch_id:06d}-{partition_id:06d}.json"
        self._tmp = f"{root}/.tmp-{uuid.uuid4().hex}"
        self._file = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row: Row) -> None:
        self._file.write((json.dumps(row.asDict(), ensure_ascii=False) + "\n").encode())

    def close(self, error: BaseException | None) -> None:
        if self._file is None:
            return
        self._file.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        else:
            self._fs.delete_file(self._tmp)


class JobFolderStore(FolderStore, JobWriter):
    """A ``FolderStore`` that shows all rows of a job at once.  Tasks write to a hidden folder of the job, which gets
    its visible name when the job is complete.  That is one step wherever renaming a folder is."""

    def __init__(self, folder: str):
        job = uuid.uuid4().hex
        self._hidden, self._visible = f"{folder}/.job-{job}", f"{folder}/job-{job}"
        super().__init__(self._hidden)

    def _rooted(self, folder: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub("^file:/+", "/", folder))

    def commit(self) -> None:
        files, hidden = self._rooted(self._hidden)
        if files.get_file_info(hidden).type is not FileType.NotFound:  # a table without partitions has no tasks
            files.move(hidden, self._rooted(self._visible)[1])

    def abort(self) -> None:
        files, hidden = self._rooted(self._hidden)
        if files.get_file_info(hidden).type is not FileType.NotFound:
            files.delete_dir(hidden)


def stored_rows(spark: SparkSession, folder: str, schema: StructType, key: str) -> DataFrame:
    """The rows of a ``FolderStore`` or ``JobFolderStore``, one per ``key``: that of the last file written for it.  So a
    rerun that spreads rows over other tasks overwrites them too."""
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).json(folder).select("*", "_metadata.file_modification_time", "_metadata.file_name")
    last = rows.groupBy(key).agg(F.max_by(F.struct(*schema.fieldNames()), F.struct("file_modification_time", "file_name")).alias("row"))
    return last.select("row.*")
