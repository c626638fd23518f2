"""A user-written source with Spark's Python data source API.

``RecordSource`` (format ``rillet_records``) serves generated records in partitions of row
numbers, as a table and as a stream whose offset is the next row number.  It shows the shape of
a custom source: a schema, a partitioned batch reader and a stream reader with offsets, all
running in executors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from rillet.sources.generator import SUBJECTS


def record_at(seed: int, n: int) -> tuple:
    """The generated record for row number ``n`` (the per-row helper of the source)."""
    digest = hashlib.sha256(f"{seed}:{n}".encode()).digest()
    hexed = digest[:16].hex()
    uuid = f"{hexed[:8]}-{hexed[8:12]}-{hexed[12:16]}-{hexed[16:20]}-{hexed[20:32]}"
    name = "".join(chr(97 + b % 26) for b in digest[16:20])
    return (uuid, name, digest[20] % 100, SUBJECTS[digest[21] % 10], n)


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


def _split(start: int, end: int, parts: int) -> list[_Range]:
    step = max(1, -(-(end - start) // max(1, parts)))
    return [_Range(a, min(end, a + step)) for a in range(start, end, step)]


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.seed = int(options.get("seed", 0))
        self.rows = int(options.get("rows", 1000))
        self.parts = int(options.get("partitions", 4))

    def partitions(self):
        return _split(0, self.rows, self.parts)

    def read(self, partition):
        for n in range(partition.start, partition.end):
            yield record_at(self.seed, n)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.seed = int(options.get("seed", 0))
        self.per_batch = int(options.get("rowsPerBatch", 1000))
        self.parts = int(options.get("partitions", 4))
        self.next = 0

    def initialOffset(self):
        return {"row": 0}

    def latestOffset(self):
        self.next += self.per_batch
        return {"row": self.next}

    def partitions(self, start, end):
        return _split(start["row"], end["row"], self.parts)

    def read(self, partition):
        for n in range(partition.start, partition.end):
            yield record_at(self.seed, n)

    def commit(self, end):
        pass


class RecordSource(DataSource):
    """Generated score records; options ``seed``, ``rows``, ``rowsPerBatch``, ``partitions``."""

    @classmethod
    def name(cls):
        return "rillet_records"

    def schema(self):
        return "record_id string, name string, score int, subject string, seq long"

    def reader(self, schema):
        return _Reader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("rillet_records")`` available in this session."""
    spark.dataSource.register(RecordSource)
