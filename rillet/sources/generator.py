"""Seeded record generation, as a table or as a stream.

Each field is a pure function of (seed, row number, field), so any partitioning of the work
gives the same rows and a retried task regenerates exactly what it produced before.  Records:
``record_id`` (UUID-shaped hex), ``name`` (four letters a-z), ``score`` (0-99) and ``subject``
(``Math`` 30%, ``Origin`` 30%, the text ``null`` 40%), plus the row number ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Subject choices by tenths of the hash space: 3 tenths Math, 3 Origin, 4 the text "null".
SUBJECTS = ("Math", "Math", "Math", "Origin", "Origin", "Origin", "null", "null", "null", "null")


def _h(seed: int, n: Column, field: str) -> Column:
    return F.xxhash64(F.lit(seed), n, F.lit(field))


def record_columns(n: Column, seed: int) -> dict[str, Column]:
    """Column expressions of the generated record for row number ``n``."""
    hexed = F.md5(F.concat_ws(":", F.lit(seed), n.cast("string")))
    uuid = F.concat_ws(
        "-", F.substring(hexed, 1, 8), F.substring(hexed, 9, 4), F.substring(hexed, 13, 4),
        F.substring(hexed, 17, 4), F.substring(hexed, 21, 12),
    )
    letters = [F.char(F.pmod(_h(seed, n, f"name{i}"), F.lit(26)) + 97) for i in range(4)]
    subject = F.element_at(F.array(*[F.lit(s) for s in SUBJECTS]), (F.pmod(_h(seed, n, "subject"), F.lit(10)) + 1).cast("int"))
    return {
        "record_id": uuid,
        "name": F.concat(*letters),
        "score": F.pmod(_h(seed, n, "score"), F.lit(100)).cast("int"),
        "subject": subject,
        "seq": n.cast("long"),
    }


def generate_records(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` generated records spread over ``partitions`` tasks."""
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    return base.select(*[c.alias(k) for k, c in record_columns(F.col("id"), seed).items()])


def generate_record_stream(spark: SparkSession, rows_per_batch: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """An endless stream of generated records, ``rows_per_batch`` per micro-batch; restarts
    continue the row numbers from the checkpoint."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    base = reader.load()
    return base.select(*[c.alias(k) for k, c in record_columns(F.col("value"), seed).items()])
