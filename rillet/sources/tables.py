"""Reading the input tables, as batch DataFrames or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` is stored: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The same table as a file stream.

    When ``<tables_dir>/<name>.parquet`` is a folder, every Parquet file landing in it is new
    input.  When it is a single file, the tables folder is watched with a glob selecting that
    file.  The schema is taken from the files already there.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Text files landing in ``folder`` or below as a stream of lines (column ``value``), with the file
    and the block of it that each line comes from.  Only ``\\n`` ends a line."""
    lines = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return lines.select("value", "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_path``, ``line_no`` (from 1) and ``line`` of lines from ``read_text_stream``; use it in
    ``foreachBatch``.  Lines are numbered within each block of a file, and the lines of earlier blocks
    are added, so a large file is read by many tasks.

    Spark's reader drops a byte-order mark at the start of a file; a file that is longer than its lines
    by those three bytes gets it back."""
    block = ["file_path", "file_block_start"]
    lines = lines.withColumn("row", F.monotonically_increasing_id())
    blocks = lines.groupBy(*block, "file_size").agg(
        F.min("row").alias("first_row"), F.count("*").alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    in_file = Window.partitionBy("file_path")
    earlier = in_file.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *block, "first_row", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        (F.col("file_size") - F.sum("bytes").over(in_file) >= 2).alias("marked"))
    line_no = F.col("row") - F.col("first_row") + F.col("before") + 1
    marked = F.col("marked") & (line_no == 1)
    return lines.join(blocks, block).select(
        "file_path", line_no.alias("line_no"),
        F.when(marked, F.concat(F.lit("\ufeff"), F.col("value"))).otherwise(F.col("value")).alias("line"))


def from_rows(spark: SparkSession, rows: list[tuple | Row], schema: StructType | str, order: str | None = "order") -> DataFrame:
    """A table of literal records; with ``order`` set, the list position is kept in that column
    so order-sensitive operators can use it."""
    if order is None:
        return spark.createDataFrame(rows, schema)
    if isinstance(schema, str):
        schema = f"{schema}, {order} long"
        data = [(*tuple(r), i) for i, r in enumerate(rows)]
    else:
        schema = StructType(schema.fields).add(order, "long")
        data = [(*tuple(r), i) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def replay_as_stream(df: DataFrame, folder: str, order: str, chunks: int, max_files_per_trigger: int = 1) -> DataFrame:
    """Write ``df`` to ``folder`` as ``chunks`` Parquet chunks in ascending ``order`` and return a
    stream that reads them back one chunk per trigger, oldest first.

    Chunks are written one after another, each as a single file, so the file source reads one
    whole chunk per trigger and in order; use it to replay a stored table through a streaming
    job.  Choose ``chunks`` so one chunk fits a task; it also bounds the number of write jobs."""
    from rillet.operators.ordered import BUCKET, with_order_bucket

    chunked = with_order_bucket(df, order, chunks)
    ids = sorted(r[0] for r in chunked.select(BUCKET).distinct().collect())
    for i in ids:
        chunked.where(chunked[BUCKET] == i).drop(BUCKET).repartition(1).write.mode("append").parquet(folder)
    spark = df.sparkSession
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
