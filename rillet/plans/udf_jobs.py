"""Jobs that run user-written Python functions, and the user functions themselves.

Each user function mirrors a built-in job so the two can be checked against each other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rillet.functions import udf as U
from rillet.functions.records import well_formed
from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import BUCKET, with_order_bucket
from rillet.operators.windows import assign_window
from rillet.plans.record_jobs import LINES, SIDE_ROUTE, SUBJECT
from rillet.plans.stream_jobs import WATERMARK_DELAY_S
from rillet.session import run_folder
from rillet.sinks.custom import JobFolderStore, stored_rows, write_job
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.closing import closed_windows
from rillet.streaming.sinks import to_batch_tables
from rillet.streaming.table_state import BATCH, earlier_state, latest_snapshot, save_changes, write_state

RECORDS = "score_records"
RECORD_SCHEMA = StructType([
    StructField("id", StringType()), StructField("name", StringType()),
    StructField("score", IntegerType()), StructField("subject", StringType()),
])
REDUCED_SCHEMA = StructType([
    StructField("record_id", StringType()), StructField("name", StringType()),
    StructField("score", IntegerType()), StructField("subject", StringType()),
])
WINDOW_RESULT = StructType([
    StructField("subject", StringType()), StructField("records", LongType()), StructField("end_ms", LongType()),
])
_SCORE = re.compile(r"[+-]?[0-9]+")


def java_split(line: str, sep: str = " ") -> list[str]:
    """Split like Java's ``String.split``: trailing empty pieces dropped, an empty string kept."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_line(line: str):
    """User function: a score line to (id, name, score, subject), or None when malformed."""
    if line is None:
        return None
    f = java_split(line)
    if len(f) < 4 or not _SCORE.fullmatch(f[2]):
        return None
    score = int(f[2])
    if not -(2**31) <= score < 2**31:
        return None
    return (f[0], f[1], score, f[3])


def lacks_hello(word: str) -> bool:
    """User predicate: the token does not contain ``hello``."""
    return "hello" not in word


def word_pairs(line: str):
    """User flat-map: one (word, 1) pair per token of the line."""
    for w in java_split(line) if line is not None else []:
        yield (w, 1)


def route_subject(id, name, score, subject):
    """User process function: 数学 records to the side output, others to main."""
    side = subject is not None and subject.lower() == SUBJECT.lower()
    yield (SIDE_ROUTE if side else "main", (id, name, score, subject))


def keep_max_score(a: dict, b: dict) -> dict:
    """User reduce: an anonymous record holding the larger non-NULL score of the two."""
    scores = [s for s in (a["score"], b["score"]) if s is not None and s == s]
    return {"record_id": "", "name": "", "score": max(scores) if scores else None, "subject": b["subject"]}


class Average(U.Accumulator):
    """User accumulator: (sum, count) of the non-NULL values; the result is (count, mean)."""

    def create(self):
        return (0.0, 0)

    def add(self, acc, value):
        return acc if value is None else (acc[0] + float(value), acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return (acc[1], acc[0] / acc[1] if acc[1] else None)


def count_and_end(key, window, rows):
    """User window function: key, number of rows and window end in epoch milliseconds."""
    yield (key[0], len(rows), int(window[1].timestamp() * 1000))


def udf_map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score line through the user parser; malformed lines give NULL fields."""
    lines = read_table(spark, tables_dir, LINES)
    return U.map_rows(lines, parse_line, RECORD_SCHEMA, ["line"], keep=["line_id"])


def _tokens(spark, tables_dir):
    from rillet.operators.tokens import tokenize

    return tokenize(read_table(spark, tables_dir, "word_lines"), "line", ("line_id",), token="word")


def udf_filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens kept by the user predicate (those without ``hello``), with positions before filtering."""
    return U.filter_rows(_tokens(spark, tables_dir), lacks_hello, ["word"])


def udf_flat_map_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line through the user flat-map into (word, 1) pairs with the token position."""
    lines = read_table(spark, tables_dir, "word_lines")
    schema = StructType([StructField("word", StringType()), StructField("one", IntegerType())])
    return U.flat_map_rows(lines, word_pairs, schema, ["line"], keep=["line_id"], index="position")


def udf_process_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed file records routed by the user function to the 数学 side output or main."""
    records = well_formed(read_table(spark, tables_dir, LINES), "line", ("line_id",))
    out = U.process_rows(records, route_subject, RECORD_SCHEMA, ["id", "name", "score", "subject"], keep=["line_id"])
    return out.select("line_id", "route", "subject", "score")


def udf_reduce_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's records folded pairwise by the user reduce; the final value per subject."""
    records = read_table(spark, tables_dir, RECORDS)
    out = U.reduce_by_key(records, "subject", "arrival_seq", keep_max_score, REDUCED_SCHEMA)
    return out.select("subject", "record_id", "name", "score")


def udf_aggregate_average(spark: SparkSession, tables_dir: str, size_s: float = 3) -> DataFrame:
    """Per subject and 3-second window, the mean score through the user accumulator."""
    d = assign_window(read_table(spark, tables_dir, RECORDS), "event_time", size_s)
    schema = StructType([StructField("scored", LongType()), StructField("score_avg", DoubleType())])
    out = U.aggregate_by_key(d, ["subject", "window_start", "window_end"], "score", Average(), schema)
    return out.where(F.col("scored") > 0)


def udf_window_apply(spark: SparkSession, tables_dir: str, size_s: float = 3) -> DataFrame:
    """Per subject and 3-second window, the user window function's key, count and end."""
    records = read_table(spark, tables_dir, RECORDS).select("subject", "event_time", "arrival_seq")
    return U.apply_windows(records, ["subject"], "event_time", size_s, count_and_end, WINDOW_RESULT)


def udf_window_stream(
    spark: SparkSession, tables_dir: str, accumulator: U.Accumulator | None = None, window_function=count_and_end,
    run_dir: str | None = None,
) -> DataFrame:
    """The record stream; per subject and 3-second window, appended once when a watermark 4 hours
    behind closes it: the caller's window function over all its rows, and the caller's accumulator
    over their scores."""
    run = run_dir or run_folder(spark, "udf_window_stream")
    average = StructType([StructField("scored", LongType()), StructField("score_avg", DoubleType())])

    def close(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = closed_windows(batch, batch_id, f"{run}/state", "event_time", "arrival_seq", 3, WATERMARK_DELAY_S)
        rows = rows.drop("_ws", "_we")
        results = U.apply_windows(rows, ["subject"], "event_time", 3, window_function, WINDOW_RESULT)
        keys = ["subject", "window_end"]
        averages = U.aggregate_by_key(assign_window(rows, "event_time", 3), keys, "score", accumulator or Average(), average)
        averages = averages.select("subject", F.unix_millis("window_end").alias("end_ms"), "score_avg")
        return {"out": join_on_keys(results, averages, ["subject", "end_ms"]).select("subject", "end_ms", "records", "score_avg")}

    stream = stream_table(spark, tables_dir, RECORDS).select("arrival_seq", "subject", "score", "event_time")
    to_batch_tables(stream, close, {"out": f"{run}/out"}, f"{run}/ck").awaitTermination()
    return spark.read.parquet(f"{run}/out").drop(BATCH)


def udf_rolling_reduce(spark: SparkSession, tables_dir: str, reduce=keep_max_score, run_dir: str | None = None) -> DataFrame:
    """The record stream; at every record, its subject's records so far folded by the caller's reduce
    function.  Each batch saves its own fold per subject, from which later batches continue."""
    run = run_dir or run_folder(spark, "udf_rolling_reduce")
    fields = REDUCED_SCHEMA.fieldNames()

    def merge(folds: DataFrame) -> DataFrame:
        return U.reduce_by_key(folds, "subject", BATCH, reduce, REDUCED_SCHEMA)

    def roll(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        before = earlier_state(spark, f"{run}/state", batch_id, REDUCED_SCHEMA, merge)
        sliced = with_order_bucket(batch, "arrival_seq")
        # Folded once; the state and the running values both start from what was written.
        folds = U.slice_folds(sliced, "subject", "arrival_seq", reduce, REDUCED_SCHEMA)
        write_state(folds, f"{run}/folds", batch_id)
        folds = latest_snapshot(batch, f"{run}/folds", batch_id + 1, folds.schema)
        by_slice = folds.withColumnRenamed(BUCKET, "slice")
        save_changes(U.reduce_by_key(by_slice, "subject", "slice", reduce, REDUCED_SCHEMA), f"{run}/state", batch_id, merge)
        return {"out": U.rolling_reduce(sliced, "subject", "arrival_seq", reduce, REDUCED_SCHEMA, before, folds)}

    stream = stream_table(spark, tables_dir, RECORDS).select("arrival_seq", *fields)
    to_batch_tables(stream, roll, {"out": f"{run}/out"}, f"{run}/ck").awaitTermination()
    return spark.read.parquet(f"{run}/out").select("arrival_seq", "subject", "record_id", "name", "score")


def custom_sink_rows(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Well-formed file records written by a user row sink to ``store``, returned as the store reads
    back: one row per line_id, however often and in whatever tasks it was written.  The store shows the rows of
    a job when all of them are written."""
    records = well_formed(read_table(spark, tables_dir, LINES), "line", ("line_id",))
    store = store or run_folder(spark, "custom_sink_rows")
    write_job(records, JobFolderStore(store))
    return stored_rows(spark, store, records.schema, "line_id")


# DuckDB statements stating the same results, used by the tests.
UDF_REDUCE_SQL = (
    "SELECT subject, CASE WHEN count(*) = 1 THEN min(record_id) ELSE '' END AS record_id, "
    "CASE WHEN count(*) = 1 THEN min(name) ELSE '' END AS name, max(score) AS score FROM score_records GROUP BY subject"
)
UDF_AVERAGE_SQL = (
    "SELECT subject, make_timestamp((epoch_us(event_time) // 3000000) * 3000000) AS window_start, "
    "make_timestamp((epoch_us(event_time) // 3000000) * 3000000 + 3000000) AS window_end, "
    "count(score)::BIGINT AS scored, avg(score) AS score_avg FROM score_records WHERE event_time IS NOT NULL "
    "GROUP BY ALL HAVING count(score) > 0"
)
UDF_WINDOW_APPLY_SQL = (
    "SELECT subject, count(*)::BIGINT AS records, (epoch_us(event_time) // 3000000) * 3000 + 3000 AS end_ms "
    "FROM score_records WHERE event_time IS NOT NULL GROUP BY subject, end_ms"
)
