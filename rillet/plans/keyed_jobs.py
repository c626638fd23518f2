"""Keyed jobs over the record stream table ``score_records``.

Arrival order is ``arrival_seq``; rows that share it are copies of one delivery.  Subjects and
names are compared exactly, and NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import keyed as K
from rillet.operators.windows import assign_window
from rillet.sources.tables import read_table

RECORDS = "score_records"
ORDER = "arrival_seq"


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, RECORDS)


def rolling_score_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, at every record, the 64-bit running score sum with the first record's id and name."""
    d = _records(spark, tables_dir).select("arrival_seq", "subject", "record_id", "name", "score")
    r = K.rolling(d, "subject", ORDER, "score", "sum", "score_sum", carry=("record_id", "name"))
    return r.select("arrival_seq", "subject", "record_id", "name", r["score_sum"].cast("long").alias("score_sum"))


def rolling_score_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, at every record, the highest score so far with the first record's id and name."""
    d = _records(spark, tables_dir).select("arrival_seq", "subject", "record_id", "name", "score")
    r = K.rolling(d, "subject", ORDER, "score", "max", "score_max", carry=("record_id", "name"))
    return r.select("arrival_seq", "subject", "record_id", "name", "score_max")


def rolling_score_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, the first record unchanged and every later one anonymous with the highest score so far."""
    d = _records(spark, tables_dir).select("arrival_seq", "subject", "record_id", "name", "score")
    r = K.rolling_reduce_max(d, "subject", ORDER, "score", blank=("record_id", "name"))
    return r.select("arrival_seq", "subject", "record_id", "name", "score")


def student_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student name: records, scored records and score statistics."""
    return K.value_stats(_records(spark, tables_dir), ["name"], "score")


def latest_score_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and subject, the last score received and its arrival_seq."""
    r = K.latest_value(_records(spark, tables_dir), ["name", "subject"], "score", ORDER)
    return r.select("name", "subject", "score", "arrival_seq")


def approx_score_quantiles_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, approximate median, 90th and 99th percentile scores."""
    return K.approx_quantiles(_records(spark, tables_dir), ["subject"], "score", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_distinct_students_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and hour of event time, the estimated number of distinct student names."""
    d = assign_window(_records(spark, tables_dir), "event_time", 3600)
    return K.approx_distinct(d, ["subject", "window_start", "window_end"], "name", "students")


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record_id once: the row of its first arrival; later redeliveries are dropped."""
    return K.first_per_key(_records(spark, tables_dir), "record_id", ORDER)


# DuckDB statements stating the same results, used by the tests.
_RUN = "PARTITION BY subject ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_ALL = "PARTITION BY subject ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
ROLLING_SUM_SQL = (
    f"SELECT arrival_seq, subject, first_value(record_id) OVER ({_ALL}) AS record_id, "
    f"first_value(name) OVER ({_ALL}) AS name, sum(score) OVER ({_RUN})::BIGINT AS score_sum FROM score_records"
)
ROLLING_MAX_SQL = (
    f"SELECT arrival_seq, subject, first_value(record_id) OVER ({_ALL}) AS record_id, "
    f"first_value(name) OVER ({_ALL}) AS name, max(score) OVER ({_RUN}) AS score_max FROM score_records"
)
ROLLING_REDUCE_SQL = (
    "SELECT arrival_seq, subject, CASE WHEN n = 1 THEN record_id ELSE '' END AS record_id, "
    "CASE WHEN n = 1 THEN name ELSE '' END AS name, CASE WHEN n = 1 THEN score ELSE m END AS score FROM ("
    f"SELECT *, row_number() OVER ({_RUN.split(' ROWS')[0]}) AS n, max(score) OVER ({_RUN}) AS m FROM score_records)"
)
STUDENT_STATS_SQL = (
    "SELECT name, count(*)::BIGINT AS records, count(score)::BIGINT AS scored, sum(score)::BIGINT AS score_sum, "
    "min(score) AS score_min, max(score) AS score_max, sum(score)::DOUBLE / count(score) AS score_avg "
    "FROM score_records GROUP BY name"
)
LATEST_SCORE_SQL = (
    "SELECT name, subject, arg_max(score, arrival_seq) AS score, max(arrival_seq) AS arrival_seq "
    "FROM score_records WHERE score IS NOT NULL GROUP BY name, subject"
)
DEDUPE_SQL = (
    "SELECT record_id, name, score, subject, event_time, ingest_time, arrival_seq FROM ("
    "SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrival_seq) AS n FROM score_records) WHERE n = 1"
)
EXACT_SCORES_SQL = "SELECT subject, score FROM score_records WHERE score IS NOT NULL"
EXACT_DISTINCT_STUDENTS_SQL = (
    "SELECT subject, make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start, "
    "count(DISTINCT name)::BIGINT AS students FROM score_records WHERE event_time IS NOT NULL GROUP BY ALL"
)
