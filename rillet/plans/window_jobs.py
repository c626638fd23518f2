"""Windowed jobs over ``score_records``: tumbling, sliding and session windows by time, and
count windows by arrival order.  Windows are per subject (sessions per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import windows as W
from rillet.sources.tables import read_table

RECORDS = "score_records"


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, RECORDS)


def processing_time_window_count(spark: SparkSession, tables_dir: str, size_s: float = 3) -> DataFrame:
    """Per subject, records per 3-second window of arrival (ingest) time."""
    return W.window_counts(_records(spark, tables_dir), ["subject"], "ingest_time", size_s)


def tumbling_count(spark: SparkSession, tables_dir: str, size_s: float = 3) -> DataFrame:
    """Per subject, records per 3-second window of event time."""
    return W.window_counts(_records(spark, tables_dir), ["subject"], "event_time", size_s)


def sliding_time_window(spark: SparkSession, tables_dir: str, size_s: float = 10, slide_s: float = 5) -> DataFrame:
    """Per subject, records per 10-second event-time window starting every 5 seconds."""
    return W.window_counts(_records(spark, tables_dir), ["subject"], "event_time", size_s, slide_s)


def window_collect(spark: SparkSession, tables_dir: str, size_s: float = 3) -> DataFrame:
    """Per subject and 3-second window, the sorted arrival_seq of every record and their number."""
    return W.window_collect(_records(spark, tables_dir), ["subject"], "event_time", size_s, "arrival_seq")


def window_summary(spark: SparkSession, tables_dir: str, size_s: float = 3) -> DataFrame:
    """Per subject and 3-second window, the record count and the bounds in epoch milliseconds."""
    return W.window_summary(_records(spark, tables_dir), ["subject"], "event_time", size_s)


def tumbling_sum_first_row(spark: SparkSession, tables_dir: str, size_s: float = 5) -> DataFrame:
    """Per subject and 5-second window, the score sum and the id and name of the first record."""
    return W.window_sum_first_row(
        _records(spark, tables_dir), ["subject"], "event_time", size_s, "score", "arrival_seq", ("record_id", "name")
    )


def subject_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and hour of event time, record count and score statistics."""
    return W.window_stats(_records(spark, tables_dir), ["subject"], "event_time", 3600, "score")


def session_window(spark: SparkSession, tables_dir: str, gap_s: float = 600) -> DataFrame:
    """Per student name, sessions of records separated by more than 10 minutes without records."""
    return W.sessions(_records(spark, tables_dir), "name", "event_time", gap_s)


def sliding_count_avg(spark: SparkSession, tables_dir: str, size: int = 50, slide: int = 10) -> DataFrame:
    """Per subject, at every 10th record, the mean score of its last 50 records."""
    return W.sliding_count_average(_records(spark, tables_dir), "subject", "arrival_seq", "score", size, slide)


def tumbling_count_window(spark: SparkSession, tables_dir: str, size: int = 50) -> DataFrame:
    """Per subject, the score sum of each complete run of 50 consecutive records."""
    return W.tumbling_count_window(_records(spark, tables_dir), "subject", "arrival_seq", "score", size)


# DuckDB statements stating the same results, used by the tests.
def _start(col: str, size_us: int, shift_us: int = 0) -> str:
    return f"make_timestamp((epoch_us({col}) // {size_us}) * {size_us} - {shift_us})"


PROCESSING_TIME_COUNT_SQL = (
    f"SELECT subject, {_start('ingest_time', 3_000_000)} AS window_start, "
    f"{_start('ingest_time', 3_000_000, -3_000_000)} AS window_end, count(*)::BIGINT AS records "
    "FROM score_records GROUP BY ALL"
)
TUMBLING_COUNT_SQL = (
    f"SELECT subject, {_start('event_time', 3_000_000)} AS window_start, "
    f"{_start('event_time', 3_000_000, -3_000_000)} AS window_end, count(*)::BIGINT AS records "
    "FROM score_records WHERE event_time IS NOT NULL GROUP BY ALL"
)
SLIDING_COUNT_SQL = (
    "SELECT subject, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS records FROM ("
    f"SELECT subject, {_start('event_time', 5_000_000)} AS window_start FROM score_records WHERE event_time IS NOT NULL "
    f"UNION ALL SELECT subject, {_start('event_time', 5_000_000, 5_000_000)} FROM score_records "
    "WHERE event_time IS NOT NULL) GROUP BY ALL"
)
WINDOW_COLLECT_SQL = (
    f"SELECT subject, {_start('event_time', 3_000_000)} AS window_start, "
    f"{_start('event_time', 3_000_000, -3_000_000)} AS window_end, list_sort(list(arrival_seq)) AS seqs, "
    "count(*)::BIGINT AS records FROM score_records WHERE event_time IS NOT NULL GROUP BY ALL"
)
WINDOW_SUMMARY_SQL = (
    "SELECT subject, count(*)::BIGINT AS records, (epoch_us(event_time) // 3000000) * 3000 AS start_ms, "
    "(epoch_us(event_time) // 3000000) * 3000 + 3000 AS end_ms FROM score_records WHERE event_time IS NOT NULL "
    "GROUP BY subject, start_ms, end_ms"
)
SUM_FIRST_ROW_SQL = (
    f"SELECT subject, {_start('event_time', 5_000_000)} AS window_start, "
    f"{_start('event_time', 5_000_000, -5_000_000)} AS window_end, "
    "arg_min({'r': record_id, 'n': name}, arrival_seq)['r'] AS record_id, "
    "arg_min({'r': record_id, 'n': name}, arrival_seq)['n'] AS name, sum(score)::BIGINT AS score_sum "
    "FROM score_records WHERE event_time IS NOT NULL GROUP BY ALL"
)
WINDOW_STATS_SQL = (
    f"SELECT subject, {_start('event_time', 3_600_000_000)} AS window_start, "
    f"{_start('event_time', 3_600_000_000, -3_600_000_000)} AS window_end, count(*)::BIGINT AS records, "
    "count(score)::BIGINT AS scored, sum(score)::BIGINT AS score_sum, min(score) AS score_min, max(score) AS score_max, "
    "sum(score)::DOUBLE / count(score) AS score_avg FROM score_records WHERE event_time IS NOT NULL GROUP BY ALL"
)
SESSIONS_SQL = (
    "SELECT name, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 600000000) AS session_end, "
    "count(*)::BIGINT AS records FROM ("
    "SELECT *, sum(CASE WHEN p IS NULL OR t - p > 600000000 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY name ORDER BY t, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM ("
    "SELECT name, t, k, lag(t) OVER (PARTITION BY name ORDER BY t, k) AS p FROM ("
    "SELECT name, epoch_us(event_time) AS t, row_number() OVER () AS k FROM score_records "
    "WHERE event_time IS NOT NULL AND name IS NOT NULL))) GROUP BY name, sid"
)
SLIDING_COUNT_AVG_SQL = (
    "SELECT subject, n AS row_no, arrival_seq, a AS score_avg FROM ("
    "SELECT subject, arrival_seq, row_number() OVER (PARTITION BY subject ORDER BY arrival_seq) AS n, "
    "avg(score) OVER (PARTITION BY subject ORDER BY arrival_seq ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a "
    "FROM score_records) WHERE n % 10 = 0"
)
TUMBLING_COUNT_WINDOW_SQL = (
    "SELECT subject, run AS run_no, max(arrival_seq) AS last_seq, sum(score)::BIGINT AS score_sum FROM ("
    "SELECT subject, arrival_seq, score, (row_number() OVER (PARTITION BY subject ORDER BY arrival_seq) - 1) // 50 + 1 "
    "AS run FROM score_records) GROUP BY subject, run HAVING count(*) = 50"
)
