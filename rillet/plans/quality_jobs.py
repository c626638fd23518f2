"""Data-quality reports over the score inputs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.records import well_formed
from rillet.operators import lateness as L
from rillet.sources.tables import read_table


def student_id_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student ids that the score files record under more than one name: one row per id and name,
    with its number of records.  An id should keep one name."""
    records = well_formed(read_table(spark, tables_dir, "score_lines"), "line", ())
    per_name = records.groupBy("id", "name").agg(F.count(F.lit(1)).alias("records"))
    mixed_up = per_name.groupBy("id").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    return per_name.join(mixed_up, "id", "left_semi")


def lateness_report(spark: SparkSession, tables_dir: str, size_s: float = 5, lateness_s: float = 2) -> DataFrame:
    """Per subject and hour of event time, how many records arrived on time, late but within
    the allowed lateness, and too late, for 5-second windows with 2 seconds of lateness."""
    d = L.classify(read_table(spark, tables_dir, "score_records"), "event_time", "arrival_seq", size_s, lateness_s)
    hour = 3_600_000_000
    d = d.withColumn("window_start", F.timestamp_micros(F.floor(F.col("_t") / hour) * hour))
    return d.groupBy("subject", "window_start").agg(
        F.count_if(F.col("status") == L.ON_TIME).alias("on_time"),
        F.count_if(F.col("status") == L.LATE).alias("accepted_late"),
        F.count_if(F.col("status") == L.TOO_LATE).alias("too_late"),
    )


def canonical_text(values: pd.Series) -> pd.Series:
    """Unicode NFKC form (full-width letters become ASCII), trimmed and lower-cased."""
    return values.str.normalize("NFKC").str.strip().str.lower()


def subject_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw subject spelling of the record stream with its canonical form (NFKC, trimmed,
    lower-cased) and its number of records, to see which spellings mean the same subject.

    Rows are counted per raw subject first; the Unicode folding then runs on the distinct
    subjects only."""
    fold = F.pandas_udf(canonical_text, "string")
    per_subject = read_table(spark, tables_dir, "score_records").groupBy("subject").agg(
        F.count(F.lit(1)).alias("records"))
    return per_subject.select(fold("subject").alias("canonical"), "subject", "records")


# DuckDB statements stating the same results, used by the tests.
ID_NAME_CONFLICTS_SQL = (
    "SELECT id, name, count(*)::BIGINT AS records FROM ("
    "SELECT f[1] AS id, f[2] AS name FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM score_lines) WHERE len(f) >= 4 AND "
    "coalesce(regexp_full_match(f[3], '[+-]?[0-9]+'), false) AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) "
    "GROUP BY id, name QUALIFY count(*) OVER (PARTITION BY id) > 1"
)
LATENESS_REPORT_SQL = (
    "SELECT subject, make_timestamp((t // 3600000000) * 3600000000) AS window_start, "
    "count(*) FILTER (WHERE st = 'on')::BIGINT AS on_time, count(*) FILTER (WHERE st = 'late')::BIGINT AS accepted_late, "
    "count(*) FILTER (WHERE st = 'too')::BIGINT AS too_late FROM ("
    "SELECT *, CASE WHEN wm IS NULL OR wm < we THEN 'on' WHEN wm < we + 2000000 THEN 'late' ELSE 'too' END AS st FROM ("
    "SELECT *, (t // 5000000) * 5000000 + 5000000 AS we FROM ("
    "SELECT *, max(t) OVER (ORDER BY arrival_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm "
    "FROM (SELECT *, epoch_us(event_time) AS t FROM score_records WHERE event_time IS NOT NULL)))) "
    "GROUP BY subject, window_start"
)
