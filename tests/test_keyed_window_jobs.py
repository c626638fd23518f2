"""Keyed and windowed jobs against DuckDB statements of the same results, and small cases."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rillet.operators import keyed as K
from rillet.operators import windows as W
from rillet.plans import keyed_jobs as KJ
from rillet.plans import window_jobs as WJ
from tests.compare import assert_same, duck_rows, rows_of

CASES = [
    (KJ.rolling_score_sum, KJ.ROLLING_SUM_SQL),
    (KJ.rolling_score_max, KJ.ROLLING_MAX_SQL),
    (KJ.rolling_score_reduce, KJ.ROLLING_REDUCE_SQL),
    (KJ.student_score_stats, KJ.STUDENT_STATS_SQL),
    (KJ.latest_score_per_student, KJ.LATEST_SCORE_SQL),
    (KJ.dedupe_redelivered_records, KJ.DEDUPE_SQL),
    (WJ.processing_time_window_count, WJ.PROCESSING_TIME_COUNT_SQL),
    (WJ.tumbling_count, WJ.TUMBLING_COUNT_SQL),
    (WJ.sliding_time_window, WJ.SLIDING_COUNT_SQL),
    (WJ.window_collect, WJ.WINDOW_COLLECT_SQL),
    (WJ.window_summary, WJ.WINDOW_SUMMARY_SQL),
    (WJ.tumbling_sum_first_row, WJ.SUM_FIRST_ROW_SQL),
    (WJ.subject_window_stats, WJ.WINDOW_STATS_SQL),
    (WJ.session_window, WJ.SESSIONS_SQL),
    (WJ.sliding_count_avg, WJ.SLIDING_COUNT_AVG_SQL),
    (WJ.tumbling_count_window, WJ.TUMBLING_COUNT_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    assert_same(rows_of(df), duck_rows(duck, sql, df.columns), job.__name__)


SLICED = [c for c in CASES if c[0] in (KJ.rolling_score_sum, KJ.rolling_score_reduce, WJ.session_window,
                                        WJ.sliding_count_avg, WJ.tumbling_count_window)]


@pytest.mark.parametrize("job,sql", SLICED, ids=[c[0].__name__ for c in SLICED])
def test_matches_sql_in_many_slices(spark, duck, tables_dir, job, sql):
    spark.conf.set("rillet.ordered.rowsPerBucket", "1500")
    try:
        df = job(spark, tables_dir)
        assert_same(rows_of(df), duck_rows(duck, sql, df.columns), job.__name__)
    finally:
        spark.conf.unset("rillet.ordered.rowsPerBucket")


def test_quantiles_within_rank_error(spark, duck, tables_dir):
    got = {r.subject: r for r in KJ.approx_score_quantiles_by_subject(spark, tables_dir).collect()}
    scores = defaultdict(list)
    for s, v in duck.sql(KJ.EXACT_SCORES_SQL).fetchall():
        scores[s].append(v)
    assert got.keys() == scores.keys()
    for s, vals in scores.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[s], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (s, name)


def test_distinct_students_within_five_percent(spark, duck, tables_dir):
    got = {(r.subject, r.window_start): r.students for r in KJ.approx_distinct_students_by_window(spark, tables_dir).collect()}
    want = {(s, w): n for s, w, n in duck_rows(duck, KJ.EXACT_DISTINCT_STUDENTS_SQL, ["subject", "window_start", "students"])}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_rolling_max_keeps_first_row_fields(spark):
    df = spark.createDataFrame([(1, "a", 10, "x"), (2, "b", 30, "x"), (3, "c", 20, "x")], "seq long, name string, score int, k string")
    r = K.rolling(df, "k", "seq", "score", "max", "m", carry=("name",)).orderBy("seq").collect()
    assert [(x.name, x.m) for x in r] == [("a", 10), ("a", 30), ("a", 30)]


def test_rolling_sum_is_64_bit(spark):
    df = spark.createDataFrame([(1, 2147483647, "x"), (2, 1, "x")], "seq long, score int, k string")
    r = K.rolling(df, "k", "seq", "score", "sum", "s").orderBy("seq").collect()
    assert r[-1].s == 2147483648


def test_count_windows_small(spark):
    df = spark.createDataFrame([(i, i, "k") for i in range(1, 66)], "seq long, v int, k string")
    avg = W.sliding_count_average(df, "k", "seq", "v", 50, 10).orderBy("row_no").collect()
    assert [a.score_avg for a in avg] == [5.5, 10.5, 15.5, 20.5, 25.5, 35.5]
    runs = W.tumbling_count_window(df.where("seq <= 7"), "k", "seq", "v", 3).orderBy("run_no").collect()
    assert [r.score_sum for r in runs] == [6, 15]


def test_sessions_and_windows_small(spark):
    t = spark.createDataFrame([("k", 0.0), ("k", 5.0), ("k", 11.0)], "name string, s double").withColumn(
        "time", F.timestamp_seconds("s"))
    s = W.sessions(t, "name", "time", 5).orderBy("session_start").collect()
    assert [(x.session_start.second, x.session_end.second, x.records) for x in s] == [(0, 10, 2), (11, 16, 1)]
    t2 = spark.createDataFrame([("k", 0.0), ("k", 2.999), ("k", 3.0)], "k string, s double").withColumn(
        "time", F.timestamp_seconds("s"))
    w = W.window_summary(t2, ["k"], "time", 3).orderBy("start_ms").collect()
    assert [(x.records, x.start_ms, x.end_ms) for x in w] == [(2, 0, 3000), (1, 3000, 6000)]
    t3 = spark.createDataFrame([("k", 0.0), ("k", 2.0), ("k", 3.0)], "k string, s double").withColumn(
        "time", F.timestamp_seconds("s"))
    sl = W.window_counts(t3, ["k"], "time", 4, 2).orderBy("window_start").collect()
    assert [x.records for x in sl] == [1, 3, 2]
