"""User-function jobs match their built-in counterparts."""

from __future__ import annotations

import pytest

from rillet.functions import udf as U
from rillet.plans import record_jobs as R
from rillet.plans import text_jobs as T
from rillet.plans import udf_jobs as J
from tests.compare import assert_same, duck_rows, rows_of
from tests.test_plans import _plan as plan_of


def test_map_equals_builtin_parser(spark, tables_dir):
    got = J.udf_map_records(spark, tables_dir)
    want = R.parse_score_lines(spark, tables_dir).drop("valid")
    assert_same(rows_of(got), rows_of(want, got.columns), "udf_map_records")


def test_filter_equals_builtin(spark, tables_dir):
    got = J.udf_filter_tokens(spark, tables_dir)
    want = T.tokens_without_substring(spark, tables_dir)
    assert_same(rows_of(got), rows_of(want, got.columns), "udf_filter_tokens")


def test_flat_map_equals_builtin(spark, tables_dir):
    got = J.udf_flat_map_tokens(spark, tables_dir)
    want = T.annotate_tokens(spark, tables_dir).drop("tag")
    assert_same(rows_of(got), rows_of(want, got.columns), "udf_flat_map_tokens")


def test_process_routes_every_record_once(spark, tables_dir):
    got = J.udf_process_route(spark, tables_dir)
    want = R.subject_split_and_tag(spark, tables_dir)
    tagged = [(l, "数学-FLAG" if t == "0002" else "main", s, sc) for l, s, sc, t in rows_of(want, ["line_id", "subject", "score", "tag"])]
    assert_same(rows_of(got, ["line_id", "route", "subject", "score"]), tagged, "udf_process_route")


@pytest.mark.parametrize(
    "job,sql",
    [(J.udf_reduce_subject, J.UDF_REDUCE_SQL), (J.udf_aggregate_average, J.UDF_AVERAGE_SQL),
     (J.udf_window_apply, J.UDF_WINDOW_APPLY_SQL)],
    ids=["udf_reduce_subject", "udf_aggregate_average", "udf_window_apply"],
)
def test_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    assert_same(rows_of(df), duck_rows(duck, sql, df.columns), job.__name__)


def test_reduce_in_many_slices(spark, duck, tables_dir):
    spark.conf.set("rillet.ordered.rowsPerBucket", "2000")
    try:
        df = J.udf_reduce_subject(spark, tables_dir)
        assert_same(rows_of(df), duck_rows(duck, J.UDF_REDUCE_SQL, df.columns), "sliced")
    finally:
        spark.conf.unset("rillet.ordered.rowsPerBucket")


def test_folds_hold_no_group_in_memory(spark, tables_dir):
    """Rows reach the reduce function batch by batch; a Python worker that gets whole groups grows with them."""
    assert "FlatMapGroupsInPandas" not in plan_of(J.udf_reduce_subject(spark, tables_dir))
    records = spark.read.parquet(f"{tables_dir}/score_records.parquet")
    rolled = U.rolling_reduce(records, "subject", "arrival_seq", J.keep_max_score, J.REDUCED_SCHEMA)
    assert "FlatMapGroupsInPandas" not in plan_of(rolled)


def test_fold_keeps_order_across_batches(spark):
    def joined(a, b):
        return {"k": b["k"], "text": a["text"] + b["text"]}

    rows = [(k, chr(97 + i), i) for i in range(26) for k in (None, "a", "b")] + [("once", "z", 5)]
    df = spark.createDataFrame(rows, "k string, text string, i long").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    spark.conf.set("rillet.ordered.rowsPerBucket", "20")
    earlier = spark.createDataFrame([("a", "<"), ("gone", "-")], "k string, text string")
    try:
        got = rows_of(U.reduce_by_key(df, "k", "i", joined, earlier.schema))
        rolled = rows_of(U.rolling_reduce(df, "k", "i", joined, earlier.schema, earlier))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("rillet.ordered.rowsPerBucket")
    letters = "abcdefghijklmnopqrstuvwxyz"
    assert_same(got, [(None, letters), ("a", letters), ("b", letters), ("once", "z")], "joined letters")
    so_far = [(i, k, (k == "a") * "<" + letters[: i + 1]) for i in range(26) for k in (None, "a", "b")]
    assert_same(rolled, [*so_far, (5, "once", "z")], "letters so far")


def test_rolling_reduce_job_folds_slices_once(spark, tables_dir):
    """Each record is folded once for the totals of its slice and once for its own result."""
    calls = spark.sparkContext.accumulator(0)

    def counted(a, b):
        calls.add(1)
        return J.keep_max_score(a, b)

    rows = J.udf_rolling_reduce(spark, tables_dir, counted).count()
    assert rows == spark.read.parquet(f"{tables_dir}/score_records.parquet").count()
    assert rows < calls.value <= 2 * rows


def test_average_merge_adds_both_sides():
    a = J.Average()
    assert a.result(a.merge((10.0, 1), (20.0, 3))) == (4, 7.5)


def test_custom_sink_store_matches_records(spark, tables_dir):
    got = J.custom_sink_rows(spark, tables_dir)
    want = R.parsed_lines(spark, tables_dir)
    assert_same(rows_of(got), rows_of(want, got.columns), "custom_sink_rows")


def test_window_apply_bounds_do_not_depend_on_session_zone(spark, duck, tables_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = J.udf_window_apply(spark, tables_dir)
        got = rows_of(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(got, duck_rows(duck, J.UDF_WINDOW_APPLY_SQL, df.columns), "udf_window_apply in another zone")


def test_user_aggregate_keys_do_not_depend_on_session_zone(spark, duck, tables_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = J.udf_aggregate_average(spark, tables_dir)
        got = rows_of(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(got, duck_rows(duck, J.UDF_AVERAGE_SQL, df.columns), "udf_aggregate_average in another zone")
