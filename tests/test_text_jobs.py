"""Word-count jobs against DuckDB statements of the same results, and tokenizer edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.functions.text import split_keep_inner, utf16_length
from rillet.plans import text_jobs as J
from tests.compare import assert_same, duck_rows, rows_of

CASES = [
    (J.tokenize_lines, J.TOKENS_SQL),
    (J.annotate_tokens, J.ANNOTATED_TOKENS_SQL),
    (J.token_lengths, J.TOKEN_LENGTHS_SQL),
    (J.tokens_without_substring, J.TOKENS_WITHOUT_HELLO_SQL),
    (J.word_count, J.WORD_COUNT_SQL),
    (J.word_count_by_file, J.WORD_COUNT_BY_FILE_SQL),
    (J.word_count_running, J.RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    assert_same(rows_of(df), duck_rows(duck, sql, df.columns), job.__name__)


def test_running_count_across_many_slices(spark, duck, tables_dir):
    spark.conf.set("rillet.ordered.rowsPerBucket", "3000")
    try:
        df = J.word_count_running(spark, tables_dir)
        assert_same(rows_of(df), duck_rows(duck, J.RUNNING_WORD_COUNT_SQL, df.columns), "sliced")
    finally:
        spark.conf.unset("rillet.ordered.rowsPerBucket")


def test_split_edge_cases(spark):
    lines = ["a  b  ", " a", "", "  ", "a\tb", "a😀"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(split_keep_inner("line").alias("t"), utf16_length("line").alias("n")).collect()
    assert [list(r.t) for r in got] == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], ["a😀"]]
    assert got[5].n == 3


def test_hello_filter_is_case_sensitive(spark):
    df = spark.createDataFrame([("othello Hello hello, x",)], "line string")
    from rillet.operators import tokens as T

    kept = T.drop_containing(T.tokenize(df, keep=(), token="word"), "hello")
    assert [r.word for r in kept.orderBy("position").collect()] == ["Hello", "x"]


def test_distinct_words_estimate_within_five_percent(spark, duck, tables_dir):
    est = dict(rows_of(J.approx_distinct_words_by_file(spark, tables_dir)))
    exact = dict(duck_rows(duck, J.DISTINCT_WORDS_BY_FILE_SQL, ["file_name", "distinct_words"]))
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n, (f, est[f], n)


def test_word_count_job_outputs(spark, tables_dir):
    out = J.word_count_job(spark, tables_dir)
    total = out["counts"].agg(F.sum("count")).first()[0]
    assert total == out["lengths"].count()
