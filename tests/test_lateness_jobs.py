"""Lateness and emission jobs against DuckDB statements, brute force and small cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rillet.operators import emission as E
from rillet.streaming import closing as C
from tests.compare import assert_same, rows_of


def _fixture_53(spark):
    # Fixture: one key, 5 s windows, 2 s lateness; each row is its own arrival step.
    rows = [(1, 10, 0), (4, 20, 0), (6, 1, 1), (3, 5, 2), (8, 2, 3), (2, 7, 4), (2, 100, 5)]
    df = spark.createDataFrame([("k", t, v, i, s) for i, (t, v, s) in enumerate(rows)],
                               "k string, t long, v int, i long, step long")
    return df.withColumn("time", F.timestamp_seconds("t")).withColumn("seq", F.col("i"))


def test_emission_small_cases(spark):
    df = spark.createDataFrame([("k", i, i, float(i)) for i in range(1, 6)], "k string, seq long, v int, s double")
    df = df.withColumn("time", F.timestamp_seconds(F.lit(0)))
    assert [r.score_sum for r in E.every_n(df, ["k"], "time", 60, "seq", "v", 2).orderBy("records").collect()] == [3, 10]
    assert [r.score_sum for r in E.every_n_purging(df, ["k"], "time", 60, "seq", "v", 2).orderBy("firing").collect()] == [3, 7]
    assert [r.score_sum for r in E.evict_to_last(df, ["k"], "time", 60, "seq", "v", 2).collect()] == [9]
    d = spark.createDataFrame([("k", i, v) for i, v in enumerate([10, 12, 16, 18, 22])], "subject string, seq long, score int")
    d = d.withColumn("time", F.timestamp_seconds(F.lit(0)))
    assert [r.score_sum for r in E.on_delta(d, "subject", "time", 60, "seq", "score", 5).orderBy("seq").collect()] == [38, 78]
    p = spark.createDataFrame([("k", t) for t in (0, 1, 3, 5)], "k string, t long").withColumn(
        "time", F.timestamp_seconds("t")).withColumn("v", F.lit(1))
    got = E.periodic(p, ["k"], "time", 6, 2, "v").orderBy("tick").collect()
    assert [(r.tick.second, r.records) for r in got] == [(2, 2), (4, 3), (6, 4)]


def test_evict_by_duration_and_predicate(spark):
    rows = [("k", s, s, v) for s, v in [(0, 1), (10, 2), (20, 3), (30, 4), (40, 5)]]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v int").withColumn("time", F.timestamp_seconds("t"))
    last20 = E.evict(df, ["k"], "time", 60, "seq", "v", within_s=20).first()
    assert (last20.records, last20.score_sum) == (3, 12)
    odd_gone = E.evict(df, ["k"], "time", 60, "seq", "v", drop_where=F.col("v") % 2 == 1).first()
    assert (odd_gone.records, odd_gone.score_sum) == (2, 6)
    both = E.evict(df, ["k"], "time", 60, "seq", "v", keep_last=2, drop_where=F.col("v") == 5).first()
    assert both.score_sum == 7


def test_closing_sessions_computes_their_moments_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(k):
        reads.add(1)
        return k

    name = F.udf(read, "string").asNondeterministic()  # so Spark calls it once per row that it computes
    rows = [(i, k, i * 400 + j) for i in range(50) for j, k in enumerate(["a", "b", None, "a"])]
    df = spark.createDataFrame(rows, "seq long, k string, s long").select("seq", name("k").alias("k"), F.timestamp_seconds("s").alias("t"))
    closed = C.closed_sessions(df, 0, str(tmp_path), "k", "t", "seq", 300, 3600)
    found = closed.groupBy("k").agg(F.count("*").alias("sessions"), F.sum("records").alias("records"))
    assert_same(rows_of(found), [("a", 40, 80), ("b", 40, 40)], "closed sessions")
    assert reads.value == len(rows)
