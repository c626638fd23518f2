"""Scores with stray line breaks, unreadable stream state, slices of one large file, repeated hours."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.functions.records import parse_records
from rillet.operators import emission, ordered, tokens
from rillet.operators.ordered import with_order_bucket
from rillet.streaming.table_state import latest_snapshot
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("score", ["5\r", "5\n"])
def test_score_followed_by_a_line_break_is_malformed(spark, score):
    row = parse_records(spark.createDataFrame([(f"1 a {score} x",)], "line string")).first()
    assert (row.valid, row.reason, row.score) == (False, "bad_score", None)


def test_missing_state_is_empty_and_damaged_state_stops_the_job(spark, tmp_path):
    batch, schema = spark.range(1), StructType.fromDDL("total long")
    assert latest_snapshot(batch, str(tmp_path / "none"), 1, schema).count() == 0
    os.makedirs(tmp_path / "state" / "batch_id=0")
    # Deliberately damaged content, made up for the test.
    (tmp_path / "state" / "batch_id=0" / "part-0.parquet").write_bytes(b"PAR1 not a table")
    with pytest.raises(Exception):
        latest_snapshot(batch, str(tmp_path / "state"), 1, schema).collect()


def test_one_large_file_is_cut_into_slices(spark):
    lines = spark.range(1, 5001).select(
        F.lit("a.txt").alias("file_name"), F.current_timestamp().alias("file_time"), F.col("id").alias("line_no")
    )
    sliced = with_order_bucket(tokens.with_line_position(lines), "line_position", 10)
    sizes = [r["count"] for r in sliced.groupBy("_order_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1500


def test_more_slices_than_boundaries_on_the_driver(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGES", 4)
    seconds = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(F.pow(F.col("id"), F.lit(3)))  # bursty
    rows = spark.range(20_000).select(seconds.cast("double").alias("t")).union(spark.sql("SELECT CAST(NULL AS DOUBLE)"))
    sliced, buckets = ordered.bucketed(rows, "t", 30)
    found = sliced.groupBy("_order_bucket").agg(F.count("*").alias("n"), F.min("t").alias("a"), F.max("t").alias("b")).orderBy("_order_bucket").collect()
    assert sliced.columns == ["t", "_order_bucket"] and buckets == 32 and 25 <= len(found) <= 32
    assert max(r.n for r in found) < 2500
    assert all(x.b < y.a for x, y in zip(found, found[1:]))
    total = ordered.running(rows.where("t IS NOT NULL"), [], ["t"], "t", {"n": ("count", F.lit(1))}, buckets=30)
    plain = rows.where("t IS NOT NULL").withColumn("n", F.row_number().over(Window.orderBy("t")).cast("long"))
    assert total.select("t", "n").exceptAll(plain).count() == 0


def test_windows_of_a_repeated_hour_stay_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = 1_793_510_000  # in the hour before clocks go back in 2026; one hour later reads the same
        rows = [("a", first + h * 3600, h * 10 + i, 10 * i) for h in (0, 1) for i in (0, 1)]
        df = spark.createDataFrame(rows, "k string, s long, seq long, v int").withColumn("t", F.timestamp_seconds("s"))
        out = emission.on_delta(df, "k", "t", 60, "seq", "v", 5).select("seq", F.unix_seconds("window_start").alias("w"))
        assert {(r.seq, r.w) for r in out.collect()} == {(h * 10 + 1, (first + h * 3600) // 60 * 60) for h in (0, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("frame", ["rows", "rows_before", "range", "range_before"])
def test_slices_start_from_earlier_totals_without_a_join(spark, frame):
    rows = [(k, t, None if (t * 7) % 5 == 0 or k == "nothing" else (t * 31) % 17 - 8)
            for t in range(60) for k in (None, "", "a", "nothing") if k != "a" or t % 9 == 0]
    df = spark.createDataFrame(rows, "k string, t long, v int")
    aggs = {"total": ("sum", F.col("v")), "seen": ("count", F.col("v")), "top": ("max", F.col("v")), "low": ("min", F.col("v"))}
    sliced = ordered.running(df, ["k"], ["t"], "t", aggs, frame, buckets=7)
    until = -1 if frame.endswith("before") else Window.currentRow
    whole = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, until)
    plain = df.select("*", F.sum("v").over(whole), F.count("v").over(whole), F.max("v").over(whole), F.min("v").over(whole))
    assert sliced.columns == ["k", "t", "v", *aggs]
    assert_same(rows_of(sliced), rows_of(plain.toDF(*sliced.columns)), frame)
    assert "Join" not in sliced._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("frame", ["range", "range_before"])
def test_copies_of_a_row_see_the_same_value_in_every_slice(spark, frame):
    df = spark.createDataFrame([(k, t // 3, t // 3 % 4) for t in range(90) for k in (None, "a")], "k string, t long, v int")
    sliced = ordered.running(df, ["k"], ["t"], "t", {"total": ("sum", F.col("v"))}, frame, buckets=7)
    whole = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, -1 if frame == "range_before" else 0)
    assert_same(rows_of(sliced), rows_of(df.withColumn("total", F.sum("v").over(whole))), frame)


def test_stored_file_positions_place_lines_alike(spark):
    rows = [("b", 2, 1, "x"), ("a", 1, 1, "y"), ("a", 1, 2, None), (None, 1, 1, "no name"), ("c", None, 1, "no time")]
    lines = spark.createDataFrame(rows, "file_name string, file_time int, line_no long, word string")
    stored = spark.createDataFrame(tokens.lines_before_files(lines).collect(), "file_time int, file_name string, _before long")
    placed = [tokens.with_line_position(lines, files=files) for files in (None, stored)]
    for df in placed:
        assert_same(rows_of(df, ["word", "line_position"]), [("y", 3), (None, 4), ("x", 5)], "line positions")
