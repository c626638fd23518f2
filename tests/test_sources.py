"""Generated records, the custom data source, replay, printing and literal rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rillet.sinks.console import labeled_lines
from rillet.sources.custom import register, record_at
from rillet.sources.generator import generate_records
from rillet.sources.tables import from_rows, replay_as_stream
from rillet.streaming.sinks import to_batch_tables
from rillet.streaming.table_state import continue_running


def test_generated_records_are_deterministic(spark):
    a = generate_records(spark, 2000, seed=7, partitions=3)
    b = generate_records(spark, 2000, seed=7, partitions=8)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("score"), F.max("score"), F.countDistinct("record_id")).first()
    assert 0 <= stats[0] and stats[1] <= 99 and stats[2] == 2000
    assert {r.subject for r in a.select("subject").distinct().collect()} == {"Math", "Origin", "null"}
    assert a.where(~F.col("name").rlike("^[a-z]{4}$")).count() == 0


def test_custom_source_reads_partitions(spark):
    register(spark)
    df = spark.read.format("rillet_records").option("rows", 500).option("seed", 3).load()
    rows = df.orderBy("seq").collect()
    assert len(rows) == 500 and tuple(rows[10]) == record_at(3, 10)


def test_replay_stream_keeps_order(spark):
    folder = tempfile.mkdtemp(prefix="rillet-replay-")
    df = spark.range(0, 300).select(F.col("id").alias("seq"), (F.col("id") % 3).cast("string").alias("k"))
    stream = replay_as_stream(df, f"{folder}/in", "seq", chunks=4)

    def count(batch, batch_id):
        return {"out": continue_running(batch, batch_id, f"{folder}/state", ["k"], ["seq"], "seq", {"running_count": ("count", F.lit(1))})}

    to_batch_tables(stream, count, {"out": f"{folder}/out"}, f"{folder}/ck").awaitTermination()
    out = spark.read.parquet(f"{folder}/out")
    assert out.count() == 300 and out.select("batch_id").distinct().count() == 4
    assert out.where(F.col("running_count") != F.floor(F.col("seq") / 3) + 1).count() == 0


def test_labels_and_literal_rows(spark):
    df = from_rows(spark, [("1", "a"), ("2", None)], "id string, name string")
    assert [r.order for r in df.collect()] == [0, 1]
    lines = labeled_lines(df, F.coalesce("name", F.lit("null")), "x").collect()
    assert [r.text for r in lines] == ["x> a", "x> null"]


def test_custom_source_as_stream(spark):
    import time

    register(spark)
    folder = tempfile.mkdtemp(prefix="rillet-custom-")
    stream = spark.readStream.format("rillet_records").option("rowsPerBatch", 50).option("seed", 5).load()
    q = (stream.writeStream.format("parquet").option("path", f"{folder}/out")
         .option("checkpointLocation", f"{folder}/ck").trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 120
        while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 2):
            time.sleep(1)
    finally:
        q.stop()
    rows = spark.read.parquet(f"{folder}/out").collect()
    assert len(rows) >= 100 and len(rows) % 50 == 0
    assert sorted(tuple(r) for r in rows) == sorted(record_at(5, n) for n in range(len(rows)))
