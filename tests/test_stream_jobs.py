"""Streaming jobs equal their table forms, also when input lands in two parts with a restart."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from rillet.operators.tokens import tokenize
from rillet.plans import delivery_jobs as D
from rillet.plans import stream_jobs as S
from rillet.plans import text_jobs as T
from rillet.sources.tables import stream_table
from tests.compare import assert_same, rows_of


def counts_so_far_by_file(spark, tables_dir):
    """Every word with its number of occurrences so far in its file, by one window per file and word."""
    lines = spark.read.parquet(f"{tables_dir}/word_lines.parquet")
    words = tokenize(lines, "line", ("file_name", "line_no", "line_id"), token="word")
    so_far = Window.partitionBy("file_name", "word").orderBy("line_no", "line_id", "position")
    return words.withColumn("running_count", F.row_number().over(so_far)).drop("line_no")


def test_file_sink_round_trip(spark, tables_dir):
    got = S.file_sink_records(spark, tables_dir)
    src = spark.read.parquet(f"{tables_dir}/score_records.parquet")
    assert_same(rows_of(got, src.columns), rows_of(src), "file sink")
    assert got.where(F.col("ingest_date") != F.to_date("ingest_time")).count() == 0


def _two_part_tables(tables_dir, name, column):
    """A tables folder whose ``name`` table is a folder holding the earlier half of the rows."""
    folder = tempfile.mkdtemp(prefix="rillet-landing-")
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    values = table[column].cast("int64").to_numpy()
    cut = int(np.sort(values)[len(values) // 2])
    first = table.filter(pc.less(table[column].cast("int64"), cut))
    second = table.filter(pc.greater_equal(table[column].cast("int64"), cut))
    os.makedirs(f"{folder}/{name}.parquet")
    pq.write_table(first, f"{folder}/{name}.parquet/part-0.parquet")
    return folder, second


def test_exactly_once_topic_replay_adds_nothing(spark, tables_dir):
    run = tempfile.mkdtemp(prefix="rillet-run-")
    first = rows_of(S.kafka_sink_exactly_once(spark, tables_dir, run_dir=run))
    again = rows_of(S.kafka_sink_exactly_once(spark, tables_dir, run_dir=run))
    assert sorted(first) == sorted(again)
    plain = rows_of(D.kafka_sink_encode(spark, tables_dir), ["value"])
    assert sorted(r[2] for r in first) == sorted(r[0] for r in plain)
    assert len({r[1] for r in first}) == len(first)


def test_lateness_stream_fixture(spark):
    import pyarrow as pa

    # Fixture: one subject, 5 s windows, 2 s lateness; each list is one micro-batch of (time s, score).
    steps = [[(1, 10), (4, 20)], [(6, 1)], [(3, 5)], [(8, 2)], [(2, 7)], [(2, 100)]]
    folder = tempfile.mkdtemp(prefix="rillet-steps-")
    schema = pa.schema([("record_id", pa.string()), ("name", pa.string()), ("score", pa.int32()),
                        ("subject", pa.string()), ("event_time", pa.timestamp("us", tz="UTC")),
                        ("ingest_time", pa.timestamp("us", tz="UTC")), ("arrival_seq", pa.int64())])
    seq = 0
    for i, rows in enumerate(steps):
        cols = {"record_id": [], "name": [], "score": [], "subject": [], "event_time": [], "ingest_time": [], "arrival_seq": []}
        for t, v in rows:
            seq += 1
            for k, x in zip(cols, [f"r{seq}", "n", v, "k", t * 1_000_000, t * 1_000_000, seq]):
                cols[k].append(x)
        path = f"{folder}/in/part-{i}.parquet"
        os.makedirs(f"{folder}/in", exist_ok=True)
        pq.write_table(pa.table(cols, schema=schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    stream = spark.readStream.schema(spark.read.parquet(f"{folder}/in").schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    S.lateness_stream(spark, stream, f"{folder}/run").awaitTermination()
    fired = spark.read.parquet(f"{folder}/run/firings").orderBy("firing").collect()
    assert [(r.firing, r.records, r.score_sum) for r in fired] == [(0, 2, 30), (1, 3, 35)]
    late = sorted(r.score for r in spark.read.parquet(f"{folder}/run/late").collect())
    assert late == [7, 100]


def test_first_arrival_kept_when_files_land_out_of_order(spark, tables_dir):
    folder, second = _two_part_tables(tables_dir, "score_records", "arrival_seq")
    first = f"{folder}/score_records.parquet/part-0.parquet"
    early = pq.read_table(first)
    pq.write_table(second, first)
    run = tempfile.mkdtemp(prefix="rillet-run-")
    S.dedupe_redelivered_records(spark, folder, run_dir=run)
    pq.write_table(early, f"{folder}/score_records.parquet/part-1.parquet")
    got = sorted(r.record_id for r in S.dedupe_redelivered_records(spark, folder, run_dir=run).collect())
    want = sorted(r.record_id for r in spark.read.parquet(f"{tables_dir}/score_records.parquet").select("record_id").distinct().collect())
    assert got == want


def test_state_is_merged_now_and_then(spark, monkeypatch):
    from rillet.streaming import table_state as TS

    monkeypatch.setattr(TS, "WHOLE_EVERY", 2)
    state = tempfile.mkdtemp(prefix="rillet-state-")
    seen = []
    for batch_id in range(5):
        batch = spark.createDataFrame([(batch_id * 2 + i, "a" if i else None, 1) for i in range(2)], "seq long, k string, v int")
        rows = TS.continue_running(batch, batch_id, state, ["k"], ["seq"], "seq", {"total": ("sum", F.col("v"))})
        seen += [(r.k, r.total) for r in rows.collect()]
    assert sorted(seen, key=str) == sorted([(k, n) for n in range(1, 6) for k in ("a", None)], key=str)
    # Only the latest merged state is left, and the changes since.
    assert os.listdir(f"{state}/whole") == ["batch_id=3"] and os.listdir(f"{state}/changes") == ["batch_id=4"]


def test_files_of_open_windows_do_not_pile_up(spark):
    """Batches five minutes apart, each with a row that comes late; windows close an hour behind."""
    from rillet.streaming import closing

    state = tempfile.mkdtemp(prefix="rillet-state-")
    closed, kept = [], []
    start = 1_772_400_000

    def count(rows):
        return rows.groupBy("k", "_ws", "_we").agg(F.count(F.lit(1)).alias("records"))

    for batch_id in range(26):
        seconds = start + batch_id * 300
        rows = [(2 * batch_id, "a", seconds), (2 * batch_id + 1, "a", seconds - 1200)]
        batch = spark.createDataFrame(rows, "seq long, k string, s long").withColumn("t", F.timestamp_seconds("s"))
        found = closing.closed_windows(batch, batch_id, state, "t", "seq", 60, 3600, count).collect()
        if batch_id in (5, 20):  # replayed after a failure
            again = closing.closed_windows(batch, batch_id, state, "t", "seq", 60, 3600, count).collect()
            assert sorted(again) == sorted(found)
        closed += [(r["_ws"] // 10**6, r["records"]) for r in found]
        kept.append(sum(name.endswith(".parquet") for _, _, names in os.walk(state) for name in names))
    ends = start + 25 * 300 - 3600
    arrived = [start + i * 300 - late for i in range(26) for late in (0, 1200)]
    windows = {t // 60 * 60 for t in arrived if t // 60 * 60 + 60 <= ends}
    totals = {}
    for window, records in closed:
        totals[window] = totals.get(window, 0) + records
    assert totals == {w: sum(t // 60 * 60 == w for t in arrived) for w in windows}
    assert max(kept[20:]) <= max(kept[14:20]) + 2
