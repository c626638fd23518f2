"""Windows that report on a large change, shared by many tasks and continued over micro-batches."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.operators import emission
from rillet.operators.ordered import ROWS_PER_BUCKET_CONF
from rillet.streaming import closing


def _model(rows, threshold, purge):
    """Row by row: (key, window, firing, seq, records, score_sum)."""
    windows, out = {}, []
    for key, seq, second, score in rows:
        w = windows.setdefault((key, second // 60), [None, 0, 0, 0])
        w[2] += 1
        if score is None:
            continue
        w[3] += score
        if w[0] is None:
            w[0] = score
        elif abs(score - w[0]) > threshold:
            w[0], w[1] = score, w[1] + 1
            out.append((key, second // 60, w[1], seq, w[2], w[3]))
            if purge:
                w[2] = w[3] = 0
    return sorted(out, key=str)


def _rows(count=1500):
    """Made-up scores: jumps, long calm stretches, slow climbs and missing values."""
    pick, rows, score = random.Random(12), [], 50
    for seq in range(count):
        kind = seq // 100 % 3
        score = pick.randint(0, 99) if kind == 0 else score + (kind == 2 and pick.random() < 0.3)
        rows.append((pick.choice(["a", "a", "a", "b", None]), seq, seq // 12 if seq > 700 else 5, None if pick.random() < 0.1 else score))
    return rows


def _found(reports):
    seconds = F.unix_seconds("window_start") if dict(reports.dtypes)["window_start"] == "timestamp" else F.col("window_start") / 1_000_000
    rows = reports.select("k", (seconds / 60).cast("long"), "firing", "seq", "records", "score_sum").collect()
    return sorted(map(tuple, rows), key=str)


def _table(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, s long, score int").withColumn("t", F.timestamp_seconds("s"))


@pytest.mark.parametrize("purge", [False, True])
def test_a_window_shared_by_many_tasks_reports_like_one_scan(spark, purge):
    rows = _rows()
    spark.conf.set(ROWS_PER_BUCKET_CONF, "60")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    try:
        found = emission.on_delta(_table(spark, rows), "k", "t", 60, "seq", "score", 5, purge)
        assert _found(found) == _model(rows, 5, purge)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reports_continue_over_batches_and_a_replay(spark):
    rows = _rows(900)
    state = tempfile.mkdtemp(prefix="rillet-delta-")
    found = []
    for batch_id, (start, end) in enumerate([(0, 1), (1, 250), (250, 260), (260, 700), (700, 900)]):
        batch = _table(spark, rows[start:end])
        for _ in range(2 if batch_id == 3 else 1):  # replayed after a failure
            now = _found(closing.delta_reports(batch, batch_id, state, "k", "t", "seq", "score", 60, 3600, 5, True))
        found += now
    assert sorted(found, key=str) == _model(rows, 5, True)
