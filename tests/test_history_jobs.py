"""Score history, messages read back, delivery audit, text folders and purging emissions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.functions.records import format_student, parse_student
from rillet.operators import emission as E
from rillet.plans import delivery_jobs as D
from rillet.plans import history_jobs as H
from rillet.plans import stream_jobs as S
from rillet.sinks.custom import FolderStore, RowWriter, stored_rows, write_rows
from tests.compare import assert_same, rows_of
from tests.test_plans import _plan as plan_of


def _scores(spark, rows):
    """Rows made up for the test: (seconds, score) of one subject, in order of arrival."""
    data = [("k", i, t, v) for i, (t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "subject string, arrival_seq long, t long, score int")
    return df.withColumn("event_time", F.timestamp_seconds("t"))


def test_purging_and_evicting_examples(spark):
    ticks = E.periodic_purging(_scores(spark, [(0, 1), (1, 1), (3, 1), (5, 1)]), ["subject"], "event_time", 6, 2, "score")
    assert [r.records for r in ticks.orderBy("tick").collect()] == [2, 1, 1]
    moved = E.on_delta(_scores(spark, [(0, v) for v in (10, 12, 16, 18, 22)]), "subject", "event_time", 60, "arrival_seq", "score", 5, True)
    assert [(r.firing, r.score_sum) for r in moved.orderBy("firing").collect()] == [(1, 38), (2, 40)]
    held = E.every_n_keeping_last(_scores(spark, [(0, v) for v in range(1, 6)]), ["subject"], "event_time", 60, "arrival_seq", "score", 2, 1)
    assert [r.score_sum for r in held.orderBy("firing").collect()] == [3, 9]


def test_history_keeps_changes_only(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 7), ("a", 4, 5), (None, 1, 5)], "id string, t long, score int")
    got = H.periods_of_equal_values(rows, ["id"], "t", "score")
    assert sorted(rows_of(got, ["id", "t", "score", "until"]), key=str) == sorted(
        [("a", 1, 5, 3), ("a", 3, 7, 4), ("a", 4, 5, None), (None, 1, 5, None)], key=str)


def test_history_puts_small_keys_in_order_at_once(spark):
    """One shuffle serves both neighbours of a row; only a key too large for a task is cut into slices."""
    rows = [(k, t, t * 7919 % 11 // 4) for k, n in (("a", 40), ("b", 9), (None, 35), ("c", 1)) for t in range(n)]
    df = spark.createDataFrame(rows, "id string, t long, score int")
    whole = H.periods_of_equal_values(df, ["id"], "t", "score")
    assert plan_of(whole).count("Arguments: hashpartitioning") == 1
    spark.conf.set("rillet.ordered.rowsPerBucket", "10")
    try:
        sliced = H.periods_of_equal_values(df, ["id"], "t", "score")
        got = rows_of(sliced, whole.columns)
        assert "_order_bucket" in plan_of(sliced)
    finally:
        spark.conf.unset("rillet.ordered.rowsPerBucket")
    want = []
    for key in ("a", "b", None, "c"):
        mine = [(t, s) for k, t, s in rows if k == key]
        kept = [(t, s) for i, (t, s) in enumerate(mine) if not i or mine[i - 1][1] != s]
        want += [(key, t, s, kept[i + 1][0] if i + 1 < len(kept) else None) for i, (t, s) in enumerate(kept)]
    assert_same(rows_of(whole, ["id", "t", "score", "until"]), want, "whole keys")
    assert_same(got, rows_of(whole), "sliced keys")


def test_history_periods_join_up(spark, tables_dir):
    periods = {}
    for r in H.score_history(spark, tables_dir).collect():
        periods.setdefault((r.id, r.subject), []).append((r.valid_from, r.valid_to, r.score))
    assert periods
    for found in periods.values():
        found.sort()
        assert found[-1][1] is None
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(found, found[1:]))


def test_delivered_text_reads_back(spark, tables_dir):
    back = H.read_back_messages(spark, tables_dir)
    sent = spark.read.parquet(f"{tables_dir}/inbound_messages.parquet").select("topic", "kafka_partition", "msg_offset", "value").distinct()
    joined = back.join(sent, ["topic", "kafka_partition", "msg_offset"])
    assert joined.where(format_student().cast("binary") == F.col("value")).count() == back.count() > 0
    # Texts made up for the test, all but the first malformed.
    texts = ["Student{id='', name='x', source=-5, classes='a'}'}", "Student{id='1', name='x', source=+5, classes='a'}",
             "Student{id='1', name='x', source=05, classes='a'}", "Student{id='1', name='x', source=5, classes='a'}\n",
             "Student{id='1', name='x', source=y', source=5, classes='a'}", "Student{id='1', name='x', source=2147483648, classes='a'}"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    parsed = df.select(*[c.alias(n) for n, c in parse_student("text").items()]).where("score IS NOT NULL")
    assert rows_of(parsed) == [("", "x", -5, "a'}")]


def test_audit_is_clean_after_delivery(spark, tables_dir):
    assert {r.status for r in D.delivery_audit(spark, tables_dir).select("status").distinct().collect()} == {"ok", "different", "missing"}
    folder = tempfile.mkdtemp(prefix="rillet-delivered-")
    os.symlink(f"{tables_dir}/score_lines.parquet", f"{folder}/score_lines.parquet")
    D.hash_sink_scores(spark, tables_dir).write.parquet(f"{folder}/score_hash.parquet")
    D.jdbc_name_upsert(spark, tables_dir).write.parquet(f"{folder}/roster.parquet")
    assert D.delivery_audit(spark, folder).where("status <> 'ok'").count() == 0


def test_text_folder_keeps_every_character(spark):
    folder, run = tempfile.mkdtemp(prefix="rillet-texts-"), tempfile.mkdtemp(prefix="rillet-run-")
    files = {"a b+c.txt": "﻿one\r\n\n two\t\n", "sub/d%20.txt": "x y\n" * 300_000, "e.txt": "\n"}
    os.makedirs(f"{folder}/sub")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        for name, text in files.items():
            with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
                f.write(text)
            lines = S.text_folder_ingest(spark, folder, run)
        found = {}
        for r in lines.orderBy("file_name", "line_no").collect():
            found.setdefault(r.file_name, []).append((r.line_no, r.line))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {name: "".join(f"{line}\n" for _, line in rows) for name, rows in found.items()} == files
    assert all([n for n, _ in rows] == list(range(1, len(rows) + 1)) for rows in found.values())


def test_rerun_with_other_tasks_leaves_one_row_per_key(spark):
    folder = "file:" + tempfile.mkdtemp(prefix="rillet-store-")
    rows = spark.range(100).withColumn("v", F.col("id") * 2)
    for tasks in (7, 3):
        write_rows(rows.repartition(tasks), lambda: FolderStore(folder))
    assert_same(rows_of(stored_rows(spark, folder, rows.schema, "id")), rows_of(rows))


class Recorder(RowWriter):
    """Stands in for a live client: checks that every row is complete, and fails the task if not."""

    def __init__(self, columns):
        self.columns = columns

    def process(self, row):
        assert set(row.asDict()) == set(self.columns)
        assert row.asDict().get("type", "testing") == "testing"


def test_delivery_jobs_write_to_given_targets(spark, tables_dir):
    sent = []
    D.kafka_sink_encode(spark, tables_dir, send=lambda messages: sent.append(messages.columns))
    assert sent == [["topic", "key", "value"]]
    D.hash_sink_scores(spark, tables_dir, writer=lambda: Recorder(["hash", "field", "value"]))
    D.index_sink_documents(spark, tables_dir, writer=lambda: Recorder(["index", "doc_id", "document", "type"]))
