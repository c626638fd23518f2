"""Message-based jobs against a plain-Python reading of the same tables."""

from __future__ import annotations

import pyarrow.parquet as pq

from rillet.plans import delivery_jobs as D
from rillet.plans import record_jobs as R
from rillet.plans.udf_jobs import parse_line
from tests.compare import assert_same, rows_of


def _messages(tables_dir):
    """Topic stu messages, each (partition, offset) once, with text when the value is UTF-8."""
    raw = pq.read_table(f"{tables_dir}/inbound_messages.parquet").to_pylist()
    seen, out = set(), []
    for m in raw:
        if m["topic"] != "stu" or (m["kafka_partition"], m["msg_offset"]) in seen:
            continue
        seen.add((m["kafka_partition"], m["msg_offset"]))
        text = None
        if m["value"] is not None:
            try:
                text = bytes(m["value"]).decode("utf-8")
            except UnicodeDecodeError:
                text = None
        out.append((m, text))
    return out


def _good_messages(tables_dir):
    for m, text in _messages(tables_dir):
        rec = parse_line(text) if text is not None else None
        if rec is not None:
            yield m, rec


def _file_records(tables_dir):
    for r in pq.read_table(f"{tables_dir}/score_lines.parquet").to_pylist():
        rec = parse_line(r["line"])
        if rec is not None:
            yield r, rec


def test_kafka_to_table_brute_force(spark, tables_dir):
    want = [(m["kafka_partition"], m["msg_offset"], m["msg_time"].replace(tzinfo=None), *rec)
            for m, rec in _good_messages(tables_dir)]
    got = R.kafka_to_table(spark, tables_dir)
    assert_same(rows_of(got), want, "kafka_to_table")


def test_union_brute_force(spark, tables_dir):
    want = [("file", *rec) for _, rec in _file_records(tables_dir)]
    want += [("topic", *rec) for _, rec in _good_messages(tables_dir)]
    want += [("stream", r["record_id"], r["name"], r["score"], r["subject"])
             for r in pq.read_table(f"{tables_dir}/score_records.parquet").to_pylist()]
    assert_same(rows_of(R.union_record_sources(spark, tables_dir)), want, "union")


def test_merge_brute_force(spark, tables_dir):
    want = [("file", r["line_id"], None, None, *rec) for r, rec in _file_records(tables_dir)]
    want += [("topic", None, m["kafka_partition"], m["msg_offset"], *rec) for m, rec in _good_messages(tables_dir)]
    assert_same(rows_of(R.merged_records(spark, tables_dir)), want, "merge")


def test_fan_out_messages_equal_encoded_records(spark, tables_dir):
    fan = D.record_delivery_fan_out(spark, tables_dir)
    want = [(r["line_id"], ("Student{id='%s', name='%s', source=%s, classes='%s'}" % rec).encode("utf-8"))
            for r, rec in _file_records(tables_dir)]
    assert_same(rows_of(fan), want, "fan out")
