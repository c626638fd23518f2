"""Delivery jobs: store states against DuckDB, message encoding, idempotent replays."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import delivery_jobs as J
from rillet.plans import record_jobs as R
from rillet.sinks import stores as S
from tests.compare import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("job,sql", [(J.hash_sink_scores, J.HASH_SINK_SQL), (J.jdbc_name_upsert, J.JDBC_UPSERT_SQL)],
                         ids=["hash_sink_scores", "jdbc_name_upsert"])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    assert_same(rows_of(df), duck_rows(duck, sql, df.columns), job.__name__)


def test_replay_leaves_stores_unchanged(spark, tables_dir):
    records = J._records(spark, tables_dir)
    store = spark.read.parquet(f"{tables_dir}/score_hash.parquet")
    once = J.hash_state(records, store)
    twice = J.hash_state(records.unionByName(records), once)
    assert_same(rows_of(twice), rows_of(once), "hash replay")
    roster = spark.read.parquet(f"{tables_dir}/roster.parquet")
    t1 = J.table_state(records, roster)
    assert_same(rows_of(J.table_state(records, t1)), rows_of(t1), "table replay")


def test_upsert_into_empty_table(spark):
    # Records made up for the test: three names, each seen twice.
    recs = spark.createDataFrame(
        [(str(i), n, i) for i, n in [(1, "林晨"), (2, "kavo"), (3, "周宇"), (4, "林晨"), (5, "kavo"), (6, "周宇")]],
        "id string, name string, seq long",
    )
    empty = spark.createDataFrame([], "id string, name string")
    got = sorted(rows_of(S.apply_match_upsert(empty, recs, "name", "id", ["seq"])))
    assert got == [("4", "林晨"), ("5", "kavo"), ("6", "周宇")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_documents_json(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = J.index_sink_documents(spark, folder)
    recs = {r.line_id: r for r in R.parsed_lines(spark, folder).collect()}
    rows = docs.collect()
    assert len(rows) == len(recs) and {r["index"] for r in rows} == {"stu"}
    for r in rows:
        rec = recs[int(r.doc_id)]
        assert r.document == json.dumps({"id": rec.id, "name": rec.name}, ensure_ascii=False, separators=(",", ":"))


def test_messages_and_fan_out(spark, tables_dir):
    msgs = J.kafka_sink_encode(spark, tables_dir)
    text = R.parsed_lines(spark, tables_dir).select(
        F.format_string("Student{id='%s', name='%s', source=%s, classes='%s'}", "id", "name", "score", "subject").alias("t"))
    assert sorted(bytes(r.value).decode("utf-8") for r in msgs.collect()) == sorted(r.t for r in text.collect())
    assert msgs.where("key IS NOT NULL OR topic <> 'SinkTests'").count() == 0
    fan = J.record_delivery_fan_out(spark, tables_dir)
    assert fan.count() == msgs.count()


def test_delivery_writers_run_per_task(spark, tables_dir):
    import tempfile

    from rillet.sinks.custom import FolderStore

    records = J._records(spark, tables_dir)
    writes = S.hash_writes(records, "StuName", "id", "score", J.FILE_ORDER).repartition(4)
    folder = tempfile.mkdtemp(prefix="rillet-deliver-")
    S.deliver(writes, lambda: FolderStore(folder))
    back = spark.read.schema("hash string, field string, value string").json(folder)
    assert_same(rows_of(back), rows_of(writes), "delivered writes")
    assert len([f for f in os.listdir(folder) if f.endswith(".json")]) == 4


def test_row_writer_on_a_stream(spark, tables_dir):
    import tempfile

    from rillet.functions.records import well_formed
    from rillet.sinks.custom import FolderStore, write_stream_rows
    from rillet.sources.tables import stream_table

    folder = tempfile.mkdtemp(prefix="rillet-foreach-")
    stream = well_formed(stream_table(spark, tables_dir, "score_lines"), "line", ("line_id",))
    write_stream_rows(stream, FolderStore(f"{folder}/store"), f"{folder}/ck").awaitTermination()
    back = spark.read.schema("line_id long, id string, name string, score int, subject string").json(f"{folder}/store")
    assert_same(rows_of(back), rows_of(R.parsed_lines(spark, tables_dir)), "foreach writer")


def test_fan_out_delivers_to_live_targets(spark, tables_dir):
    import tempfile

    from rillet.sinks.custom import FolderStore

    folder = tempfile.mkdtemp(prefix="rillet-fanout-")
    sent = []
    paths = J.fan_out(spark, tables_dir, f"{folder}/state", send_messages=lambda m: sent.append(m.count()),
                      hash_writer=lambda: FolderStore(f"{folder}/hash"), index_writer=lambda: FolderStore(f"{folder}/index"))
    n = R.parsed_lines(spark, tables_dir).count()
    assert sent == [n]
    docs = spark.read.schema("index string, doc_id string, document string").json(f"{folder}/index")
    assert_same(rows_of(docs), rows_of(spark.read.parquet(paths["index"])), "index delivery")
    hashed = spark.read.schema("hash string, field string, value string").json(f"{folder}/hash")
    stored = spark.read.parquet(paths["hash"]).where("hash = 'StuName'")
    assert hashed.join(stored, ["hash", "field", "value"], "left_anti").count() == 0
