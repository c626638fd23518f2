"""Received offsets, last rows of open windows, names joined in slices, and printed outputs."""

import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from rillet.operators.ordered import ROWS_PER_BUCKET_CONF
from rillet.plans import record_jobs, stream_jobs, text_jobs
from rillet.streaming import offsets
from tests.compare import assert_same, duck_rows, rows_of


def test_messages_are_new_once_in_any_order(spark):
    pick = random.Random(6)
    state = tempfile.mkdtemp(prefix="rillet-offsets-")
    near = offsets.BLOCK - 20  # ranges that cross a block's border
    every = [(p, o) for p in (0, 1) for o in range(near, near + 60) if o % 17]
    seen = set()
    for batch_id in range(8):
        batch = pick.choices(every, k=25) + ([(None, 5)] if batch_id % 3 == 0 else [])
        rows = spark.createDataFrame([(p, o, f"{p}-{o}") for p, o in batch], "part int, at long, value string")
        found = offsets.new_messages(rows, batch_id, state, ["part"], "at").collect()
        assert sorted(found, key=str) == sorted([(p, o, f"{p}-{o}") for p, o in set(batch) - seen], key=str)
        seen |= set(batch)
    expected = []
    for part in (None, 0, 1):
        last = None
        for offset in sorted(o for p, o in seen if p == part):
            if last is not None and offset == last + 1:
                expected[-1][2] = offset
            else:
                expected.append([part, offset, offset, None if last is None else offset - last - 1])
            last = offset
    ranges = offsets.received_ranges(spark, state, StructType.fromDDL("part int"))
    assert sorted(map(tuple, ranges.collect()), key=str) == sorted(map(tuple, expected), key=str)


@pytest.mark.parametrize("job,sql,table,column", [
    (stream_jobs.landed_offset_ranges, stream_jobs.OFFSET_RANGES_SQL, "inbound_messages", "msg_offset"),
])
def test_stream_over_three_starts_equals_the_statement(spark, duck, tables_dir, tmp_path, job, sql, table, column):
    rows = pq.read_table(f"{tables_dir}/{table}.parquet")
    rows = rows.sort_by(column)
    cuts = [0, rows.num_rows // 3, 2 * rows.num_rows // 3, rows.num_rows]
    (tmp_path / f"{table}.parquet").mkdir()
    for number in range(3):
        pq.write_table(rows.slice(cuts[number], cuts[number + 1] - cuts[number]), tmp_path / f"{table}.parquet" / f"part-{number}.parquet")
        found = job(spark, str(tmp_path), run_dir=str(tmp_path / "run"))
    assert_same(rows_of(found), duck_rows(duck, sql, found.columns), job.__name__)


def test_names_joined_in_slices_equal_one_sorted_join(spark, duck, tables_dir):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "300")
    try:
        found = record_jobs.subject_group_reduce(spark, tables_dir)
        assert_same(rows_of(found), duck_rows(duck, record_jobs.GROUP_REDUCE_SQL, found.columns), "names")
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("job,printed", [
    (text_jobs.word_count, ["counts> ", "lengths> ", "filtered> "]),
    (record_jobs.labeled_print, ["records> "]),
    (record_jobs.labeled_source_print, ["file> ", "generated> "]),
    (record_jobs.subject_split_and_tag, ["merged> ", "shuffled> ", "gathered> "]),
    (stream_jobs.kafka_record_consume, ["out> "]),
    (stream_jobs.word_count_running_stream, ["out> "]),
])
def test_jobs_print_when_asked(spark, tables_dir, capfd, job, printed):
    found = job(spark, tables_dir, show=True)
    shown = capfd.readouterr().out
    assert all(label in shown for label in printed)
    assert found.limit(1).count() == 1
