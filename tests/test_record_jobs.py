"""Record jobs against DuckDB statements, partition laws and message decoding."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.functions.records import parse_records
from rillet.plans import record_jobs as J
from rillet.plans import record_jobs as R
from tests.compare import assert_same, duck_rows, rows_of

CASES = [
    (J.parse_score_lines, J.PARSE_SCORE_LINES_SQL),
    (J.score_file_validation_report, J.VALIDATION_REPORT_SQL),
    (J.format_records, J.FORMAT_RECORDS_SQL),
    (J.project_subject_score, J.PROJECT_SQL),
    (J.filter_subject_contains, J.FILTER_CONTAINS_SQL),
    (J.filter_subject_equals_ignore_case, J.FILTER_EQUALS_IGNORE_CASE_SQL),
    (J.split_subject_outputs, J.SPLIT_OUTPUTS_SQL),
    (J.co_map_tag, J.CO_MAP_SQL),
    (J.labeled_print, J.LABELED_PRINT_SQL),
    (J.labeled_source_print, J.LABELED_SOURCE_PRINT_SQL),
    (J.subject_split_and_tag, J.SPLIT_AND_TAG_SQL),
    (J.subject_group_reduce, J.GROUP_REDUCE_SQL),
    (J.score_file_records, J.SCORE_FILE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    assert_same(rows_of(df), duck_rows(duck, sql, df.columns), job.__name__)


def test_parse_examples(spark):
    lines = ["1 a 5 x extra", "1 a 5", "1 a 7.0 x", "1 a 2147483648 x", "1 a 5\t x", "1 a ５ x", "", "1 a -7 x\r"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r for r in parse_records(df, "line", ("line_id",)).collect()}
    assert (got[0].id, got[0].name, got[0].score, got[0].subject, got[0].valid) == ("1", "a", 5, "x", True)
    assert [got[i].valid for i in range(1, 7)] == [False] * 6
    assert got[1].reason == "short" and got[2].reason == "bad_score" and got[6].reason == "short"
    assert got[7].score == -7 and got[7].subject == "x\r"


def _records(tables_dir):
    return pq.read_table(f"{tables_dir}/score_records.parquet").to_pandas()


def test_key_by_subject_law(spark, tables_dir):
    df = J.key_by_subject(spark, tables_dir)
    per = df.groupBy("subject").agg(F.countDistinct("partition_id").alias("n"), F.count(F.lit(1)).alias("c"))
    assert per.where("n <> 1").count() == 0
    assert df.agg(F.min("partition_id"), F.max("partition_id")).first()[1] < 16
    assert df.count() == len(_records(tables_dir))


def test_shuffle_rows_even(spark, tables_dir):
    df = J.shuffle_rows(spark, tables_dir)
    counts = [r["count"] for r in df.groupBy("partition_id").count().collect()]
    n = df.count()
    assert len(counts) == 16 and all(0.9 * n / 16 <= c <= 1.1 * n / 16 for c in counts)
    cols = [c for c in df.columns if c != "partition_id"]
    assert Counter(rows_of(df, cols)) == Counter(rows_of(spark.read.parquet(f"{tables_dir}/score_records.parquet"), cols))


def test_gather_rows_one_partition(spark, tables_dir):
    df = J.gather_rows(spark, tables_dir)
    assert df.rdd.getNumPartitions() == 1
    assert {r.partition_id for r in df.select("partition_id").distinct().collect()} == {0}


def test_kafka_consume_decodes_with_replacement(spark, tables_dir):
    raw = pq.read_table(f"{tables_dir}/inbound_messages.parquet").to_pandas()
    raw = raw[raw.topic == "stu"].drop_duplicates(["topic", "kafka_partition", "msg_offset"])
    want = [
        (int(r.kafka_partition), int(r.msg_offset), None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        for r in raw.itertuples()
    ]
    assert_same(rows_of(J.kafka_record_consume(spark, tables_dir)), want, "consume")


def test_kafka_ingest_and_union_counts(spark, tables_dir, duck):
    good, bad = J.kafka_ingest_split(spark, tables_dir)
    consumed = J.kafka_record_consume(spark, tables_dir).count()
    assert good.count() + bad.count() == consumed
    union = J.union_record_sources(spark, tables_dir)
    files = duck.sql(f"SELECT count(*) FROM ({J.PARSED_LINES_SQL}) WHERE valid").fetchall()[0][0]
    stream = duck.sql("SELECT count(*) FROM score_records").fetchall()[0][0]
    assert union.count() == files + good.count() + stream
    merged = J.merged_records(spark, tables_dir)
    assert merged.count() == files + good.count()


def test_quarantine_and_fail_on_malformed(spark):
    lines = spark.createDataFrame([(1, "1 a 5 x"), (2, "1 a 5"), (3, "2 b 7.0 y")], "line_id long, line string")
    good, bad = R.split_malformed(lines)
    assert [r.line_id for r in good.collect()] == [1]
    assert sorted((r.line_id, r.reason) for r in bad.collect()) == [(2, "short"), (3, "bad_score")]
    strict, _ = R.split_malformed(lines, fail_on_malformed=True)
    with pytest.raises(Exception, match="malformed score line"):
        strict.collect()
