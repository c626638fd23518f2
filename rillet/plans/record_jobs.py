"""Jobs over score records: parsing score files, rendering, filtering, routing, merging sources.

Inputs: ``score_lines`` (lines of uploaded score files), ``score_records`` (the record stream as
a table) and ``inbound_messages`` (records of the message topics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.records import format_student, parse_records, repaired_record_columns, well_formed
from rillet.functions.text import equals_ignore_case
from rillet.operators import partitioning as P
from rillet.operators import records as R
from rillet.operators.ordered import BUCKET, bucketed
from rillet.sinks.console import print_rows
from rillet.session import hadoop_path, run_folder
from rillet.sources import messages as M
from rillet.sources.tables import read_table

LINES = "score_lines"
RECORDS = "score_records"
MESSAGES = "inbound_messages"
RECORD_TOPIC = "stu"
SUBJECT = "数学"
SIDE_ROUTE = "数学-FLAG"
MAIN_TAG, SIDE_TAG = "0001", "0002"


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, LINES)


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, RECORDS)


def parsed_lines(spark: SparkSession, tables_dir: str, keep=("line_id",)) -> DataFrame:
    """Well-formed records of the score files with the ``keep`` columns."""
    return well_formed(_lines(spark, tables_dir), "line", keep)


def split_malformed(lines: DataFrame, keep=("line_id",), fail_on_malformed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse lines into (records, quarantine).  The quarantine keeps the ``keep`` columns, the raw
    line and the reason.  With ``fail_on_malformed`` the job stops at the first malformed line."""
    parsed = parse_records(lines, "line", (*keep, "line"))
    if fail_on_malformed:
        parsed = parsed.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed score line: "), F.col("line")))
            ),
        )
    good = parsed.where("valid").drop("valid", "reason", "line")
    bad = parsed.where(~F.col("valid")).select(*keep, "line", "reason")
    return good, bad


def parse_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its parsed fields and ``valid``; fields are NULL on a malformed line."""
    return parse_records(_lines(spark, tables_dir), "line", ("line_id",)).drop("reason")


def score_file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per score file: lines, well-formed records, short lines and lines with a bad score."""
    parsed = parse_records(_lines(spark, tables_dir), "line", ("file_name",))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid")).alias("good"),
        F.count_if(F.col("reason") == "short").alias("short"),
        F.count_if(F.col("reason") == "bad_score").alias("bad_score"),
    )


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream record rendered in its one-line text form."""
    return R.render(_records(spark, tables_dir), ("arrival_seq",), "text", id="record_id")


def project_subject_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream record reduced to (subject, score)."""
    return R.project(_records(spark, tables_dir), ["arrival_seq", "subject", "score"])


def filter_subject_contains(spark: SparkSession, tables_dir: str, needle: str = SUBJECT) -> DataFrame:
    """Well-formed file records whose subject contains ``needle``."""
    return R.where_contains(parsed_lines(spark, tables_dir), "subject", needle)


def filter_subject_equals_ignore_case(spark: SparkSession, tables_dir: str, value: str = SUBJECT) -> DataFrame:
    """Stream records whose subject equals ``value`` ignoring case."""
    return R.where_equals_ignore_case(_records(spark, tables_dir), "subject", value)


def _routed_records(spark, tables_dir):
    records = _records(spark, tables_dir)
    return R.split_routes(records, equals_ignore_case("subject", SUBJECT), SIDE_ROUTE)


def split_subject_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream record with its route: the 数学 side output or main."""
    return _routed_records(spark, tables_dir).select("arrival_seq", "subject", "route")


def subject_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The side output and the main output of the stream records as separate DataFrames."""
    return R.route_outputs(_routed_records(spark, tables_dir), [SIDE_ROUTE, R.MAIN])


def _tagger(tag):
    return lambda d: d.select("arrival_seq", "subject", "score", F.lit(tag).alias("tag"))


def co_map_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two routes of the stream records mapped each by its own function into one output."""
    outs = subject_outputs(spark, tables_dir)
    return R.co_map(outs[R.MAIN], _tagger(MAIN_TAG), outs[SIDE_ROUTE], _tagger(SIDE_TAG))


def labeled_print(spark: SparkSession, tables_dir: str, label: str | None = "records", show: bool = False) -> DataFrame:
    """The lines a labelled print of the stream records shows; ``show`` prints some of them."""
    rendered = R.render(_records(spark, tables_dir), (), "text", id="record_id")
    if show:
        print_rows(rendered, "text", label)
    return rendered.select(R.with_label("text", label).alias("text"))


def labeled_source_print(spark: SparkSession, tables_dir: str, show: bool = False) -> DataFrame:
    """Two sources side by side, each row tagged with its source's label; ``show`` prints some of each."""
    files = _lines(spark, tables_dir).select(F.lit("file").alias("label"), F.col("line").alias("value"))
    generated = _records(spark, tables_dir).select(
        F.lit("generated").alias("label"), format_student(id="record_id").alias("value")
    )
    if show:
        print_rows(files, "value", "file")
        print_rows(generated, "value", "generated")
    return R.union_all(files, generated)


def repair_quarantined_lines(spark: SparkSession, tables_dir: str, records: str | None = None) -> DataFrame:
    """Every malformed line of the score files with its record, if only the formatting spoiled it.

    Repaired records are appended to the table in the folder ``records``, unless it has their line already, so the
    job can run again.  Lines without a record stay in quarantine: those whose ``repaired`` is false."""
    malformed = parse_records(_lines(spark, tables_dir), "line", ("line_id", "line")).where(~F.col("valid"))
    fields = repaired_record_columns("line")
    read = malformed.select("line_id", *[column.alias(name) for name, column in fields.items()])
    found = read.select("line_id", F.col("score").isNotNull().alias("repaired"), "id", "name", "score", "subject")
    records = records or run_folder(spark, "repaired_records")
    repaired = found.where("repaired").drop("repaired")
    files, path = hadoop_path(spark, records)
    if files.exists(path):
        repaired = repaired.join(spark.read.schema(repaired.schema).parquet(records).select("line_id"), "line_id", "left_anti")
    repaired.write.mode("append").parquet(records)
    return found


def topic_messages(spark: SparkSession, tables_dir: str, topic: str = RECORD_TOPIC) -> DataFrame:
    """The stored message table as Kafka records of ``topic``, each message once."""
    return M.topic_records(M.from_message_table(read_table(spark, tables_dir, MESSAGES)), topic)


def union_record_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the score files, the record topic and the record stream in one set."""
    cols = ["id", "name", "score", "subject"]
    files = parsed_lines(spark, tables_dir, keep=()).select(F.lit("file").alias("source"), *cols)
    topic = (
        M.parsed_messages(topic_messages(spark, tables_dir)).where("valid").select(F.lit("topic").alias("source"), *cols)
    )
    stream = _records(spark, tables_dir).select(
        F.lit("stream").alias("source"), F.col("record_id").alias("id"), "name", "score", "subject"
    )
    return R.union_all(files, topic, stream)


def subject_split_and_tag(spark: SparkSession, tables_dir: str, show: bool = False) -> DataFrame:
    """File records split into the 数学 side output and main, then merged and tagged by route.  ``show`` prints
    some merged rows as they are, after random redistribution and after gathering them in one partition."""
    routed = R.split_routes(parsed_lines(spark, tables_dir), equals_ignore_case("subject", SUBJECT), SIDE_ROUTE)
    outs = R.route_outputs(routed, [SIDE_ROUTE, R.MAIN])

    def tag(t):
        return lambda d: d.select("line_id", "subject", "score", F.lit(t).alias("tag"))

    merged = R.co_map(outs[R.MAIN], tag(MAIN_TAG), outs[SIDE_ROUTE], tag(SIDE_TAG))
    if show:
        line = F.concat_ws(" ", "tag", "subject", "score")
        print_rows(merged, line, "merged")
        print_rows(P.shuffle_rows(merged, 16), line, "shuffled")
        print_rows(P.gather_rows(merged), line, "gathered")
    return merged


def key_by_subject(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Stream records hash-partitioned by subject into ``n`` partitions, with the partition id."""
    return P.with_partition_id(P.key_by(_records(spark, tables_dir), n, "subject"))


def shuffle_rows(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Stream records spread evenly over ``n`` partitions, with the partition id."""
    return P.with_partition_id(P.shuffle_rows(_records(spark, tables_dir), n))


def gather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records gathered into one partition, with the partition id."""
    return P.with_partition_id(P.gather_rows(_records(spark, tables_dir)))


def group_reduce(records: DataFrame, key: str = "subject", order: str = "line_id") -> DataFrame:
    """Fold each key's records into one: a single record passes unchanged; several give id
    ``null`` (the text), the names joined with ``-`` in ``order`` and the 64-bit score sum.

    Names are sorted and joined per slice of the order, each in a task of its own, and only the slices' texts
    are put together, so no task sorts a whole group.  The joined text itself must fit one task.
    """
    sliced, _ = bucketed(records, order)
    names = F.expr(f"listagg(coalesce(name, 'null'), '-') WITHIN GROUP (ORDER BY {order})")
    slices = sliced.groupBy(key, BUCKET).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), names.alias("names"),
        F.sum("score").cast("long").alias("score_sum"))
    n, joined = F.sum("n"), F.expr(f"listagg(names, '-') WITHIN GROUP (ORDER BY {BUCKET})")
    return slices.groupBy(key).agg(
        F.when(n == 1, F.min("id")).otherwise(F.lit("null")).alias("id"),
        joined.alias("names"),
        F.sum("score_sum").alias("score_sum"),
    )


def subject_group_reduce(spark: SparkSession, tables_dir: str, *more: DataFrame) -> DataFrame:
    """Parse the score files and fold each subject's records into joined names and a score sum.
    ``more`` are further record sets of the same shape (line_id, id, name, score, subject)."""
    records = R.union_all(parsed_lines(spark, tables_dir), *more)
    return group_reduce(records, "subject", "line_id").select("subject", "id", "names", "score_sum")


def kafka_record_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values of topic stu as text, one row per message."""
    decoded = M.decoded_values(topic_messages(spark, tables_dir))
    return decoded.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"), "value"
    )


def kafka_ingest_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Topic stu messages parsed into (records, quarantine with partition, offset and reason)."""
    parsed = M.parsed_messages(topic_messages(spark, tables_dir))
    good = parsed.where("valid").select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        "id", "name", "score", "subject",
    )
    bad = parsed.where(~F.col("valid")).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"), "reason"
    )
    return good, bad


def kafka_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records table landed from topic stu: one row per well-formed message."""
    return kafka_ingest_split(spark, tables_dir)[0]


def merged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records of the score files and of topic stu in one set, duplicates kept."""
    cols = ["id", "name", "score", "subject"]
    files = parsed_lines(spark, tables_dir).select(
        F.lit("file").alias("source"), "line_id",
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("msg_offset"), *cols,
    )
    topic = M.parsed_messages(topic_messages(spark, tables_dir)).where("valid").select(
        F.lit("topic").alias("source"), F.lit(None).cast("long").alias("line_id"),
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"), *cols,
    )
    return R.union_all(files, topic)


def score_file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records table of the score files: well-formed lines with file and line number."""
    return split_malformed(_lines(spark, tables_dir), keep=("line_id", "file_name", "line_no"))[0]


# DuckDB statements stating the same results, used by the tests.
_SPLIT = (
    "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
PARSED_LINES_SQL = (
    "SELECT *, CASE WHEN valid THEN f[1] END AS id, CASE WHEN valid THEN f[2] END AS name, "
    "CASE WHEN valid THEN TRY_CAST(f[3] AS INTEGER) END AS score, CASE WHEN valid THEN f[4] END AS subject, "
    "CASE WHEN len(f) < 4 THEN 'short' WHEN NOT valid THEN 'bad_score' END AS reason FROM ("
    "SELECT *, len(f) >= 4 AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+'), false) "
    "AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS valid FROM ("
    f"SELECT *, {_SPLIT} AS f FROM score_lines))"
)
PARSE_SCORE_LINES_SQL = f"SELECT line_id, id, name, score, subject, valid FROM ({PARSED_LINES_SQL})"
VALIDATION_REPORT_SQL = (
    "SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE valid)::BIGINT AS good, "
    "count(*) FILTER (WHERE reason = 'short')::BIGINT AS short, "
    f"count(*) FILTER (WHERE reason = 'bad_score')::BIGINT AS bad_score FROM ({PARSED_LINES_SQL}) GROUP BY file_name"
)
_STUDENT = (
    "'Student{id=' || coalesce('''' || record_id || '''', 'null') || ', name=' || coalesce('''' || name || '''', 'null') "
    "|| ', source=' || coalesce(score::VARCHAR, 'null') || ', classes=' || coalesce('''' || subject || '''', 'null') || '}'"
)
FORMAT_RECORDS_SQL = f"SELECT arrival_seq, {_STUDENT} AS text FROM score_records"
PROJECT_SQL = "SELECT arrival_seq, subject, score FROM score_records"
FILTER_CONTAINS_SQL = (
    f"SELECT line_id, id, name, score, subject FROM ({PARSED_LINES_SQL}) WHERE valid AND contains(subject, '数学')"
)
FILTER_EQUALS_IGNORE_CASE_SQL = "SELECT * FROM score_records WHERE lower(subject) = lower('数学')"
SPLIT_OUTPUTS_SQL = (
    "SELECT arrival_seq, subject, CASE WHEN lower(subject) = '数学' THEN '数学-FLAG' ELSE 'main' END AS route "
    "FROM score_records"
)
CO_MAP_SQL = (
    "SELECT arrival_seq, subject, score, CASE WHEN lower(subject) = '数学' THEN '0002' ELSE '0001' END AS tag "
    "FROM score_records"
)
LABELED_PRINT_SQL = f"SELECT 'records> ' || {_STUDENT} AS text FROM score_records"
LABELED_SOURCE_PRINT_SQL = (
    f"SELECT 'file' AS label, line AS value FROM score_lines UNION ALL SELECT 'generated', {_STUDENT} FROM score_records"
)
SPLIT_AND_TAG_SQL = (
    "SELECT line_id, subject, score, CASE WHEN lower(subject) = '数学' THEN '0002' ELSE '0001' END AS tag "
    f"FROM ({PARSED_LINES_SQL}) WHERE valid"
)
GROUP_REDUCE_SQL = (
    "SELECT subject, CASE WHEN count(*) = 1 THEN min(id) ELSE 'null' END AS id, "
    "string_agg(name, '-' ORDER BY line_id) AS names, sum(score)::BIGINT AS score_sum "
    f"FROM ({PARSED_LINES_SQL}) WHERE valid GROUP BY subject"
)
SCORE_FILE_RECORDS_SQL = (
    f"SELECT line_id, file_name, line_no, id, name, score, subject FROM ({PARSED_LINES_SQL}) WHERE valid"
)
