"""Delivery jobs: parsed score-file records sent to a message topic, a key-value hash, a search
index and an SQL table.

Records are applied in file order (file_time, file_name, line_no).  Each job returns what the
target holds afterwards; the same reduced writes can be sent to live stores with the delivery
functions of ``rillet.sinks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.records import format_student, well_formed
from rillet.session import ensure_checkpoint_dir, run_folder
from rillet.sinks import kafka as KS
from rillet.sinks import stores as S
from rillet.sources.tables import read_table

LINES = "score_lines"
FILE_ORDER = ("file_time", "file_name", "line_no")
TOPIC = "SinkTests"
HASH = "StuName"
INDEX = "stu"
INDEX_TYPE = "testing"


def _records(spark, tables_dir) -> DataFrame:
    return well_formed(read_table(spark, tables_dir, LINES), "line", ("line_id", *FILE_ORDER))


def messages_of(records: DataFrame) -> DataFrame:
    """One keyless SinkTests message per record, valued with the record's text form."""
    return KS.to_messages(records, TOPIC, format_student(), keep=("line_id",))


def kafka_sink_encode(spark: SparkSession, tables_dir: str, send=None) -> DataFrame:
    """The messages the record job sends to topic SinkTests: no key, the record text as UTF-8.
    ``send(messages)`` delivers them, e.g. ``sinks.kafka.write_messages`` with its servers bound."""
    messages = messages_of(_records(spark, tables_dir)).select("topic", "key", "value")
    if send is not None:
        send(messages)
    return messages


def hash_state(records: DataFrame, store: DataFrame) -> DataFrame:
    """The key-value store after setting hash StuName, field id, to each record's score."""
    return S.apply_hash_writes(store, S.hash_writes(records, HASH, "id", "score", FILE_ORDER))


def hash_sink_scores(spark: SparkSession, tables_dir: str, writer=None) -> DataFrame:
    """The key-value store after setting hash StuName, field id, to each record's score.  ``writer``
    makes a ``RowWriter`` that sends the writes to a live store, e.g. ``RedisHashWriter``."""
    records = _records(spark, tables_dir)
    if writer is not None:
        S.deliver(S.hash_writes(records, HASH, "id", "score", FILE_ORDER), writer)
    return hash_state(records, read_table(spark, tables_dir, "score_hash"))


def index_state(records: DataFrame) -> DataFrame:
    """Index stu holding one {id, name} document per record, keyed by line_id."""
    return S.apply_index_writes(None, S.index_documents(records, INDEX, "line_id", ["id", "name"]))


def _typed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("type", F.lit(INDEX_TYPE))


def index_sink_documents(spark: SparkSession, tables_dir: str, writer=None) -> DataFrame:
    """Index stu after indexing one {id, name} document per record, keyed by line_id.  ``writer``
    makes a ``RowWriter`` that sends them to a live index, e.g. ``ElasticsearchBulkWriter``."""
    docs = index_state(_records(spark, tables_dir))
    if writer is not None:
        S.deliver(_typed(docs), writer)
    return docs


def table_state(records: DataFrame, table: DataFrame) -> DataFrame:
    """The SQL table after upserting each record's id by name, records in file order."""
    return S.apply_match_upsert(table, records, "name", "id", FILE_ORDER)


def jdbc_name_upsert(spark: SparkSession, tables_dir: str, jdbc: dict | None = None) -> DataFrame:
    """The SQL table (starting as the roster) after upserting every record's id by name.  ``jdbc``
    (url, table, properties) names a live table to upsert into, through a staging table."""
    records = _records(spark, tables_dir)
    if jdbc is not None:
        S.jdbc_match_upsert(records, match="name", set_col="id", order=FILE_ORDER, **jdbc)
    return table_state(records, read_table(spark, tables_dir, "roster"))


def fan_out(
    spark: SparkSession,
    tables_dir: str,
    out_folder: str,
    send_messages=None,
    hash_writer=None,
    index_writer=None,
    jdbc: dict | None = None,
) -> dict[str, str]:
    """Parse the score files once and deliver the records to all four targets.

    The parsed records are checkpointed to the shared checkpoint folder, so every delivery
    reads them once and a lost executor does not force a re-parse.  Each target's resulting
    state is written as Parquet under ``out_folder`` (returned per target).  Live targets are
    optional: ``send_messages(messages)`` (e.g. ``sinks.kafka.write_messages`` with its servers
    bound), ``hash_writer`` and ``index_writer`` (factories of ``RowWriter``, e.g.
    ``RedisHashWriter``, ``ElasticsearchBulkWriter``) and ``jdbc`` (keyword arguments of
    ``sinks.stores.jdbc_match_upsert``: url, table and properties)."""
    ensure_checkpoint_dir(spark)
    records = _records(spark, tables_dir).checkpoint()
    messages = messages_of(records)
    writes = S.hash_writes(records, HASH, "id", "score", FILE_ORDER)
    docs = S.index_documents(records, INDEX, "line_id", ["id", "name"])
    outs = {
        "messages": messages.select("line_id", "topic", "key", "value"),
        "hash": S.apply_hash_writes(read_table(spark, tables_dir, "score_hash"), writes),
        "index": S.apply_index_writes(None, docs),
        "table": table_state(records, read_table(spark, tables_dir, "roster")),
    }
    if send_messages is not None:
        send_messages(messages.select("topic", "key", "value"))
    if hash_writer is not None:
        S.deliver(writes, hash_writer)
    if index_writer is not None:
        S.deliver(_typed(docs), index_writer)
    if jdbc is not None:
        S.jdbc_match_upsert(records, match="name", set_col="id", order=FILE_ORDER, **jdbc)
    paths = {}
    for name, df in outs.items():
        paths[name] = f"{out_folder}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def record_delivery_fan_out(spark: SparkSession, tables_dir: str, **targets) -> DataFrame:
    """Run the four-way delivery and return the messages sent to topic SinkTests.  ``targets`` are the
    live targets of ``fan_out``."""
    paths = fan_out(spark, tables_dir, run_folder(spark, "record_delivery_fan_out"), **targets)
    return spark.read.parquet(paths["messages"]).select("line_id", "value")


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the key-value store and the SQL table hold what the score files should have delivered:
    per store and entry (student id or name) the expected value, and ``ok``, ``different`` or ``missing``."""
    order = (*FILE_ORDER, "line_id")
    records = _records(spark, tables_dir)
    scores = read_table(spark, tables_dir, "score_hash").where(F.col("hash") == HASH)
    ids = read_table(spark, tables_dir, "roster")

    def audit(store: str, entry: str, value: str, found: DataFrame) -> DataFrame:
        expected = S.last_writes(records.select(F.col(entry).alias("entry"), F.col(value).cast("string").alias("expected"), *order),
                                 ["entry"], "expected", order)
        held = found.groupBy("entry").agg(
            F.min("value").alias("least"), F.max("value").alias("most"), F.count_if(F.col("value").isNull()).alias("nulls"))
        same = (F.col("nulls") == 0) & (F.col("least") == F.col("expected")) & (F.col("most") == F.col("expected"))
        status = F.when(F.col("nulls").isNull(), "missing").when(same, "ok").otherwise("different")
        return expected.join(held, "entry", "left").select(F.lit(store).alias("store"), "entry", "expected", status.alias("status"))

    return audit(HASH, "id", "score", scores.select(F.col("field").alias("entry"), "value")).unionByName(
        audit("roster", "name", "id", ids.select(F.col("name").alias("entry"), F.col("id").alias("value"))))


# DuckDB statements stating the same results, used by the tests.
_PARSED = (
    "SELECT * FROM (SELECT *, CASE WHEN valid THEN f[1] END AS id, CASE WHEN valid THEN f[2] END AS name, "
    "CASE WHEN valid THEN TRY_CAST(f[3] AS INTEGER) END AS score, CASE WHEN valid THEN f[4] END AS subject FROM ("
    "SELECT *, len(f) >= 4 AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+'), false) "
    "AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS valid FROM ("
    "SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM score_lines))) WHERE valid"
)
_LAST_BY_ID = (
    "SELECT id, score FROM (SELECT id, score, row_number() OVER (PARTITION BY id "
    f"ORDER BY file_time DESC, file_name DESC, line_no DESC) AS n FROM ({_PARSED})) WHERE n = 1"
)
HASH_SINK_SQL = (
    "SELECT hash, field, value FROM score_hash h WHERE NOT (hash = 'StuName' AND field IN "
    f"(SELECT id FROM ({_PARSED}))) UNION ALL SELECT 'StuName', id, score::VARCHAR FROM ({_LAST_BY_ID})"
)
_LAST_BY_NAME = (
    "SELECT name, id FROM (SELECT name, id, row_number() OVER (PARTITION BY name "
    f"ORDER BY file_time DESC, file_name DESC, line_no DESC) AS n FROM ({_PARSED})) WHERE n = 1"
)
JDBC_UPSERT_SQL = (
    f"SELECT coalesce(l.id, r.id) AS id, r.name FROM roster r LEFT JOIN ({_LAST_BY_NAME}) l ON r.name = l.name "
    f"UNION ALL SELECT l.id, l.name FROM ({_LAST_BY_NAME}) l WHERE l.name NOT IN "
    "(SELECT name FROM roster WHERE name IS NOT NULL)"
)
