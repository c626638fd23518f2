"""Message-queue input: subscribing to a topic and decoding its records.

Records follow the Kafka source schema (``topic``, ``partition``, ``offset``, ``key``, ``value``,
``timestamp``).  ``subscribe`` reads a live topic; ``from_message_table`` maps a stored table of
messages onto the same shape, so the same decoding runs on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.codec import is_utf8, utf8_or_replaced
from rillet.functions.records import NOT_UTF8, NULL_VALUE, parse_record_columns

MESSAGE_ID = ("topic", "partition", "offset")


def subscribe(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest", **options: str) -> DataFrame:
    """A stream of the records of ``topic``.

    Progress is kept in the streaming query's checkpoint: a restarted query resumes after the
    last processed offsets, not from consumer-group offsets.  With no checkpoint yet, reading
    starts at ``starting_offsets``.  Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def from_message_table(df: DataFrame) -> DataFrame:
    """Map a stored message table (topic, kafka_partition, msg_offset, msg_key, value, msg_time)
    onto the Kafka record schema."""
    return df.select(
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("msg_key").alias("key"),
        "value",
        F.col("msg_time").alias("timestamp"),
    )


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """The records of one topic, each message once: a message delivered twice is identical in
    (topic, partition, offset) and is kept once."""
    return records.where(F.col("topic") == topic).dropDuplicates(list(MESSAGE_ID))


def decoded_values(records: DataFrame) -> DataFrame:
    """partition, offset and the value as UTF-8 text (invalid sequences become U+FFFD)."""
    return records.select("partition", "offset", utf8_or_replaced("value").alias("value"))


def parsed_messages(records: DataFrame) -> DataFrame:
    """Every message with its parsed record fields, ``valid`` and a ``reason`` when not valid:
    a NULL value, a value that is not UTF-8, or the record-line reasons."""
    text = F.col("value").cast("string")
    good_bytes = is_utf8("value")
    cols = parse_record_columns(text)
    usable = F.col("value").isNotNull() & good_bytes
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(~good_bytes, F.lit(NOT_UTF8))
        .otherwise(cols["reason"])
    )
    return records.select(
        "partition",
        "offset",
        "timestamp",
        *[F.when(usable, cols[k]).alias(k) for k in ("id", "name", "score", "subject")],
        (usable & cols["valid"]).alias("valid"),
        reason.alias("reason"),
    )
