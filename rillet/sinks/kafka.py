"""Message-topic delivery.

``to_messages`` shapes records as Kafka producer rows (``topic``, ``key``, ``value``);
``write_messages`` and ``write_message_stream`` hand them to Spark's Kafka sink.  Spark's Kafka
sink is at-least-once: a retried task or batch may send a message again.  Consumers that need
each record once should deduplicate on a message key (``key_column``) or a field of the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.codec import utf8_bytes


def to_messages(df: DataFrame, topic: str, value: str | Column, key_column: str | Column | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per row: the topic, the key (NULL unless ``key_column``) and the UTF-8 value."""
    key = utf8_bytes(key_column) if key_column is not None else F.lit(None).cast("binary")
    return df.select(*keep, F.lit(topic).alias("topic"), key.alias("key"), utf8_bytes(value).alias("value"))


def write_messages(messages: DataFrame, servers: str, **options: str) -> None:
    """Send a table of messages (needs the Kafka connector on the classpath)."""
    w = messages.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in options.items():
        w = w.option(k, v)
    w.save()


def write_message_stream(messages: DataFrame, servers: str, checkpoint: str, **options: str) -> StreamingQuery:
    """Send a stream of messages; progress is kept in ``checkpoint``."""
    w = (
        messages.select("topic", "key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint)
    )
    for k, v in options.items():
        w = w.option(k, v)
    return w.start()
