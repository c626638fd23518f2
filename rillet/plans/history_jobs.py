"""Jobs that bring score files and queue messages together again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.codec import is_utf8
from rillet.functions.records import parse_student, well_formed
from rillet.operators.keyed import join_on_keys
from rillet.operators.ordered import rows_per_bucket, running
from rillet.sources import messages as M
from rillet.sources.tables import read_table


def _file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = ("line_id", "file_name", "line_no", "file_time")
    return well_formed(read_table(spark, tables_dir, "score_lines"), "line", keep)


def _message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = M.from_message_table(read_table(spark, tables_dir, "inbound_messages"))
    return M.parsed_messages(M.topic_records(messages, "stu")).where("valid")


def _scores_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of files and messages with their ``time`` and, for records of the same time, their ``place``."""
    fields = ["id", "subject", "score"]
    place = F.struct(
        F.lit(0).alias("source"), "file_name", F.col("line_no").cast("long").alias("first"), F.col("line_id").alias("second"))
    return _file_records(spark, tables_dir).select(*fields, F.col("file_time").alias("time"), place.alias("place")).unionByName(
        _message_records(spark, tables_dir).select(*fields, F.col("timestamp").alias("time"), F.struct(
            F.lit(1).alias("source"), F.lit("").alias("file_name"),
            F.col("partition").cast("long").alias("first"), F.col("offset").alias("second")).alias("place")))


def score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From score files and topic stu, the times from and until which each student's score in a
    subject held.  Of records of the same time the last counts: messages after lines."""
    last = _scores_by_time(spark, tables_dir).groupBy("id", "subject", F.unix_micros("time").alias("t")).agg(
        F.max_by("score", "place").alias("score"))
    return periods_of_equal_values(last, ["id", "subject"], "t", "score").select(
        "id", "subject", "score", F.timestamp_micros("t").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"))


def rank_of_values(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: 1 plus the key's rows with a higher ``value``.  Rows are counted per value first, so only
    the distinct values are put in order."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"), (-F.col(value).cast("long")).alias("_down"))
    above = running(counts, keys, ["_down"], "_down", {"_above": ("sum", F.col("_rows"))}, frame="rows_before")
    ranks = above.select(*keys, value, (F.coalesce("_above", F.lit(0)) + 1).alias(out))
    return join_on_keys(df, ranks, [*keys, value])


def exam_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the latest scores of files and topic stu, every student's rank in each subject and by total score.
    Equal scores share a rank."""
    latest = _scores_by_time(spark, tables_dir).groupBy("id", "subject").agg(F.max_by("score", F.struct("time", "place")).alias("score"))
    totals = rank_of_values(latest.groupBy("id").agg(F.sum("score").alias("total")), [], "total", "total_rank")
    ranked = rank_of_values(latest, ["subject"], "score", "subject_rank")
    return join_on_keys(ranked, totals, ["id"]).select("id", "subject", "score", "subject_rank", "total", "total_rank")


def score_changes_by_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score that arrived by topic stu next to the one that files last gave the student in that subject
    by then.  The last file record is a running maximum, so a student with many records is shared by many tasks."""
    files = _file_records(spark, tables_dir).select(
        "id", "subject", F.unix_micros("file_time").alias("t"),
        F.struct("file_time", "file_name", "line_no", "line_id", "score").alias("file"))
    messages = _message_records(spark, tables_dir).select(
        "id", "subject", F.unix_micros("timestamp").alias("t"), F.struct("partition", "offset", "score").alias("message"))
    both = files.unionByName(messages, allowMissingColumns=True)
    found = running(both, ["id", "subject"], ["t"], "t", {"last": ("max", F.col("file"))}, frame="range").where("message IS NOT NULL")
    score = F.col("message.score")
    return found.select(
        F.col("message.partition").alias("kafka_partition"), F.col("message.offset").alias("msg_offset"), "id", "subject",
        score.alias("score"), F.col("last.line_id").alias("line_id"), F.col("last.score").alias("file_score"),
        (score.cast("long") - F.col("last.score")).alias("change"))


def periods_of_equal_values(df: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """Only the rows that change a key's ``value``, with ``until``: the time of the key's next change.
    Times are integers, unique per key.  Keys are put in order whole, in one shuffle, except those with more
    rows than an order bucket holds: they are shared by many tasks."""
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_bucket(df)).select(*keys)
    found = large.collect()  # at most one key per bucket's worth of rows
    if not found:
        return _periods_of_whole_keys(df, keys, time, value)
    large = F.broadcast(df.sparkSession.createDataFrame(found, large.schema))
    rest = _periods_of_whole_keys(join_on_keys(df, large, keys, "left_anti"), keys, time, value)
    return rest.unionByName(_periods_of_large_keys(join_on_keys(df, large, keys, "left_semi"), keys, time, value))


def _periods_of_whole_keys(df: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy(time)
    before = df.withColumn("_before", F.lag(F.struct(value)).over(in_order))
    changed = before.where(F.col("_before").isNull() | ~F.col("_before")[value].eqNullSafe(F.col(value))).drop("_before")
    return changed.withColumn("until", F.lead(time).over(in_order))


def _periods_of_large_keys(df: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """The neighbours are found by running maxima, which cut a key into slices."""
    before = running(df, keys, [time], time, {"_before": ("max", F.struct(time, value))}, frame="rows_before")
    changed = before.where(~F.col("_before")[value].eqNullSafe(F.col(value)) | F.col("_before").isNull()).drop("_before")
    backwards = changed.withColumn("_back", -F.col(time))
    following = running(backwards, keys, ["_back"], "_back", {"_next": ("max", F.col("_back"))}, frame="rows_before")
    return following.withColumn("until", -F.col("_next")).drop("_back", "_next")


def read_back_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of any topic that hold a record in its delivered text form, as records again."""
    messages = read_table(spark, tables_dir, "inbound_messages").where(is_utf8("value")).dropDuplicates(
        ["topic", "kafka_partition", "msg_offset"])
    fields = parse_student(F.col("value").cast("string"))
    return messages.select(
        "topic", "kafka_partition", "msg_offset", *[column.alias(name) for name, column in fields.items()]
    ).where("score IS NOT NULL")
