"""Streaming jobs.  Each reads its input table as a file stream (every Parquet file that lands
in the tables folder for that table), runs until all available input is processed, and returns
its output table as read back.  Progress and state live in a checkpoint under the session's
checkpoint folder, so a stopped job restarted on the same checkpoint continues where it was.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.records import parse_records
from rillet.operators import tokens as T
from rillet.operators import windows as W
from rillet.operators.keyed import join_on_keys
from rillet.session import run_folder
from rillet.sources import messages as M
from rillet.sources.tables import numbered_lines, read_table, read_text_stream, stream_table
from rillet.streaming import closing as C
from rillet.streaming import lateness as SL
from rillet.streaming import offsets as O
from rillet.streaming import sinks as SS
from rillet.streaming import table_state as TS

WORD_ORDER = ("file_time", "file_name", "line_no", "position")
WATERMARK_DELAY_S = 4 * 3600


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _tokens(stream: DataFrame) -> DataFrame:
    return T.tokenize(stream, "line", ("line_id", "file_time", "file_name", "line_no"), token="word")


def word_count_running_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, show: bool = False) -> DataFrame:
    """Text files as a stream; every token occurrence with its word's count so far.  Per-word
    totals are continued from a snapshot kept per micro-batch in the checkpoint folder, and each
    batch is counted with the sliced scan, so a very frequent word is not one task's work.  ``show`` also prints
    some results of each batch."""
    run = run_dir or run_folder(spark, "word_count_running_stream")
    state = f"{run}/state"

    def count(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        # Stored, the few rows per file have a known size, so Spark need not shuffle the tokens to join them.
        files = T.lines_before_files(batch)
        TS.write_state(files, f"{run}/files", batch_id)
        files = TS.latest_snapshot(batch, f"{run}/files", batch_id + 1, files.schema)
        rows = TS.continue_running(T.with_line_position(batch, files=files), batch_id, state, ["word"], WORD_ORDER,
                                   "line_position", {"running_count": ("count", F.lit(1))})
        return {"out": rows.select("line_id", "position", "word", F.col("running_count").cast("long"))}

    stream = _tokens(stream_table(spark, tables_dir, "word_lines"))
    printed = {"out": F.concat_ws(" ", "word", "running_count")} if show else None
    _finish(SS.to_batch_tables(stream, count, {"out": f"{run}/out"}, f"{run}/ck", show=printed))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def word_count_stream_totals(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Text files as a stream; after each batch the changed word totals are written, and the
    current total of a word is its latest written value."""
    run = run_dir or run_folder(spark, "word_count_stream_totals")
    totals = T.count_tokens(_tokens(stream_table(spark, tables_dir, "word_lines")), ("word",))
    q = SS.to_batch_tables(totals, lambda b, i: {"totals": b}, {"totals": f"{run}/totals"}, f"{run}/ck", "update",
                           cache=False)
    _finish(q)
    changes = spark.read.parquet(f"{run}/totals")
    return changes.groupBy("word").agg(F.max_by("count", SS.BATCH).alias("count"))


def rolling_score_sum_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream; per subject, at every record, the running score sum with the first
    record's id and name.  Per-subject totals and first fields are continued from a snapshot
    kept per micro-batch in the checkpoint folder."""
    run = run_dir or run_folder(spark, "rolling_score_sum_stream")
    state = f"{run}/state"

    def roll(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = TS.continue_running(batch, batch_id, state, ["subject"], ["arrival_seq"], "arrival_seq",
                                   {"score_sum": ("sum", F.col("score"))}, carry=("record_id", "name"),
                                   first_by="arrival_seq")
        return {"out": rows.select("arrival_seq", "subject", "record_id", "name", F.col("score_sum").cast("long"))}

    stream = stream_table(spark, tables_dir, "score_records").select("arrival_seq", "subject", "record_id", "name", "score")
    _finish(SS.to_batch_tables(stream, roll, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def _records_stream(spark, tables_dir):
    return stream_table(spark, tables_dir, "score_records").select("arrival_seq", "subject", "record_id", "name", "score")


def rolling_score_max_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream; per subject, at every record, the highest score so far with the first
    record's id and name, continued across micro-batches from per-subject snapshots."""
    run = run_dir or run_folder(spark, "rolling_score_max_stream")

    def roll(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = TS.continue_running(batch, batch_id, f"{run}/state", ["subject"], ["arrival_seq"], "arrival_seq",
                                   {"score_max": ("max", F.col("score"))}, carry=("record_id", "name"),
                                   first_by="arrival_seq")
        return {"out": rows.select("arrival_seq", "subject", "record_id", "name", "score_max")}

    _finish(SS.to_batch_tables(_records_stream(spark, tables_dir), roll, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def rolling_score_reduce_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream folded pairwise per subject: the subject's first record unchanged, every
    later one anonymous with the highest score so far; continued across micro-batches."""
    run = run_dir or run_folder(spark, "rolling_score_reduce_stream")

    def fold(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = TS.continue_running(batch, batch_id, f"{run}/state", ["subject"], ["arrival_seq"], "arrival_seq",
                                   {"_n": ("count", F.lit(1)), "_max": ("max", F.col("score"))})
        first = F.col("_n") == 1
        return {"out": rows.select(
            "arrival_seq", "subject",
            F.when(first, F.col("record_id")).otherwise(F.lit("")).alias("record_id"),
            F.when(first, F.col("name")).otherwise(F.lit("")).alias("name"),
            F.when(first, F.col("score")).otherwise(F.col("_max")).alias("score"),
        )}

    _finish(SS.to_batch_tables(_records_stream(spark, tables_dir), fold, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def emit_every_n_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, n: int = 10) -> DataFrame:
    """The record stream; per subject and minute of event time, the result so far at every 10th
    record of the window, with the window's running count and sum continued across micro-batches
    from per-window snapshots."""
    from rillet.operators.windows import window_start_of

    run = run_dir or run_folder(spark, "emit_every_n_stream")

    def fire(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        d = batch.where(F.col("event_time").isNotNull()).withColumn("window_start", window_start_of("event_time", 60))
        rows = TS.continue_running(d, batch_id, f"{run}/state", ["subject", "window_start"], ["arrival_seq"],
                                   "arrival_seq", {"records": ("count", F.lit(1)), "score_sum": ("sum", F.col("score"))})
        return {"out": rows.where(F.col("records") % n == 0).select(
            "subject", "window_start", F.col("records").cast("long"), F.col("score_sum").cast("long"))}

    stream = stream_table(spark, tables_dir, "score_records").select("subject", "event_time", "arrival_seq", "score")
    _finish(SS.to_batch_tables(stream, fire, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def _count_windows(spark, tables_dir, run, size, slide, result) -> DataFrame:
    """The record stream's windows of the last ``size`` records of a subject, at every ``slide``-th one.
    Row numbers continue from saved totals; the sums of each subject's latest runs are saved too, so a
    window may span batches and no subject is gathered whole."""
    keep = size // slide

    def merged_runs(runs: DataFrame) -> DataFrame:
        return runs.groupBy("subject", "run").agg(
            F.sum("rows").alias("rows"), F.max("last").alias("last"), F.sum("value_sum").alias("value_sum"),
            F.sum("value_count").alias("value_count"))

    def latest_runs(runs: DataFrame) -> DataFrame:
        runs = merged_runs(runs)
        newest = runs.groupBy("subject").agg(F.max("run").alias("_newest"))
        return join_on_keys(runs, newest, ["subject"]).where(F.col("run") > F.col("_newest") - keep).drop("_newest")

    def fire(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = TS.continue_running(batch, batch_id, f"{run}/state/rows", ["subject"], ["arrival_seq"], "arrival_seq",
                                   {"_n": ("count", F.lit(1))})
        runs = W.row_runs(rows, ["subject"], "arrival_seq", "score", slide)
        before = TS.earlier_state(spark, f"{run}/state/runs", batch_id, runs.schema, latest_runs)
        now = TS.save_changes(runs, f"{run}/state/runs", batch_id, latest_runs)
        merged = merged_runs(now.unionByName(before.select(now.columns)))
        found = W.windows_of_runs(merged, ["subject"], size, slide, slide)
        # Windows that earlier batches completed end with a run that got no new row.
        touched = now.select("subject", (F.col("run") * slide).alias("row_no")).distinct()
        return {"out": result(join_on_keys(found, touched, ["subject", "row_no"], "left_semi"))}

    _finish(SS.to_batch_tables(_records_stream(spark, tables_dir), fire, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def sliding_count_avg_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream; per subject, at every 10th record, the mean score of its last 50 records."""
    run = run_dir or run_folder(spark, "sliding_count_avg_stream")
    return _count_windows(spark, tables_dir, run, 50, 10, lambda found: found.select(
        "subject", "row_no", F.col("last").alias("arrival_seq"), W.average().alias("score_avg")))


def tumbling_count_window_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream; per subject, the score sum of every complete run of 50 records."""
    run = run_dir or run_folder(spark, "tumbling_count_window_stream")
    return _count_windows(spark, tables_dir, run, 50, 50, lambda found: found.select(
        "subject", (F.col("row_no") / 50).cast("long").alias("run_no"), F.col("last").alias("last_seq"),
        F.col("value_sum").alias("score_sum")))


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream without redeliveries, each record_id once with the row of its first
    arrival.

    A streaming aggregation keeps, per record_id in the state store, the row with the smallest
    arrival_seq and the times of the first and the latest micro-batch that held the id.  An id is
    written by its first batch only, so a redelivery however late is never written again, and files
    that land out of order lose no record."""
    run = run_dir or run_folder(spark, "dedupe_redelivered_records")
    stream = stream_table(spark, tables_dir, "score_records")
    cols = stream.columns
    rest = [c for c in cols if c != "record_id"]
    # The current time of a streaming query is the start of the micro-batch, also when it is replayed.
    firsts = stream.withColumn("_batch_time", F.current_timestamp()).groupBy("record_id").agg(
        F.min_by(F.struct(*rest), "arrival_seq").alias("_row"),
        F.min("_batch_time").alias("_first_time"), F.max("_batch_time").alias("_last_time"))

    def new_ids(updates: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        fresh = updates.where(F.col("_first_time") == F.col("_last_time"))
        return {"records": fresh.select(*[F.col(c) if c == "record_id" else F.col("_row")[c].alias(c) for c in cols])}

    _finish(SS.to_batch_tables(firsts, new_ids, {"records": f"{run}/records"}, f"{run}/ck", "update", cache=False))
    return spark.read.parquet(f"{run}/records").drop(SS.BATCH)


def file_sink_records(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream written unchanged to Parquet folders by arrival (UTC) date."""
    run = run_dir or run_folder(spark, "file_sink_records")
    stream = stream_table(spark, tables_dir, "score_records").withColumn("ingest_date", utc_date("ingest_time"))
    _finish(SS.to_files(stream, f"{run}/out", f"{run}/ck", partition_by=("ingest_date",)))
    return spark.read.parquet(f"{run}/out")


def score_file_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Score files as they land: well-formed lines to the records table, malformed lines with
    file, line number and reason to the quarantine; returns the records table."""
    run = run_dir or run_folder(spark, "score_file_ingest")
    stream = stream_table(spark, tables_dir, "score_lines")
    keep = ("line_id", "file_name", "line_no")

    def split(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        parsed = parse_records(batch, "line", (*keep, "line"))
        return {
            "records": parsed.where("valid").select(*keep, "id", "name", "score", "subject"),
            "quarantine": parsed.where(~F.col("valid")).select(*keep, "line", "reason"),
        }

    folders = {"records": f"{run}/records", "quarantine": f"{run}/quarantine"}
    _finish(SS.to_batch_tables(stream, split, folders, f"{run}/ck"))
    return spark.read.parquet(folders["records"]).drop(SS.BATCH)


def _message_stream(spark, tables_dir):
    return M.from_message_table(stream_table(spark, tables_dir, "inbound_messages"))


MESSAGE_PARTITION = ("topic", "partition")


def kafka_record_consume(spark: SparkSession, tables_dir: str, run_dir: str | None = None, show: bool = False) -> DataFrame:
    """Topic stu consumed as a stream: each message once, its value decoded as UTF-8.

    The offsets received so far are kept as ranges, so a message delivered again is dropped however late it
    comes.  Progress is the query checkpoint: a restart resumes after the last processed offsets.  ``show``
    also prints each batch's values."""
    run = run_dir or run_folder(spark, "kafka_record_consume")
    messages = _message_stream(spark, tables_dir).where(F.col("topic") == "stu")

    def consume(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        fresh = O.new_messages(batch, batch_id, f"{run}/received", MESSAGE_PARTITION, "offset")
        return {"out": M.decoded_values(fresh).withColumnsRenamed({"partition": "kafka_partition", "offset": "msg_offset"})}

    printed = {"out": F.col("value")} if show else None
    _finish(SS.to_batch_tables(messages, consume, {"out": f"{run}/out"}, f"{run}/ck", show=printed))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def landed_offset_ranges(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every topic's messages as a stream; per partition, the unbroken ranges of offsets received so far and
    how many are missing before each, to spot lost messages."""
    run = run_dir or run_folder(spark, "landed_offset_ranges")
    messages = stream_table(spark, tables_dir, "inbound_messages").select("topic", "kafka_partition", "msg_offset")
    names = messages.select("topic", "kafka_partition").schema

    def receive(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        O.new_messages(batch, batch_id, f"{run}/received", names.names, "msg_offset")
        return {}

    _finish(SS.to_batch_tables(messages, receive, {}, f"{run}/ck"))
    return O.received_ranges(spark, f"{run}/received", names)


def kafka_to_table_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Topic stu as a stream landed into a records table; undecodable or malformed messages go
    to the quarantine with partition, offset and reason.  The offsets received so far are kept as ranges, so
    each message lands once however often it is delivered."""
    run = run_dir or run_folder(spark, "kafka_to_table_ingest")
    folders = {"records": f"{run}/records", "quarantine": f"{run}/quarantine"}
    messages = _message_stream(spark, tables_dir).where(F.col("topic") == "stu")

    def land(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        fresh = O.new_messages(batch, batch_id, f"{run}/received", MESSAGE_PARTITION, "offset")
        parsed = M.parsed_messages(fresh).withColumnsRenamed(
            {"partition": "kafka_partition", "offset": "msg_offset", "timestamp": "msg_time"})
        return {
            "records": parsed.where("valid").select(
                "kafka_partition", "msg_offset", "msg_time", "id", "name", "score", "subject"),
            "quarantine": parsed.where(~F.col("valid")).select("kafka_partition", "msg_offset", "reason"),
        }

    _finish(SS.to_batch_tables(messages, land, folders, f"{run}/ck"))
    return spark.read.parquet(folders["records"]).drop(SS.BATCH)


def merge_record_streams(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The score-file stream and the topic stu stream merged into one stream of parsed records
    written to one table; duplicates are kept, a message delivered twice is read once."""
    run = run_dir or run_folder(spark, "merge_record_streams")
    cols = ["id", "name", "score", "subject"]
    lines = parse_records(stream_table(spark, tables_dir, "score_lines"), "line", ("line_id",)).where("valid")
    files = lines.select(
        F.lit("file").alias("source"), "line_id",
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("msg_offset"), *cols,
    )
    msgs = _message_stream(spark, tables_dir).where(F.col("topic") == "stu")
    topic = M.parsed_messages(msgs).where("valid").select(
        F.lit("topic").alias("source"), F.lit(None).cast("long").alias("line_id"),
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"), *cols,
    )

    def merge(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        messages = batch.where("source = 'topic'")
        fresh = O.new_messages(messages, batch_id, f"{run}/received", ["kafka_partition"], "msg_offset")
        return {"out": batch.where("source = 'file'").unionByName(fresh)}

    _finish(SS.to_batch_tables(files.unionByName(topic), merge, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def wall_clock_window_count(spark: SparkSession, tables_dir: str, size_s: int = 3, run_dir: str | None = None) -> DataFrame:
    """The record stream counted per subject in 3-second windows of the wall clock at the time
    each micro-batch is processed.  Results depend on when the job runs."""
    run = run_dir or run_folder(spark, "wall_clock_window_count")
    stream = stream_table(spark, tables_dir, "score_records").withColumn("clock", F.current_timestamp())
    counts = stream.groupBy("subject", F.window("clock", f"{size_s} seconds").alias("w")).count()
    counts = counts.select("subject", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           F.col("count").alias("records"))
    q = SS.to_batch_tables(counts, lambda b, i: {"counts": b}, {"counts": f"{run}/counts"}, f"{run}/ck", "update",
                           cache=False)
    _finish(q)
    changes = spark.read.parquet(f"{run}/counts")
    return changes.groupBy("subject", "window_start", "window_end").agg(F.max_by("records", SS.BATCH).alias("records"))


def _on_closing(spark, tables_dir, run, outputs) -> DataFrame:
    stream = stream_table(spark, tables_dir, "score_records").select(
        "arrival_seq", "subject", "name", "score", "event_time")
    _finish(SS.to_batch_tables(stream, lambda b, i: {"out": outputs(b, i)}, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def tumbling_count_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream; per subject, 3-second counts appended once per window when a watermark 4
    hours behind the largest event time seen passes the window end."""
    run = run_dir or run_folder(spark, "tumbling_count_stream")

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        closed = C.closed_windows(
            batch, batch_id, f"{run}/state", "event_time", "arrival_seq", 3, WATERMARK_DELAY_S,
            lambda rows: rows.groupBy("subject", "_ws", "_we").agg(F.count(F.lit(1)).alias("records")))
        return closed.groupBy("subject", F.timestamp_micros("_ws").alias("window_start"),
                              F.timestamp_micros("_we").alias("window_end")).agg(F.sum("records").alias("records"))

    return _on_closing(spark, tables_dir, run, count)


def session_window_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream; per name, 10-minute-gap sessions appended once when a watermark 4 hours
    behind passes their end."""
    run = run_dir or run_folder(spark, "session_window_stream")
    return _on_closing(spark, tables_dir, run, lambda batch, batch_id: C.closed_sessions(
        batch, batch_id, f"{run}/state", "name", "event_time", "arrival_seq", 600, WATERMARK_DELAY_S))


def evict_rows_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, keep: int = 10) -> DataFrame:
    """The record stream; per subject and minute, the result over the window's last 10 records, appended
    once a watermark 4 hours behind passes the window's end."""
    run = run_dir or run_folder(spark, "evict_rows_stream")

    def evict(batch: DataFrame, batch_id: int) -> DataFrame:
        closed = C.closed_last_rows(
            batch, batch_id, f"{run}/state", ["subject"], "event_time", "arrival_seq", "score", 60, WATERMARK_DELAY_S, keep)
        return closed.select(
            "subject", F.timestamp_micros("_ws").alias("window_start"), F.timestamp_micros("_we").alias("window_end"),
            F.size("last").cast("long").alias("records"),
            F.aggregate("last.value", F.lit(None).cast("long"), lambda total, v: F.coalesce(total + v, total, v)).alias("score_sum"))

    return _on_closing(spark, tables_dir, run, evict)


def emit_on_delta_and_purge_stream(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, threshold: int = 5
) -> DataFrame:
    """The record stream; per subject and minute, whenever a score moves by more than 5, the result over the
    records since the last report, written by the batch that brings the record."""
    run = run_dir or run_folder(spark, "emit_on_delta_and_purge_stream")

    def report(batch: DataFrame, batch_id: int) -> DataFrame:
        found = C.delta_reports(batch, batch_id, f"{run}/state", "subject", "event_time", "arrival_seq", "score",
                                60, WATERMARK_DELAY_S, threshold, purge=True)
        return found.withColumn("window_start", F.timestamp_micros("window_start"))

    return _on_closing(spark, tables_dir, run, report)


def emit_periodically_wall_clock(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """Per subject and minute of event time, the result so far emitted at every trigger of the wall
    clock that brought records for the window; returns every update with the batch that emitted it.

    No record is too late: totals of all windows stay saved.  Run with ``trigger={"processingTime":
    "5 seconds"}`` on a live stream; by default the job processes what is available and stops, so the
    last update per window is the final result."""
    run = run_dir or run_folder(spark, "emit_periodically_wall_clock")
    stream = stream_table(spark, tables_dir, "score_records", max_files_per_trigger=1).where("event_time IS NOT NULL")
    keys = ["subject", "window_start", "window_end"]

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("records").alias("records"), F.sum("score_sum").alias("score_sum"))

    def update(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        changes = W.assign_window(batch, "event_time", 60).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("records"), F.sum("score").cast("long").alias("score_sum"))
        before = TS.earlier_state(spark, f"{run}/state", batch_id, changes.schema, totals)
        now = TS.save_changes(changes, f"{run}/state", batch_id, totals)
        so_far = totals(now.unionByName(join_on_keys(before, now.select(keys), keys, "left_semi")))
        return {"updates": so_far.withColumn("emitted_at", F.current_timestamp())}

    _finish(SS.to_batch_tables(stream, update, {"updates": f"{run}/updates"}, f"{run}/ck", trigger=trigger))
    return spark.read.parquet(f"{run}/updates")


def word_count_by_file_running(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Text files as a stream; every token occurrence with that token's count so far in its file."""
    run = run_dir or run_folder(spark, "word_count_by_file_running")

    def count(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = TS.continue_running(batch, batch_id, f"{run}/state", ["file_name", "word"], ["line_no", "line_id", "position"],
                                   "line_no", {"running_count": ("count", F.lit(1))})
        return {"out": rows.select("file_name", "line_id", "position", "word", "running_count")}

    stream = _tokens(stream_table(spark, tables_dir, "word_lines"))
    _finish(SS.to_batch_tables(stream, count, {"out": f"{run}/out"}, f"{run}/ck"))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def text_folder_ingest(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Plain text files landing in ``folder`` as a stream, written to a table of lines: the file's path
    below the folder, the line's number from 1 and its text, unchanged."""
    run = run_dir or run_folder(spark, "text_folder_ingest")
    below = F.regexp_extract(F.url_decode(F.regexp_replace("file_path", r"\+", "%2B")), f"{re.escape(folder_name(folder))}/(.*)$", 1)

    def land(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"lines": numbered_lines(batch).select(below.alias("file_name"), "line_no", "line")}

    _finish(SS.to_batch_tables(read_text_stream(spark, folder), land, {"lines": f"{run}/lines"}, f"{run}/ck", cache=False))
    return spark.read.parquet(f"{run}/lines").drop(SS.BATCH)


def folder_name(folder: str) -> str:
    """The folder's path without its file system, as it stands in the paths of its files."""
    return re.sub("^[a-z0-9]+:/+", "/", folder).rstrip("/")


def attach_student_ids(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream with the student id that the roster holds under the record's name.
    ``candidates`` counts the ids under that name; the id is NULL unless there is exactly one."""
    run = run_dir or run_folder(spark, "attach_student_ids")
    ids = read_table(spark, tables_dir, "roster").where("id IS NOT NULL").groupBy("name").agg(
        F.count_distinct("id").alias("candidates"), F.min("id").alias("student_id"))

    def look_up(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"out": batch.join(ids, "name", "left").select(
            "arrival_seq", "record_id", "name", "subject", "score",
            F.when(F.col("candidates") == 1, F.col("student_id")).alias("student_id"),
            F.coalesce("candidates", F.lit(0)).alias("candidates"))}

    _finish(SS.to_batch_tables(_records_stream(spark, tables_dir), look_up, {"out": f"{run}/out"}, f"{run}/ck", cache=False))
    return spark.read.parquet(f"{run}/out").drop(SS.BATCH)


def kafka_sink_exactly_once(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                            send=None) -> DataFrame:
    """Formatted records to topic SinkTests, effectively once.

    Each micro-batch's messages carry a deterministic key (the line id), and a batch whose
    commit marker exists is not sent again, so a batch replayed after a failure is skipped; a
    failure between sending and marking can repeat messages only with the same keys, which
    consumers drop.  ``send(messages, batch_id)`` delivers a batch (for example
    ``rillet.sinks.kafka.write_messages``); by default batches go to a message log folder, which
    is returned."""
    from rillet.functions.records import format_student
    from rillet.sinks.kafka import to_messages

    run = run_dir or run_folder(spark, "kafka_sink_exactly_once")
    log, marks = f"{run}/topic", f"{run}/committed"
    lines = parse_records(stream_table(spark, tables_dir, "score_lines"), "line", ("line_id",)).where("valid")
    messages = to_messages(lines, "SinkTests", format_student(), key_column=F.col("line_id").cast("string"))
    deliver = send or (lambda m, i: m.write.mode("overwrite").parquet(f"{log}/{SS.BATCH}={i}"))

    def once(batch: DataFrame, batch_id: int) -> None:
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{marks}/{batch_id}")
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(done):
            return
        deliver(batch, batch_id)
        fs.create(done, True).close()

    q = messages.writeStream.foreachBatch(once).option("checkpointLocation", f"{run}/ck").trigger(availableNow=True).start()
    _finish(q)
    return spark.read.parquet(log).select("topic", "key", "value")


def lateness_stream(spark: SparkSession, stream: DataFrame, run: str, size_s: float = 5, lateness_s: float = 2,
                    steps: tuple[str, ...] = ()):
    """Start the allowed-lateness job on a record stream; firings and too-late rows go to
    ``<run>/firings`` and ``<run>/late``, state and progress under ``run``.  The watermark advances after
    each arrival step: rows of a micro-batch that agree in the columns ``steps``, taken in their order."""

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return SL.lateness_outputs(batch, batch_id, f"{run}/state", ["subject"], "event_time", "arrival_seq",
                                   "score", size_s, lateness_s, steps)

    folders = {"firings": f"{run}/firings", "late": f"{run}/late"}
    return SS.to_batch_tables(stream, outputs, folders, f"{run}/ck")


def allowed_lateness_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The record stream with 5-second windows and 2 seconds of allowed lateness, the watermark
    advancing from file to file: window firings and corrections (too-late rows go to the ``late``
    folder of the run).  A micro-batch takes many files, so the results do not depend on its size."""
    run = run_dir or run_folder(spark, "allowed_lateness_stream")
    stream = stream_table(spark, tables_dir, "score_records", max_bytes_per_trigger=2**30)
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    _finish(lateness_stream(spark, stream.withColumn("_file", file), run, steps=("_file",)))
    return spark.read.parquet(f"{run}/firings").drop(SS.BATCH)


# DuckDB statements stating the same results, used by the tests.
OFFSET_RANGES_SQL = """
WITH received AS (SELECT DISTINCT topic, kafka_partition, msg_offset FROM inbound_messages),
numbered AS (
  SELECT *, msg_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS r FROM received
),
ranges AS (
  SELECT topic, kafka_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
  FROM numbered GROUP BY topic, kafka_partition, r
)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY first_offset) - 1 AS missing_before
FROM ranges
"""
ATTACHED_IDS_SQL = (
    "SELECT arrival_seq, record_id, s.name, subject, score, CASE WHEN c = 1 THEN i END AS student_id, coalesce(c, 0)::BIGINT "
    "AS candidates FROM score_records s LEFT JOIN (SELECT name, count(DISTINCT id) AS c, min(id) AS i FROM roster GROUP BY name) r "
    "ON s.name = r.name"
)
