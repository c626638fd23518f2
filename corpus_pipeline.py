"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, tables_dir).  ``run`` writes each stage's result as
Parquet in the shared working folder and hands it to the next stage.  All but the last stage return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, near_duplicates, packing, quality, secret_scan
from rillet.llm.storage import saved
from rillet.session import run_folder


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, by which decisions find their rows: id and text hash.  It is never null, as ids
    may be missing or stand on several texts; keys without an id sort last."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    return docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_hash))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge_quality(docs).where("quality.kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the smallest id, if any has an id."""
    keyed = _with_row_key(docs)
    groups = near_duplicates.near_duplicate_groups(keyed, doc_id="row_key", shingle_words=4, max_distance=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    # Rows that repeat both id and text share a key.
    return keyed.dropDuplicates(["row_key"]).join(first.hint("shuffle_hash"), "row_key", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    keyed = _with_row_key(docs)
    found = decontamination.find_item_passages(keyed, items, doc_id="row_key").where("hit_starts is not null")
    rejected = found.select(F.col("doc_id").alias("row_key")).distinct()
    # The list is hashed, so the texts need no sorting.
    return keyed.join(rejected.hint("shuffle_hash"), "row_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    keyed = _with_row_key(docs)
    found = secret_scan.scan_secrets(keyed, run_folder(spark, "secret-ledger"), path="row_key").where(F.size("findings") > 0)
    by_key = found.select("row_key", "findings").dropDuplicates(["row_key"])
    joined = keyed.join(by_key.hint("shuffle_hash"), "row_key", "left")
    has_secret = F.col("findings").isNotNull()
    text = F.when(has_secret, secret_scan.redact(F.col("text"), F.col("findings"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).withColumn(
        "n_chars", F.when(has_secret, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "pipeline")
    return docs
