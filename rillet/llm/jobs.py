"""The corpus jobs: each applies one operator to its whole table under ``tables_dir``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    chat_format,
    decontamination,
    lexical_search,
    license_scan,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
)
from rillet.llm.storage import saved
from rillet.operators.keyed import join_on_keys
from rillet.session import run_folder

TOXIC_FROM = 0.7
SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _listed(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its licence labels, and where the three base phrases stand."""
    found = license_scan.find_licenses(_table(spark, tables_dir, "documents"))
    base = F.filter("matches", lambda m: m["phrase"])
    return found.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        _listed(base["label"]).alias("base_labels"),
        _listed(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, and describe each document as the files hold it."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Per document, the secrets in it.  Pass a lasting ``ledger`` folder to scan only new texts."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"), ledger or run_folder(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["kind"].isin(*secret_scan.BASE_KINDS))

    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    counts = [
        F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.BASE_KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a toxicity score and its worst sentence.  A third of the documents, by a
    checksum of the id, is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "worst_start", "worst_end", "worst_score",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether its URL is allowed or blocked, and by which rule."""
    pages = _table(spark, tables_dir, "pages")
    judged = url_filter.judge_urls(pages, url_filter.label_by_host_words(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "junk_score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document, its place in the training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), with_ids=False)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the figures of the quality rules and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs).select("doc_id", "quality.*")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its shard among 40 of near equal bytes, and its position there."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), SHARDS, maps=run_folder(spark, "shard-maps"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat a benchmark passage of ten words or more."""
    found = decontamination.find_item_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = decontamination.hit_words(F.col("hit_starts"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("hit_starts").isNotNull().alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, its 16-part code and squared error, the error of all vectors with its label, and a
    checksum of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    coded = saved(coded)
    # Saved, so that Spark knows the size: few labels are joined without moving the vectors.
    by_label = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_on_keys(coded, by_label, ["label"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item, the 50 documents that match its words best."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 50)


def conversation_digests(turns: DataFrame, part_chars: int = chat_format.PART_CHARS) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe each as its formatted text reads back:
    its turns, and the text that a model learns to write."""
    formatted = chat_format.format_conversations(turns, part_chars=part_chars)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                yield row["conv_id"], row["text"], row["generated"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for key, group in groupby(parts(batches), itemgetter(0)):
            said, learned, n_turns, loss_chars, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, generated in group:
                for role, words in chat_format.read_part(text):
                    said.update(f"{role}\n{words}\n".encode())
                    n_turns += 1
                for span in generated:
                    words = chat_format.unescape(text[span["start"] : span["end"]])
                    learned.update(words.encode())
                    loss_chars += len(words)
                size += len(text)
            rows.append((key, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), size))
            if len(rows) == 10_000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    kind = formatted.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    return formatted.mapInArrow(run, schema)
