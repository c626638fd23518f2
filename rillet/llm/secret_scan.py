"""Secret scanning with a ledger of text versions already scanned.

Every text version is addressed by the SHA-256 of its content.  The ledger says which versions were
scanned under which version of the rules, and what was found.  A run scans each unseen version
once, however many paths hold it, appends to the ledger, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.storage import saved

#: Kind, pattern, and the group that must have at least so many characters.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"), 0, 1),
    ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 1),
    ("host_token", re.compile(r"gh[opsu]_[A-Za-z0-9]{36,}"), 0, 1),
)
#: Changes with the rules, so texts are scanned again under new ones.
RULES_VERSION = hashlib.sha256(repr([(kind, p.pattern, p.flags, *limits) for kind, p, *limits in RULES]).encode()).hexdigest()[:16]
BASE_KINDS = ("assign", "access", "hex")
LEDGER_SCHEMA = "blob_id string, rules_version string, findings array<struct<start: long, order: int, kind: string, end: long>>"


def find_secrets(text: str) -> list[dict]:
    """Every finding in order of its start, then of the rules.  Places count characters."""
    found = [
        {"start": match.start(), "order": order, "kind": kind, "end": match.end()}
        for order, (kind, pattern, group, least) in enumerate(RULES)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return sorted(found, key=lambda f: (f["start"], f["order"]))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty if there is none yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("start", pa.int64()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])
    for batch in batches:
        findings = [find_secrets(value.as_py()) for value in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob_id"), pa.array([RULES_VERSION] * batch.num_rows, pa.string()), pa.array(findings, pa.list_(place))],
            names=["blob_id", "rules_version", "findings"],
        )


def scan_secrets(docs: DataFrame, ledger: str, path: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``path`` column, ``blob_id`` and ``findings``.

    ``ledger`` is the folder of the ledger; versions it knows under the current rules are not
    scanned again.  A null text counts as empty, and a very long one is scanned whole.  Repeated rows
    each get their result, and an empty table gives no rows.  Other columns are ignored.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(F.col(path).alias("path"), value.alias("text"))
    versions = saved(source.select("path", F.sha2("text", 256).alias("blob_id"), F.xxhash64("text").alias("text_key")))
    known = read_ledger(docs.sparkSession, ledger).where(F.col("rules_version") == RULES_VERSION)
    # One path per unseen version; only these texts are scanned.
    unseen = versions.groupBy("blob_id").agg(F.min(F.struct("path", "text_key")).alias("holder")).join(
        known.select("blob_id"), "blob_id", "left_anti"
    ).select("blob_id", F.col("holder.path").alias("holder"), F.col("holder.text_key").alias("holder_key"))
    texts = source.withColumn("text_key", F.xxhash64("text")).join(
        unseen.hint("shuffle_hash"),
        F.col("path").eqNullSafe(F.col("holder")) & (F.col("text_key") == F.col("holder_key")),
    ).select("blob_id", "text")
    texts.mapInArrow(_scan, LEDGER_SCHEMA).dropDuplicates(["blob_id"]).write.mode("append").parquet(ledger)

    scanned = read_ledger(docs.sparkSession, ledger).where(
        (F.col("rules_version") == RULES_VERSION) & (F.size("findings") > 0)
    ).select("blob_id", "findings").dropDuplicates(["blob_id"])  # two runs at once can both add a version
    return versions.join(scanned, "blob_id", "left").select(
        F.col("path").alias(path), "blob_id", F.coalesce("findings", F.array().cast(scanned.schema["findings"].dataType)).alias("findings")
    )


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found place replaced by ``mark``; overlapping places become one mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, found: Column) -> Column:
        gap = F.greatest(found["start"] - done["at"], F.lit(0)).cast("int")
        kept = F.substring(text, (done["at"] + 1).cast("int"), gap)
        added = F.when(found["start"] >= done["at"], F.concat(kept, F.lit(mark))).otherwise("")
        return F.struct(
            F.concat(done["text"], added).alias("text"), F.greatest(done["at"], found["end"]).alias("at")
        )

    return F.aggregate(
        findings, start, step, lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    )
