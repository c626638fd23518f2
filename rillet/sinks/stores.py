"""Keyed stores: a key-value hash, a search index and an SQL table matched on a column.

Each store has two parts:

* a *state* function that computes, with Spark, what the store holds after a batch of writes is
  applied to its current contents.  The writes are first reduced to the last one per key, so a
  replayed batch leaves the store unchanged.
* a *delivery* function that sends the reduced writes from the executors to a live store
  through a client made by a factory, one client per task.  Clients for Redis, Elasticsearch and
  JDBC databases are created only if their libraries are installed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.sinks.custom import RowWriter, write_rows


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- key-value hash ---------------------------------------------------------------------------

def last_writes(writes: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """The last write per key in ``order`` (later wins).  Partial aggregates are combined
    before the shuffle, so a key written very often is not a hot spot."""
    return writes.groupBy(*keys).agg(F.max_by(value, F.struct(*order)).alias(value))


def hash_writes(records: DataFrame, hash_name: str, field: str | Column, value: str | Column,
                order: Sequence[str]) -> DataFrame:
    """``HSET hash_name field value`` for every record, reduced to the last write per field."""
    w = records.select(F.lit(hash_name).alias("hash"), _col(field).alias("field"),
                       _col(value).cast("string").alias("value"), *order)
    return last_writes(w, ["hash", "field"], "value", order)


def apply_hash_writes(store: DataFrame, writes: DataFrame) -> DataFrame:
    """The hash store after the writes: written fields take the new value, all others keep theirs."""
    kept = store.join(writes.select("hash", "field"), on=["hash", "field"], how="left_anti")
    return kept.unionByName(writes.select("hash", "field", "value"))


class RedisHashWriter(RowWriter):
    """Pipelined ``HSET`` of (hash, field, value) rows; needs the ``redis`` package."""

    def __init__(self, host: str, port: int = 6379, batch: int = 1000):
        self.host, self.port, self.batch = host, port, batch

    def open(self, partition_id, epoch_id):
        import redis

        self.client = redis.Redis(host=self.host, port=self.port)
        self.pipe = self.client.pipeline(transaction=False)
        self.n = 0
        return True

    def process(self, row):
        self.pipe.hset(row["hash"], row["field"], row["value"])
        self.n += 1
        if self.n % self.batch == 0:
            self.pipe.execute()

    def close(self, error):
        if getattr(self, "client", None) is None:
            return
        try:
            if error is None:
                self.pipe.execute()
        finally:
            self.client.close()


def deliver(writes: DataFrame, make_writer: Callable[[], RowWriter]) -> None:
    """Send reduced writes to a live store, one writer per task."""
    write_rows(writes, make_writer)


# --- search index -----------------------------------------------------------------------------

def index_documents(records: DataFrame, index: str, doc_id: str | Column, fields: Sequence[str]) -> DataFrame:
    """One document per record: ``index``, ``doc_id`` (text) and the JSON object of ``fields``
    in that order.  A replay writes the same ids and so overwrites instead of adding."""
    return records.select(
        F.lit(index).alias("index"),
        _col(doc_id).cast("string").alias("doc_id"),
        F.to_json(F.struct(*fields)).alias("document"),
    )


def apply_index_writes(current: DataFrame | None, docs: DataFrame) -> DataFrame:
    """Index contents after indexing ``docs``, whose ids are unique: a document with an id
    already present replaces it."""
    if current is None:
        return docs
    kept = current.join(docs.select("index", "doc_id"), on=["index", "doc_id"], how="left_anti")
    return kept.unionByName(docs)


class ElasticsearchBulkWriter(RowWriter):
    """Bulk index requests of (index, type, doc_id, document) rows; needs ``elasticsearch``.  Set
    ``typed`` to false for servers that know no document types."""

    def __init__(self, hosts: Sequence[str], typed: bool = True, batch: int = 500):
        if not hosts:
            raise ValueError("a search host is required")
        self.hosts, self.typed, self.batch = list(hosts), typed, batch

    def open(self, partition_id, epoch_id):
        from elasticsearch import Elasticsearch

        self.client = Elasticsearch(self.hosts)
        self.ops: list = []
        return True

    def _flush(self):
        if self.ops:
            from elasticsearch.helpers import bulk

            bulk(self.client, self.ops)
            self.ops = []

    def process(self, row):
        op = {"_index": row["index"], "_id": row["doc_id"], "_source": row["document"]}
        if self.typed:
            op["_type"] = row["type"]
        self.ops.append(op)
        if len(self.ops) >= self.batch:
            self._flush()

    def close(self, error):
        if getattr(self, "client", None) is None:
            return
        try:
            if error is None:
                self._flush()
        finally:
            self.client.close()


# --- SQL table upsert matched on a column -----------------------------------------------------

def apply_match_upsert(table: DataFrame, records: DataFrame, match: str, set_col: str, order: Sequence[str]) -> DataFrame:
    """The table after applying records in ``order``: every row whose ``match`` equals a record's
    sets ``set_col`` to the record's; when no row matched, ``(set_col, match)`` is inserted.

    Applied one by one, only each match value's last record decides the final state, so the
    records are reduced to that first.  NULL never matches."""
    last = last_writes(records.select(match, set_col, *order).where(F.col(match).isNotNull()), [match], set_col, order)
    last = last.withColumnRenamed(set_col, "_new")
    updated = table.join(last, on=match, how="left").select(
        F.coalesce(F.col("_new"), F.col(set_col)).alias(set_col), match
    )
    inserted = last.join(table.select(match).where(F.col(match).isNotNull()).distinct(), on=match, how="left_anti")
    return updated.unionByName(inserted.select(F.col("_new").alias(set_col), match))


def jdbc_match_upsert(records: DataFrame, url: str, table: str, match: str, set_col: str, order: Sequence[str],
                      properties: dict[str, str] | None = None) -> None:
    """Upsert into a live SQL table through a staging table.

    The records are reduced to the last one per match value and written in parallel by Spark's
    JDBC writer to ``<table>_staging``; one transaction then updates the matching rows and
    inserts the unmatched values, so a failed batch leaves the table unchanged and a replay is a
    no-op.  The statements are plain SQL (UPDATE ... WHERE EXISTS, INSERT ... WHERE NOT EXISTS)."""
    props = dict(properties or {})
    staging = f"{table}_staging"
    last = last_writes(records.select(match, set_col, *order).where(F.col(match).isNotNull()), [match], set_col, order)
    last.select(set_col, match).write.mode("overwrite").jdbc(url, staging, properties=props)
    jvm = records.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        st.executeUpdate(
            f"UPDATE {table} SET {set_col} = (SELECT s.{set_col} FROM {staging} s WHERE s.{match} = {table}.{match}) "
            f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{match} = {table}.{match})"
        )
        st.executeUpdate(
            f"INSERT INTO {table} ({set_col}, {match}) SELECT s.{set_col}, s.{match} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{match} = s.{match})"
        )
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
