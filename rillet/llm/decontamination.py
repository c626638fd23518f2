"""Find benchmark passages inside training documents by winnowed word fingerprints.

A *window* is a run of ``span`` consecutive words of a benchmark item (an item with fewer words is
one window).  The hash of every short word run (k-gram) is taken, and of each window only the
smallest hash is kept as its mark.  Equal windows have equal marks, so joining the marks of both
sides finds every shared window; comparing the word hashes of the joined places then removes
chance matches.  Neighbouring windows mostly share their mark, which leaves about a quarter of the
rows to join.

Everything here is column expressions.  Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import count_words, word_hashes

GRAM_WORDS = 5
BROADCAST_WINDOWS = 200_000


def _window_marks(hashes: str, span: int) -> Column:
    """Per start of a ``span``-word window, the smallest k-gram hash in it."""
    k = min(GRAM_WORDS, span)
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(hashes) - k, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(F.col(hashes), i + j) for j in range(k)]),
    )
    if k == span:
        return grams

    def smallest(g: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(g) - (span - k + 1), F.lit(0))),
            lambda i: F.least(*[F.get(g, i + j) for j in range(span - k + 1)]),
        )

    return F.transform(F.array(grams), smallest)[0]


def _item_windows(words: DataFrame, span: int, whole: int) -> DataFrame:
    """One row per window of the items whose windows have ``span`` words: item_id, span, mark and
    the window's word hashes."""
    size = F.size("hashes")
    return words.where(size >= span if span == whole else size == span).select(
        "item_id", "hashes", F.posexplode_outer(_window_marks("hashes", span)).alias("at", "mark")
    ).select(
        "item_id", F.lit(span).alias("span"), "mark", F.slice("hashes", F.col("at") + 1, span).alias("window")
    ).distinct()


def _document_runs(docs: DataFrame, keys: list[str], span: int) -> DataFrame:
    """One row per run of neighbouring windows that share a mark: the keys, span, mark, the run's
    first window and the word hashes that its windows cover."""
    marked = docs.withColumn("marks", _window_marks("hashes", span))
    marks = F.col("marks")
    starts = F.filter(
        F.sequence(F.lit(0), F.size(marks) - 1), lambda i: (i == 0) | (F.get(marks, i) != F.get(marks, i - 1))
    )
    # The outer form: for the inner one Spark would add a filter on the array's size below, and
    # compute the whole array again for it.
    runs = marked.withColumn("starts", starts).select(
        *keys, "hashes", "marks", "starts", F.posexplode_outer("starts").alias("run", "first")
    )
    after = F.coalesce(F.get("starts", F.col("run") + 1), F.size("marks"))
    return runs.select(
        *keys,
        F.lit(span).alias("span"),
        F.get("marks", F.col("first")).alias("mark"),
        "first",
        F.slice("hashes", F.col("first") + 1, after - F.col("first") + (span - 1)).alias("covered"),
    )


def _equal_windows(span: int) -> Column:
    """Starts, in words of the document, of the run's windows that equal the item's window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("covered") - span, F.lit(0)))
    equal = F.filter(starts, lambda i: F.slice("covered", i + 1, span) == F.col("window"))
    return F.transform(equal, lambda i: i + F.col("first"))


def find_item_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span: int = 10,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``hit_starts`` (array of struct<start,
    span>: every place where a window of an item stands, in words) and ``items`` (the sorted ids,
    as strings, of the items found).

    A null or word-less text has no words and no hits; null or word-less items have no windows.
    Items without an id still hit words but are not listed.  Repeated rows each get their result.
    Other columns of both inputs are ignored.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = source.withColumn("text_key", F.xxhash64("text"))
    item_words = items.select(
        F.col(item_id).cast("string").alias("item_id"),
        F.filter(word_hashes(item_text), lambda h: h != F.xxhash64(F.lit(""))).alias("hashes"),
    )
    lengths = item_words.select(F.least(F.size("hashes"), F.lit(span)).alias("n")).distinct().collect()

    hashed = keyed.select("doc_id", "text_key", word_hashes("text").alias("hashes"))
    places = None
    for n in sorted({r["n"] for r in lengths} - {0}) or [span]:  # at most ``span`` lengths
        windows = _item_windows(item_words, n, span)
        if windows.count() <= BROADCAST_WINDOWS:
            windows = F.broadcast(windows)
        found = _document_runs(hashed, ["doc_id", "text_key"], n).join(windows, ["span", "mark"]).select(
            "doc_id", "text_key", "item_id", "span", F.explode(_equal_windows(n)).alias("start")
        )
        places = found if places is None else places.unionByName(found)
    hits = places.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "span")).alias("hit_starts"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    ).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    counted = keyed.select("doc_id", "text_key", count_words("text").alias("n_words"))
    joined = counted.join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left"
    )
    return joined.select("doc_id", "n_words", "hit_starts", "items")


def hit_words(hit_starts: Column) -> Column:
    """How many words lie in at least one of the places; 0 for null."""
    words = F.flatten(F.transform(hit_starts, lambda h: F.sequence(h["start"], h["start"] + h["span"] - 1)))
    return F.coalesce(F.size(F.array_distinct(words)), F.lit(0)).cast("long")
