"""URL filter: a list of host and path rules, and boosted trees for URLs that no rule decides.

The trees see only the URL's form: lengths, depth, share of digits, entropy, parameters, hyphens,
and how often other labelled URLs of the same host suffix are junk.  Everything is column expressions
and Spark's own machine learning.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import saved

MAX_TRAINING_URLS = 20_000  # distinct labelled URLs that the trees are fitted on
FOLDS = 10  # parts of the labelled URLs; in training, the junk share of a URL's suffix comes from the other parts
#: Words in a host name that mark gambling, pills, advertising and the like.
JUNK_HOST_WORDS = ("ads", "adult", "bet", "bets", "casino", "loan", "loans", "pills", "poker", "porn", "spam", "viagra", "xxx")
FEATURES = (
    "length", "host_length", "host_depth", "path_depth", "digit_share", "entropy", "parameters", "hyphens",
    "suffix_junk", "suffix_urls",
)


class UrlRule(NamedTuple):
    """``verdict`` for the host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null URL or one without ://."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    value = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(value, parts, 1), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(value, parts, 2),
    })


def matching_rule(rules: Sequence[UrlRule], result: str) -> Column:
    """``text`` or ``verdict`` of the longest rule that fits ``host`` and ``path``, else null.  Meant
    for short lists: every rule is a condition."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, result))).otherwise(found)
    return found


def label_by_host_words(pages: DataFrame, url: str = "url", junk_words: Sequence[str] = JUNK_HOST_WORDS) -> DataFrame:
    """Label URLs by their host's words: ``url`` and ``junk`` (1 or 0).  A substitute for labels by hand."""
    words = F.split("host", r"[^a-z0-9]+")
    junk = F.arrays_overlap(words, F.array(*[F.lit(w) for w in junk_words])).cast("int")
    return with_host_and_path(pages.select(F.col(url).alias("url")).where("url is not null")).select("url", junk.alias("junk"))


def _with_form(urls: DataFrame) -> DataFrame:
    """Add the features that need nothing but the URL itself."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    return urls.withColumns({
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"\.")),
        "path_depth": F.regexp_count("path", F.lit("/")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "hyphens": F.regexp_count(host, F.lit("-")),
    })


def _with_suffix(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the host's last two parts as ``suffix``."""
    return with_host_and_path(urls).withColumn("suffix", F.substring_index("host", ".", -2))


def _junk_share(junk: Column, urls: Column) -> Column:
    """One more junk and one more other URL keep rare suffixes moderate."""
    return (junk + 1) / (urls + 2)


def _training_urls(labels: DataFrame, folds: DataFrame, suffixes: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of ``labels`` with all features.

    The junk share leaves out the URL's whole fold.  Leaving out only its own label would put junk
    URLs of a suffix just below its others, and the trees would read the label from that.
    """
    sample = labels.orderBy(F.xxhash64("url"), "url").limit(max_rows)
    counted = sample.join(suffixes, "suffix").join(folds, ["suffix", "fold"]).withColumns({
        "suffix_junk": _junk_share(F.col("all_junk") - F.col("fold_junk"), F.col("all_urls") - F.col("fold_urls")),
        "suffix_urls": F.col("all_urls") - 1,
    })
    return _with_form(with_host_and_path(counted))


def _with_suffix_figures(pages: DataFrame, labels: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add host, path and the figures of the suffix, counted over all labelled URLs but the page's own."""
    own = labels.select(F.col("url").alias("own_url"), F.col("junk").alias("own_junk"))
    found = _with_suffix(pages.join(own, F.col("url").eqNullSafe(F.col("own_url")), "left")).join(suffixes, "suffix", "left")
    junk = F.coalesce("all_junk", F.lit(0)) - F.coalesce("own_junk", F.lit(0))
    urls = F.coalesce("all_urls", F.lit(0)) - F.col("own_junk").isNotNull().cast("int")
    return found.withColumns({"suffix_junk": _junk_share(junk, urls), "suffix_urls": urls})


def judge_urls(
    pages: DataFrame, labelled: DataFrame, page_id: str = "page_id", url: str = "url", rules: Sequence[UrlRule] = RULES,
    max_rows: int = MAX_TRAINING_URLS,
) -> DataFrame:
    """One row per row of ``pages``: its id, url, host, path, ``rule`` (text of the longest that fits, or
    null), ``junk_score`` (0 to 1) and ``verdict``: the rule's, else ``block`` from a score of 0.5.

    ``labelled`` has ``url`` and ``junk`` (1 or 0).  All its distinct URLs count for their host suffix; at
    most ``max_rows`` of them, chosen by hash, train the trees.  A page's own label never counts for
    its score.  Without both kinds of label there is no score and such URLs are allowed.  Other
    columns are ignored.
    """
    chosen = labelled.where(F.col("junk").isin(0, 1)).groupBy("url").agg(F.max("junk").alias("junk"))
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS)).alias("fold")
    labels = saved(_with_suffix(chosen).select("url", "junk", "suffix", fold))
    folds = saved(labels.groupBy("suffix", "fold").agg(F.sum("junk").alias("fold_junk"), F.count("*").alias("fold_urls")))
    suffixes = saved(folds.groupBy("suffix").agg(F.sum("fold_junk").alias("all_junk"), F.sum("fold_urls").alias("all_urls")))
    training = saved(_training_urls(labels, folds, suffixes, max_rows))
    asked = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    rule = {"rule": matching_rule(rules, "text"), "decided": matching_rule(rules, "verdict")}
    if training.select("junk").distinct().count() < 2:
        scored = with_host_and_path(asked).withColumns(rule).withColumn("junk_score", F.lit(None).cast("double"))
    else:
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trees = GBTClassifier(labelCol="junk", maxIter=10, maxDepth=4, seed=1)
        model = trees.fit(assemble.transform(training).select("junk", "features"))
        inputs = assemble.transform(_with_form(_with_suffix_figures(asked, labels, suffixes).withColumns(rule)))
        scored = model.transform(inputs).withColumn("junk_score", vector_to_array("probability")[1])
    by_score = F.when(F.col("junk_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "url", "host", "path", "rule", "junk_score", F.coalesce("decided", by_score).alias("verdict")
    )
