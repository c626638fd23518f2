"""Word-count jobs over the ``word_lines`` table (one row per line of a landed text file).

Lines split at every single space with Java semantics; tokens are verbatim and compared exactly.
The file order of a token is (file_time, file_name, line_no, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import tokens as T
from rillet.sinks.console import print_rows
from rillet.sources.tables import read_table, read_text

WORD_LINES = "word_lines"
FILE_ORDER = ("file_time", "file_name", "line_no", "position")


def _words(spark: SparkSession, tables_dir: str, keep=("line_id",)) -> DataFrame:
    return T.tokenize(read_table(spark, tables_dir, WORD_LINES), "line", keep, token="word")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line: line_id, position, token."""
    return T.tokenize(read_table(spark, tables_dir, WORD_LINES), "line", ("line_id",), token="token")


def annotate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with the constant tag ``随机`` and a count of one, ready to sum."""
    return T.annotate(_words(spark, tables_dir), {"tag": "随机", "one": F.lit(1).cast("int")})


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its length in UTF-16 code units."""
    return T.with_length(_words(spark, tables_dir), "word", "length")


def tokens_without_substring(spark: SparkSession, tables_dir: str, needle: str = "hello") -> DataFrame:
    """Token occurrences that do not contain ``needle``; positions are those before filtering."""
    return T.drop_containing(_words(spark, tables_dir), needle, "word")


def word_count(spark: SparkSession, tables_dir: str, show: bool = False) -> DataFrame:
    """Occurrences of every distinct token over all lines (the empty token included).  ``show`` prints some rows
    of every output of the word-count job: counts, lengths and filtered tokens."""
    if show:
        for name, rows in word_count_job(spark, tables_dir).items():
            print_rows(rows, F.concat_ws(" ", *rows.columns), name)
    return T.count_tokens(_words(spark, tables_dir, keep=()), ("word",))


def word_count_job(spark: SparkSession, tables_dir: str, needle: str = "hello") -> dict[str, DataFrame]:
    """The whole batch word-count job: counts, per-occurrence lengths and the filtered tokens.

    The three outputs share one tokenized scan; write or show each as needed.
    """
    words = _words(spark, tables_dir)
    return {
        "counts": T.count_tokens(words.select("word"), ("word",)),
        "lengths": T.with_length(words, "word", "length").select("word", "length"),
        "filtered": T.drop_containing(words, needle, "word").select("word"),
    }


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token per text file."""
    return T.count_tokens(_words(spark, tables_dir, keep=("file_name",)), ("file_name", "word"))


def word_weights_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every file with how telling it is there: its occurrences times the logarithm of the share of
    files without it (all files by those that hold it)."""
    total = read_table(spark, tables_dir, WORD_LINES).select("file_name").distinct().count()
    counts = word_count_by_file(spark, tables_dir)
    holding = counts.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") * F.log(F.lit(total) / F.col("files"))
    return counts.join(holding, F.col("word") == F.col("_word")).select("file_name", "word", "count", "files", weight.alias("weight"))


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with the count of that token so far, in file order."""
    words = _words(spark, tables_dir, keep=("line_id", "file_time", "file_name", "line_no"))
    counted = T.running_token_count(T.with_line_position(words), FILE_ORDER, "line_position", "word", "running_count")
    return counted.select("line_id", "position", "word", "running_count")


def approx_distinct_words_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens per file (within about 1% standard error)."""
    return T.approx_distinct_tokens(_words(spark, tables_dir, keep=("file_name",)), ("file_name",), "word")


def word_count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """The batch word count over plain text files (one line per row), e.g. a folder of landed
    ``.txt`` files."""
    return T.count_tokens(T.tokenize(read_text(spark, path), "value", (), token="word"), ("word",))


# DuckDB statements stating the same results, used by the tests.
# SPLIT_LINE_SQL splits ``line`` at single spaces the way Java does.
SPLIT_LINE_SQL = (
    "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
_TOKENS_SQL = (
    f"SELECT line_id, file_name, file_time, line_no, p::INT AS position, toks[p + 1] AS word FROM ("
    f"SELECT line_id, file_name, file_time, line_no, toks, unnest(range(len(toks))) AS p FROM ("
    f"SELECT line_id, file_name, file_time, line_no, {SPLIT_LINE_SQL} AS toks FROM word_lines))"
)

TOKENS_SQL = f"SELECT line_id, position, word AS token FROM ({_TOKENS_SQL})"
ANNOTATED_TOKENS_SQL = f"SELECT line_id, position, word, '随机' AS tag, 1 AS one FROM ({_TOKENS_SQL})"
TOKEN_LENGTHS_SQL = (
    "SELECT line_id, position, word, (length(word) + "
    "length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::INT AS length "
    f"FROM ({_TOKENS_SQL})"
)
TOKENS_WITHOUT_HELLO_SQL = f"SELECT line_id, position, word FROM ({_TOKENS_SQL}) WHERE NOT contains(word, 'hello')"
WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({_TOKENS_SQL}) GROUP BY word"
WORD_COUNT_BY_FILE_SQL = f"SELECT file_name, word, count(*)::BIGINT AS count FROM ({_TOKENS_SQL}) GROUP BY file_name, word"
RUNNING_WORD_COUNT_SQL = (
    "SELECT line_id, position, word, row_number() OVER (PARTITION BY word "
    "ORDER BY file_time, file_name, line_no, position)::BIGINT AS running_count "
    f"FROM ({_TOKENS_SQL})"
)
DISTINCT_WORDS_BY_FILE_SQL = (
    f"SELECT file_name, count(DISTINCT word)::BIGINT AS distinct_words FROM ({_TOKENS_SQL}) GROUP BY file_name"
)
WORD_WEIGHTS_SQL = (
    f"SELECT *, count * ln((SELECT count(DISTINCT file_name) FROM word_lines) / files) AS weight FROM ("
    f"SELECT *, count(*) OVER (PARTITION BY word) AS files FROM ({WORD_COUNT_BY_FILE_SQL}))"
)
