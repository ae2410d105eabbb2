"""Free-text jobs: tokenizing, word counts, stop-word maps, exact-line filters, a lateral table function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import java_split
from eventide.operators.prefix import prefix_aggregate, range_bucket
from eventide.sources.tables import read_table

STOP_WORD = "yello"
FILTER_WORD = "black"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokens(lines: DataFrame, sep: str = " ", name: str = "token") -> DataFrame:
    """One row per token: line_no, pos (1-based), token; trailing separators dropped first."""
    return lines.select("line_no", F.posexplode(java_split(F.col("value"), sep)).alias("__pos", name)).select(
        "line_no", (F.col("__pos") + 1).cast("int").alias("pos"), name
    )


def tokenize(spark: SparkSession, data_dir: str, sep: str = " ") -> DataFrame:
    """Tokens of every line for a single-character separator (default one space)."""
    return tokens(text_lines(spark, data_dir), sep)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word, the empty word included."""
    words = tokens(text_lines(spark, data_dir), " ", "word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each word at every occurrence, in (line_no, pos) order.

    Counted per word over line-number ranges, with each range's earlier totals
    carried in, so a very common word is counted by many tasks.
    """
    words = tokens(text_lines(spark, data_dir), " ", "word")
    bucket = range_bucket(words, "line_no")
    counted = prefix_aggregate(words, ["line_no", "pos"], {"cnt": (F.lit(1), "sum")}, keys=["word"], bucket=bucket, inclusive=True)
    return counted.select("line_no", "pos", "word", F.col("cnt").cast("bigint").alias("cnt"))


def token_maps(spark: SparkSession, data_dir: str, stop_word: str = STOP_WORD) -> DataFrame:
    """A one-entry map {token: 1} per space-separated token other than the stop word."""
    words = tokens(text_lines(spark, data_dir), " ", "word").where(F.col("word") != F.lit(stop_word))
    return words.select("line_no", "pos", F.create_map(F.col("word"), F.lit(1)).alias("word_map"))


def filter_word_lines(spark: SparkSession, data_dir: str, word: str = FILTER_WORD) -> DataFrame:
    """Lines whose whole value equals ``word`` exactly."""
    return text_lines(spark, data_dir).where(F.col("value") == F.lit(word)).select("line_no", "value")


TEXT_VIEW = "text_lines_view"

# SQL table function: tokens of s split on sep, trailing separators dropped first
# (a string of only separators gives none, the empty string one empty token).
SPLIT_TOKENS_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION split_tokens(s STRING, sep STRING)
RETURNS TABLE (pos INT, word STRING)
RETURN SELECT CAST(p + 1 AS INT) AS pos, w AS word FROM (
  SELECT posexplode(CASE
    WHEN s = '' THEN array('')
    WHEN regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), '') = '' THEN CAST(array() AS ARRAY<STRING>)
    ELSE split(regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), ''), concat('\\Q', sep, '\\E'), -1) END) AS (p, w))
"""

# Length of a string in UTF-16 code units.
UTF16_LENGTH_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING) RETURNS INT
RETURN CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT)
"""

LATERAL_SPLIT_SQL_TEXT = f"""
SELECT l.line_no, t.pos, l.value, t.word, utf16_length(t.word) AS length
FROM {TEXT_VIEW} l, LATERAL split_tokens(l.value, '#') t
"""


#: Bytes of different lines in one part of the result. Parquet's dictionaries hold up to 1 MB, beyond which
#: a line is written again for each of its words.
LINE_BYTES = 1 << 19


def lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL table function joined laterally: each '#'-separated word with its source line and UTF-16 length.

    Lines are dealt to parts of about ``LINE_BYTES``, so that files of the result store every line once.
    """
    spark.sql(SPLIT_TOKENS_FUNCTION)
    spark.sql(UTF16_LENGTH_FUNCTION)
    lines = text_lines(spark, data_dir)
    size = lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    lines.repartition(size // LINE_BYTES + 1, "line_no").createOrReplaceTempView(TEXT_VIEW)
    return spark.sql(LATERAL_SPLIT_SQL_TEXT)


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

def _tokens_cte(sep: str) -> str:
    pat = "[" + sep + "]"
    return f"""
toks AS (
  SELECT line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '{pat}+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '{pat}+$', ''), '{sep}') END AS f
  FROM text_lines),
tok AS (SELECT line_no, value, unnest(generate_series(1, len(f))) AS pos, unnest(f) AS word FROM toks)
"""


TOKENIZE_SQL = "WITH " + _tokens_cte(" ") + "SELECT line_no, CAST(pos AS INTEGER) AS pos, word AS token FROM tok"
WORD_COUNT_SQL = "WITH " + _tokens_cte(" ") + "SELECT word, count(*) AS cnt FROM tok GROUP BY ALL"
WORD_COUNT_RUNNING_SQL = (
    "WITH " + _tokens_cte(" ")
    + "SELECT line_no, CAST(pos AS INTEGER) AS pos, word, count(*) OVER (PARTITION BY word ORDER BY line_no, pos "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM tok"
)
TOKEN_MAPS_SQL = (
    "WITH " + _tokens_cte(" ")
    + "SELECT line_no, CAST(pos AS INTEGER) AS pos, MAP([word], [1]) AS word_map FROM tok WHERE word <> 'yello'"
)
FILTER_WORD_LINES_SQL = "SELECT line_no, value FROM text_lines WHERE value = 'black'"
LATERAL_SPLIT_SQL = (
    "WITH " + _tokens_cte("#")
    + """SELECT line_no, CAST(pos AS INTEGER) AS pos, value, word,
         CAST(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length FROM tok"""
)
