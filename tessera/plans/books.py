"""Text analytics over the lines of book files.

Input ``book_lines`` (line_id, book_id, line_no, line).  Tokenizing, lower-casing
and counting run as JVM expressions; only the caller-supplied tokenizer of
``tokens_by_function`` runs in Python.
"""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import tokenize
from tessera.functions.udfs import flat_map
from tessera.operators.relational import filter_contains, random_split
from tessera.sources.tables import load

LINES = "book_lines"


def word_frequencies(lines: DataFrame, col: str = "line") -> DataFrame:
    """Count of every token after lower-casing (full Unicode mapping) and splitting
    on runs of characters that are not Unicode letters, digits or underscore.
    Empty tokens count.  Least frequent first, then by word."""
    words = lines.select(F.explode(tokenize(F.lower(col), unicode=True)).alias("word"))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").asc(), F.col("word").asc()))


def word_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_frequencies(load(spark, data_dir, LINES))


WORD_FREQUENCIES_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[^\p{L}\p{N}_]+')) AS word FROM book_lines)
GROUP BY word ORDER BY count, word
"""


def word_count_ascii(lines: DataFrame, col: str = "line") -> DataFrame:
    """Split on runs of characters other than ASCII letters, digits and
    underscore, then lower-case each token and count; unordered."""
    tokens = lines.select(F.explode(tokenize(col, unicode=False)).alias("token"))
    return tokens.select(F.lower("token").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_ascii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_ascii(load(spark, data_dir, LINES))


WORD_COUNT_ASCII_SQL = r"""
SELECT lower(word) AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[^A-Za-z0-9_]+')) AS word FROM book_lines)
GROUP BY lower(word)
"""


def lines_containing(lines: DataFrame, text: str = "the") -> DataFrame:
    """Lines holding ``text`` as an exact, case-sensitive substring."""
    return filter_contains(lines, "line", text).select("line_id", "line")


def lines_containing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_containing(load(spark, data_dir, LINES))


LINES_CONTAINING_SQL = "SELECT line_id, line FROM book_lines WHERE contains(line, 'the')"


def split_lines(lines: DataFrame, weights=(0.8, 0.2), seed: int = 7) -> DataFrame:
    """Assign each line to one of several weighted parts from a hash of (seed,
    line_id); no shuffle, independent of partitioning."""
    return random_split(lines.select("line_id"), list(weights), seed, key="line_id")


def split_book_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_lines(load(spark, data_dir, LINES))


_NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")


def unicode_words(line: str) -> list[str]:
    """Tokenizer used with ``tokens_by_function``: lower-case, then split on runs of
    characters that are not letters, digits or underscore, keeping empty tokens."""
    return _NON_WORD.split(line.lower())


def tokens_by_function(lines: DataFrame, fn=unicode_words) -> DataFrame:
    """One row per token that a caller-supplied function returns for each line,
    with the token's zero-based position in its line."""
    return flat_map(lines, "line", fn, keep=["line_id"], value_name="token",
                    position_name="position").select("line_id", "position", "token")


def word_split_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens_by_function(load(spark, data_dir, LINES))


WORD_SPLIT_FUNCTION_SQL = r"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, token FROM (
  SELECT line_id, unnest(regexp_split_to_array(lower(line), '[^\p{L}\p{N}_]+')) AS token,
         unnest(range(1, len(regexp_split_to_array(lower(line), '[^\p{L}\p{N}_]+')) + 1)) AS pos
  FROM book_lines)
"""
