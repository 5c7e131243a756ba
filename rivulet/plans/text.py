"""Word counts and the watched-folder jobs over text lines.

``text_lines`` holds the lines of files dropped into a watched folder
(``file_path`` below the watched root, ``line_no`` from 1).  ``documents``
holds whole texts; each is one input line to the tokenizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import path_admitted, tokens, words
from rivulet.session import spread
from rivulet.sources.tables import read_table

# Occurrence numbers generated per task when a word's running counts are
# expanded; a word occurring billions of times is spread over many tasks.
UPDATE_CHUNK = 1 << 16


def word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(word, count)`` over the non-empty tokens of ``text``."""
    return (
        lines.select(F.explode(words(F.col(text))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def running_counts(counts: DataFrame, chunk: int = UPDATE_CHUNK) -> DataFrame:
    """Each word's running count after every occurrence: ``(word, 1..n)``.

    The set of rows does not depend on arrival order.  Counts are expanded in
    chunks that are spread over tasks before the per-occurrence rows exist.
    """
    chunks = counts.select(
        "word", "count", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(count - 1) div {chunk}"))).alias("c")
    ).repartition("word", "c")
    lo = F.col("c") * F.lit(chunk) + 1
    hi = F.least(F.col("count"), (F.col("c") + 1) * F.lit(chunk))
    return chunks.select("word", F.explode(F.sequence(lo, hi)).alias("running_count"))


def admitted_lines(lines: DataFrame) -> DataFrame:
    """Lines of the files that the folder watcher's name filter admits."""
    return lines.where(path_admitted(F.col("file_path")))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs across all text lines."""
    return word_counts(read_table(spark, tables_dir, "text_lines").select("line"))


def word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with the word's count so far."""
    return running_counts(word_count(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into lower-case tokens, empty tokens kept as the
    line splitter yields them, with 1-based positions."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select(
        "file_path", "line_no", F.posexplode(tokens(F.col("line"))).alias("p", "token")
    ).select("file_path", "line_no", (F.col("p") + 1).cast("int").alias("position"), "token")


def filtered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the name filter admits, with their line counts."""
    lines = admitted_lines(read_table(spark, tables_dir, "text_lines").select("file_path"))
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))


def filtered_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total lines in admitted files (the streaming job's final running count)."""
    lines = admitted_lines(read_table(spark, tables_dir, "text_lines").select("file_path"))
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def filtered_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the admitted files only."""
    return word_counts(admitted_lines(read_table(spark, tables_dir, "text_lines")))


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over whole document texts."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("text").alias("line"))
    return word_counts(spread(docs))


# DuckDB's lower() maps U+0130 to a plain 'i'; the tokenizer lower-cases it to
# 'i' followed by U+0307 (a separator), so the SQL spells that mapping out.
_TOKENS_SQL = "regexp_split_to_array(lower(replace({c}, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+')"

ADMITTED_SQL = (
    "list_bool_and(list_transform(string_split(file_path, '/'), "
    "lambda x: x <> '' AND NOT starts_with(x, '.') AND NOT starts_with(x, '_') AND NOT starts_with(x, 'GRP')))"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest({_TOKENS_SQL.format(c='line')}) AS word FROM text_lines) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_UPDATES_SQL = f"""
SELECT word, unnest(range(1, count + 1)) AS running_count FROM ({WORD_COUNT_SQL})
"""

FILTERED_FILES_SQL = f"""
SELECT file_path, count(*) AS lines FROM text_lines WHERE {ADMITTED_SQL} GROUP BY file_path
"""

FILTERED_LINE_COUNT_SQL = f"""
SELECT count(*) AS lines FROM text_lines WHERE {ADMITTED_SQL}
"""

FILTERED_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest({_TOKENS_SQL.format(c='line')}) AS word FROM text_lines WHERE {ADMITTED_SQL})
WHERE word <> '' GROUP BY word
"""

DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest({_TOKENS_SQL.format(c='text')}) AS word FROM documents) WHERE word <> '' GROUP BY word
"""
