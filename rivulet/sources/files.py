"""File inputs: text lines read in batch or by watching a folder, and paths
below a root.

Streaming file sources list the folder every trigger and read each new file
once; the checkpoint records which files were taken.  Spark's listing never
returns names starting with ``_`` or ``.`` or ending in ``._COPYING_``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Tasks that list files, for each core.
LISTING_PER_CORE = 4
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Share a long list of files out among as many tasks as the cores need.

    Spark looks up every new file of a watched folder again, by default with a task for
    each, which takes longer than reading small files.  A stream lists in the session it
    was made in while it runs, so the setting stays in that session.
    """
    tasks = LISTING_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(_LISTING, str(min(int(spark.conf.get(_LISTING)), tasks)))


def relative_path(path: Column, root: str) -> Column:
    """``path`` (a full file URI) relative to ``root``."""
    bare_root = root.rstrip("/").split("://")[-1].removeprefix("file:")
    return F.regexp_extract(path, re.escape(bare_root) + "/(.*)$", 1)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root`` (batch): ``file_path``, ``line``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    return lines.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), F.col("value").alias("line"))


def watch_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files appearing below ``root`` (stream): ``file_path``, ``line``."""
    _list_in_few_tasks(spark)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(root)
    return lines.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), F.col("value").alias("line"))


def watch_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of files appearing below ``root`` with their 1-based line
    numbers: ``file_path``, ``line_no``, ``line``.  Each file is read whole,
    which suits files of bounded size (such as files rolled at a fixed size)."""
    _list_in_few_tasks(spark)
    files = spark.readStream.text(root, wholetext=True, recursiveFileLookup=True)
    lines = files.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"),
    )
    return lines.select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
