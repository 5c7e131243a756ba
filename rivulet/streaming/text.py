"""Streaming text jobs over a watched folder.

The folder is listed recursively every trigger interval (2 s by default) and
each new file is read whole, once: the file source records the files it has
taken in its checkpoint.  The name filter is applied to every path component
below the watched root, directories included.  Spark's file listing itself
never returns names starting with ``_`` or ``.`` or ending in ``._COPYING_``;
our filter removes the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.text import path_admitted, words
from rivulet.sinks.batches import write_batch
from rivulet.streaming.state import start_stateful


def admitted(lines: DataFrame) -> DataFrame:
    return lines.where(path_admitted(F.col("file_path")))


def stream_words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(words(F.col("line"))).alias("word"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Running total per word; run in ``update`` mode to emit changed words."""
    return stream_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_total(lines: DataFrame) -> DataFrame:
    """Global running count of lines; run in ``complete`` mode."""
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def _occurrences(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    n = sum(len(b) for b in batches)
    state.update((seen + n,))
    yield pd.DataFrame({"word": [key[0]] * n, "running_count": list(range(seen + 1, seen + n + 1))})


def word_updates(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with the word's count so far (``append`` mode)."""
    return stream_words(lines).groupBy("word").applyInPandasWithState(
        _occurrences, "word string, running_count long", "count long", "append", GroupStateTimeout.NoTimeout
    )


def run_to_table(df: DataFrame, output_dir: str, checkpoint: str, mode: str, trigger: dict | None = None):
    """Write a streaming result under ``output_dir``, committed per
    micro-batch (read it with :func:`rivulet.sinks.batches.read_batches`);
    ``trigger`` defaults to every 2 seconds."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_stateful(df.sparkSession, writer.trigger(**(trigger or {"processingTime": "2 seconds"})))
