"""Replay a table as a stream: lay its rows out as files in arrival order.

A file-source stream takes files in the order they appear.  The table is cut
into consecutive ranges of its arrival column; :func:`arrival_ranges` gives
the ranges, :func:`replay_in_order` writes them one after another.  Two ways
to feed a streaming job:

* Write every range, then run the job with ``maxFilesPerTrigger=1`` over
  ``replay_in_order(..., one_file_per_range=True)``: each file is one micro-batch.
  One task writes each range, so this suits small tables (tests).
* Write a range with all tasks, run the job to the end of its input
  (``availableNow``), and repeat with the next range on the same checkpoint
  (:func:`run_range_by_range`): each range becomes the input of one restart.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_ranges(df: DataFrame, order: str, parts: int) -> list[DataFrame]:
    """``df`` cut into ``parts`` consecutive ranges of ``order``, oldest first.

    Boundaries come from approximate quantiles (a list of ``parts - 1``
    numbers on the driver).
    """
    probs = [i / parts for i in range(1, parts)]
    bounds = df.approxQuantile(order, probs, 0.001) if probs else []
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col(order) > F.lit(lo))
        if hi is not None:
            part = part.where(F.col(order) <= F.lit(hi))
        out.append(part)
    return out


def replay_in_order(df: DataFrame, order: str, files: int, path: str, fmt: str = "parquet",
                    one_file_per_range: bool = True) -> None:
    """Write ``df`` to ``path`` as ``files`` consecutive ranges of ``order``,
    oldest first, each range by its own job so file times follow arrival
    order.  With ``one_file_per_range`` a single task writes each range."""
    for part in arrival_ranges(df, order, files):
        if one_file_per_range:
            part = part.coalesce(1)
        part.write.mode("append").format(fmt).save(path)
        time.sleep(0.05)


def run_range_by_range(df: DataFrame, order: str, parts: int, path: str, start, fmt: str = "parquet",
                       timeout_s: int = 3600) -> None:
    """Feed a streaming job one arrival range at a time.

    For each range: append it to ``path`` with all tasks, then call
    ``start()``, which must start the job over ``path`` with an
    ``availableNow`` trigger on a fixed checkpoint, and wait for it to finish.
    Every range after the first is taken up by a restart from the checkpoint.
    """
    for part in arrival_ranges(df, order, parts):
        part.write.mode("append").format(fmt).save(path)
        query = start()
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError("a replayed range was not finished in time")
        if query.exception() is not None:
            raise query.exception()
