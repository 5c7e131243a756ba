"""Exactly-once output of micro-batches without deleting anything.

Each attempt at writing a micro-batch goes to its own new folder
``<root>/batch=<id>/attempt=<uuid>``; once the write has finished, the attempt
is recorded in the commit log ``<root>/commits``.  Readers take one logged
attempt per batch id.  A batch replayed after a restart is written again as a
new attempt; since a replay recomputes the same rows, any logged attempt of a
batch is the batch.  A write cut short is never logged, so it is never read.

The log also names the stream.  One that starts anew, on a fresh checkpoint, numbers its
batches from 0 again; it is refused where another stream's output lies.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "commits"
COMMIT = "batch long, attempt string, stream string"


def _stream_of(spark: SparkSession) -> str | None:
    """The id of the stream whose micro-batch is being handled; its checkpoint keeps it over restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def few_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """``rows`` in one partition.  They travel in the plan, so no Python worker has to start for them."""
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log, or ``None`` before the first commit."""
    try:
        return spark.read.schema(COMMIT).json(f"{root}/{COMMITS}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write ``df`` as a new attempt of batch ``batch_id`` and log it; returns its folder."""
    spark, attempt = df.sparkSession, uuid.uuid4().hex
    stream, log = _stream_of(spark), _log(spark, root)
    if stream and log is not None and not log.where(F.col("stream") != stream).isEmpty():
        raise ValueError(f"{root} holds the output of another stream; use a new folder or that stream's checkpoint")
    path = f"{root}/batch={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").format(fmt).save(path)
    line = {"batch": batch_id, "attempt": attempt, "stream": stream}
    few_rows(spark, [line], COMMIT).write.mode("append").json(f"{root}/{COMMITS}")
    return path


def committed_paths(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """One committed folder per batch id (below ``before`` when given)."""
    log = _log(spark, root)
    if log is None:
        return {}
    if before is not None:
        log = log.where(F.col("batch") < F.lit(before))
    chosen = log.groupBy("batch").agg(F.max("attempt").alias("attempt")).collect()
    return {r["batch"]: f"{root}/batch={r['batch']}/attempt={r['attempt']}" for r in chosen}


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All committed batches as one DataFrame, with a ``batch`` column."""
    paths = committed_paths(spark, root)
    if not paths:
        raise FileNotFoundError(f"no committed batches under {root}")
    data = spark.read.format(fmt).load([paths[b] for b in sorted(paths)])
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/", 1).cast("long")
    return data.withColumn("batch", batch)


def read_latest(spark: SparkSession, root: str, before: int | None = None, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed batch (below ``before`` when given), or ``None``."""
    paths = committed_paths(spark, root, before)
    if not paths:
        return None
    return spark.read.format(fmt).load(paths[max(paths)])
