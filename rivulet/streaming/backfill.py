"""Backfill from history files, then switch to the live topic.

Two queries write into one sink: the first reads every history file (CSV
lines) to the end with ``availableNow`` and must finish before the second,
the live topic from ``switch_ts`` on, starts.  Nothing is deduplicated across
the two.  Lines and messages that do not parse go to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.csvparse import parse_fields
from rivulet.sinks.batches import read_batches, write_batch
from rivulet.sources.files import watch_numbered_lines
from rivulet.sources.tables import stream_table
from rivulet.sources.topics import BID_FIELDS, first_deliveries


def _sink(output_dir: str, quarantine_dir: str, phase: str, origin_cols: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.where(F.col("__ok")).select(
                F.lit(phase).alias("phase"),
                F.concat_ws(":", *[F.col(c).cast("string") for c in origin_cols]).alias("origin"),
                "id", "bid_price", "order_time",
            )
            write_batch(rows, f"{output_dir}/{phase}", batch_id)
            write_batch(batch.where(~F.col("__ok")).drop("__ok"), f"{quarantine_dir}/{phase}", batch_id)
        finally:
            batch.unpersist()

    return write


def run_backfill_then_live(
    spark: SparkSession,
    history_dir: str,
    live_dir: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_root: str,
    switch_ts: int = -1,
    live_trigger: dict | None = None,
    timeout_s: int = 3600,
):
    """Run the history backfill to completion, then start the live query.

    ``live_dir`` holds message-log files; only topic ``bids`` with
    ``ts_ms > switch_ts`` is read.  Returns the live query (``live_trigger``
    defaults to ``availableNow``).
    """
    history = watch_numbered_lines(spark, history_dir)
    hist = history.withColumn("__p", parse_fields(F.col("line"), BID_FIELDS)).select(
        "file_path", "line_no", "line", F.col("__p.*"), F.col("__p").isNotNull().alias("__ok")
    )
    q = (
        hist.writeStream.foreachBatch(_sink(output_dir, quarantine_dir, "history", ["file_path", "line_no"]))
        .option("checkpointLocation", f"{checkpoint_root}/history")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(timeout_s)
    if q.isActive or q.exception() is not None:
        q.stop()
        raise RuntimeError("history backfill did not finish; the live phase was not started")

    log = stream_table(spark, live_dir, "quote_messages")
    bids = first_deliveries(log.where((F.col("topic") == "bids") & (F.col("ts_ms") > F.lit(switch_ts))))
    live = bids.withColumn("__p", parse_fields(F.col("value"), BID_FIELDS)).select(
        "partition", "offset", "value", F.col("__p.*"), F.col("__p").isNotNull().alias("__ok")
    )
    return (
        live.writeStream.foreachBatch(_sink(output_dir, quarantine_dir, "live", ["partition", "offset"]))
        .option("checkpointLocation", f"{checkpoint_root}/live")
        .trigger(**(live_trigger or {"availableNow": True}))
        .start()
    )



def read_backfill(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows written by both phases: ``phase``, ``origin``, ``id``, ``bid_price``, ``order_time``."""
    cols = ["phase", "origin", "id", "bid_price", "order_time"]
    return read_batches(spark, f"{output_dir}/history").select(*cols).unionByName(
        read_batches(spark, f"{output_dir}/live").select(*cols)
    )
