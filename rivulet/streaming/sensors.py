"""The sensor roll-up as a Structured Streaming job.

Event time comes from ``ts_ms`` with 250 ms of allowed disorder.  Spark keeps
one watermark for the whole input (newest event time minus the delay), so idle
partitions never hold it back.  Each message is assigned its 1-second window
first; deduplication of re-delivered copies and the window totals are both
keyed by that window, so a message is late only when its window has closed.
Invalid payloads advance event time like any message and are counted as an
observed metric.  Closed location windows fan out to a discard sink and to the
area roll-up, once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payloads import decode_measurement
from rivulet.plans.sensors import LAG_SAMPLES, area_totals
from rivulet.sinks.batches import read_latest, write_batch
from rivulet.sinks.writers import discard
from rivulet.sources.tables import stream_table
from rivulet.streaming.state import start_stateful

METRICS = "sensor_payloads"
LAG_METRICS = "window_emit_lag"
LAG_ACCURACY = 10_000


def location_window_stream(log: DataFrame, delay: str = "250 milliseconds", size: str = "1 second") -> DataFrame:
    """Per location and event-time window, count and sum of valid values,
    emitted once the window closes (``append`` mode)."""
    timed = (
        log.withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", delay)
        .withColumn("window", F.window("event_time", size))
    )
    distinct = timed.dropDuplicates(["partition", "offset", "window"])
    # Expanding a one-element array materialises the decoded struct, so the
    # payload is parsed once for the metric, the filter and the totals.
    decoded = distinct.select(
        F.inline(F.array(F.struct("window", decode_measurement(F.col("payload")).alias("__m"))))
    )
    observed = decoded.observe(
        METRICS,
        F.count_if(~F.col("__m")["valid"]).alias("invalid_messages"),
        F.count(F.lit(1)).alias("messages"),
    )
    valid = observed.where(F.col("__m")["valid"])
    totals = valid.groupBy("window", F.col("__m")["location"].alias("location")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("__m")["value"]).alias("total")
    )
    closed = totals.select(
        F.unix_millis(F.col("window")["start"]).alias("window_start"),
        F.unix_millis(F.col("window")["end"]).alias("window_end"),
        "location",
        "events",
        "total",
    )
    # Wall-clock delay between a window's end and its emission, per micro-batch.
    lag = F.unix_millis(F.current_timestamp()) - F.col("window_end")
    return closed.observe(
        LAG_METRICS,
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx(lag, [0.5, 0.9, 0.99], LAG_ACCURACY).alias("lag_ms_p50_p90_p99"),
        F.max(lag).alias("lag_ms_max"),
    )


def record_emit_lag(closed: DataFrame, root: str, batch_id: int, samples: int = LAG_SAMPLES) -> None:
    """Keep the emit lags of the last ``samples`` windows (a bounded table,
    versioned per batch) and commit their distribution for this batch."""
    spark = closed.sparkSession
    fresh = closed.select("window_end").distinct().select(
        "window_end", (F.unix_millis(F.current_timestamp()) - F.col("window_end")).alias("lag_ms")
    )
    kept = read_latest(spark, f"{root}/samples", before=batch_id)
    pool = fresh if kept is None else kept.unionByName(fresh)
    recent = pool.orderBy(F.col("window_end").desc()).limit(samples)
    path = write_batch(recent, f"{root}/samples", batch_id)
    window = spark.read.parquet(path)
    summary = window.agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile("lag_ms", 0.5).alias("p50_lag_ms"),
        F.percentile("lag_ms", 0.9).alias("p90_lag_ms"),
        F.percentile("lag_ms", 0.99).alias("p99_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    write_batch(summary, f"{root}/summary", batch_id)


def run_sensor_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    delay: str = "250 milliseconds",
):
    """Start the sensor job over a folder of message-log Parquet files.

    Per micro-batch, the closed location windows are written to the discard
    sink and rolled up into areas under ``<output_dir>/areas``, committed per
    batch, and the emit-lag distribution over the last 10,000 windows is
    updated under ``<output_dir>/lag``.  ``trigger`` defaults to a 5-second
    processing time, which is also the checkpoint interval.
    """
    locations = location_window_stream(stream_table(spark, input_dir, "sensor_messages", max_files_per_trigger), delay)

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            discard(batch)
            write_batch(area_totals(batch), f"{output_dir}/areas", batch_id)
            record_emit_lag(batch, f"{output_dir}/lag", batch_id)
        finally:
            batch.unpersist()

    writer = locations.writeStream.outputMode("append").foreachBatch(fan_out).option("checkpointLocation", checkpoint)
    return start_stateful(spark, writer.trigger(**(trigger or {"processingTime": "5 seconds"})))


def run_quarantine_job(
    spark: SparkSession,
    input_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start a query that sets invalid messages aside with their partition,
    offset, record time and raw payload, committed per micro-batch."""
    log = stream_table(spark, input_dir, "sensor_messages")
    bad = log.where(~decode_measurement(F.col("payload"))["valid"]).select("partition", "offset", "ts_ms", "payload")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, quarantine_dir, batch_id)

    writer = bad.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
