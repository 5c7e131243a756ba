"""Shared pieces of the stateful streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Column metadata key Spark uses to mark the watermarked event-time column.
WATERMARK_DELAY_KEY = "spark.watermarkDelayMs"
# A time no input row is ever behind, and still inside pandas' timestamp range.
NEVER_LATE = "2262-01-01 00:00:00"
# State partitions of a new query for each core.
STATE_PER_CORE = 2
_PARTITIONS = "spark.sql.shuffle.partitions"


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps state, with no more state partitions than its cores can use.

    Each micro-batch opens and commits the state of every partition, also where no row
    came in, so with many more partitions than cores a batch mostly waits for that.  The
    checkpoint keeps the number a query began with; the session keeps its own setting.
    """
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(min(int(before), STATE_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTITIONS, before)


def timers_only_watermark(df: DataFrame, ts_ms: str, delay_ms: int = 0) -> DataFrame:
    """Track a watermark on ``ts_ms`` for event-time timers without letting the
    next stateful step drop any input row as late.

    The watermark is measured on the real event time; the column the stateful
    step then sees carries the watermark marker but a time no row is behind.
    """
    return (
        df.withColumn("__event_time", F.timestamp_millis(ts_ms))
        .withWatermark("__event_time", f"{delay_ms} milliseconds")
        .withColumn("__event_time", F.lit(NEVER_LATE).cast("timestamp"))
        .withMetadata("__event_time", {WATERMARK_DELAY_KEY: delay_ms})
    )


def merge_sources(*streams: DataFrame, ignore_idle: bool = True) -> DataFrame:
    """Union streams that each carry their own watermark.

    Spark keeps one watermark per input and, by default, lets the slowest hold
    the merged one back.  With ``ignore_idle`` the merged watermark follows the
    fastest input instead (``multipleWatermarkPolicy=max``), so a silent input
    no longer holds time back; rows of a lagging input may then arrive late.
    Partitions within one input never hold its watermark back.
    """
    spark = streams[0].sparkSession
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max" if ignore_idle else "min")
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    return merged
