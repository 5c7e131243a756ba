"""Sinks: CSV messages for topics, upsert-log messages, rolled CSV files,
alert lines and the discard sink.

Topic writers produce DataFrames in the message shape (``msg_key``,
``value``).  ``append_messages`` writes them to Spark's Kafka sink when the
format is ``kafka``, or appends them to a folder standing in for the topic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text form of timestamps in CSV values: two fractional digits.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SS"
CSV_OPTIONS = {"timestampNTZFormat": CSV_TIME_FORMAT, "timestampFormat": CSV_TIME_FORMAT}


def csv_value(cols: Sequence[str]):
    """One CSV line of ``cols``, as a column expression."""
    return F.to_csv(F.struct(*[F.col(c) for c in cols]), CSV_OPTIONS)


def plain_number(value):
    """A double as decimal text without an exponent, where 18 digits after the point
    hold it exactly enough to read back the same double; else as Spark writes it."""
    text = F.regexp_replace(value.cast("string").try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.try_cast("double") == value, text).otherwise(value.cast("string"))


def _plain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: plain_number(F.col(c)) for c in cols if df.schema[c].dataType.typeName() == "double"})


def csv_messages(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows as keyless CSV message values."""
    return _plain(df, cols).select(csv_value(cols).alias("value"))


def upsert_messages(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Upsert-log messages: a CSV key of ``keys`` and a CSV value of ``cols``
    that repeats the key fields."""
    return _plain(df, [*keys, *cols]).select(csv_value(keys).alias("msg_key"), csv_value(cols).alias("value"))


def append_messages(df: DataFrame, fmt: str, target: str, options: Mapping[str, str] | None = None) -> None:
    """Append messages to a Kafka topic (``fmt='kafka'``, ``target`` the topic)
    or to a folder of files standing in for it."""
    if fmt == "kafka":
        out = df.withColumnRenamed("msg_key", "key") if "msg_key" in df.columns else df
        out.write.format("kafka").options(**(options or {})).option("topic", target).save()
    else:
        df.write.mode("append").format(fmt).options(**(options or {})).save(target)


def write_csv_rolled(df: DataFrame, path: str, target_bytes: int = 124_000) -> int:
    """Write ``df`` as header-less CSV files that roll over near ``target_bytes``.

    The rows-per-file limit comes from the mean line width (one aggregate
    pass), so file sizes are approximate.  Returns that limit.
    """
    width = df.select(F.avg(F.length(csv_value(df.columns)) + 1).alias("w")).first()["w"] or 1.0
    per_file = max(1, int(target_bytes // width))
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", per_file).csv(path)
    return per_file


def read_csv_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back header-less CSV files written by :func:`write_csv_rolled`."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def alert_lines(alerts: DataFrame, key: str = "account_id") -> DataFrame:
    """One log line per alert naming the account."""
    return alerts.select(F.format_string("Alert(%d)", F.col(key)).alias("value"))


def discard(df: DataFrame) -> None:
    """Run the whole plan and drop its output (``noop`` sink)."""
    df.write.format("noop").mode("overwrite").save()


def to_console(df: DataFrame, rows: int = 20, checkpoint: str | None = None, mode: str = "append"):
    """Print a batch result, or start printing each micro-batch of a stream
    (returns the started query)."""
    if not df.isStreaming:
        df.show(rows, truncate=False)
        return None
    writer = df.writeStream.format("console").outputMode(mode).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
