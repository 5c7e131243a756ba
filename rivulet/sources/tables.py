"""Declared schemas and readers for the event tables the jobs consume.

Every reader takes the folder holding the tables as an argument and reads
``<folder>/<name>.parquet`` with an explicit schema, so that column types never
depend on inference and the scan prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("loc", T.StringType()),
        T.StructField("feed", T.StringType()),
    ]
)

SENSOR_MESSAGES = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

KEYED_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("running_count", T.LongType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("bag", T.ArrayType(T.IntegerType())),
    ]
)

COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("bag", T.ArrayType(T.StringType())),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

QUOTE_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

BID_HISTORY = TEXT_LINES

BUYERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("proc_time", T.TimestampType()),
    ]
)

NESTED_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("a", T.StructType([T.StructField("np", T.IntegerType())])),
    ]
)

SNAPSHOT_FILES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("record_count", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "sensor_messages": SENSOR_MESSAGES,
    "keyed_events": KEYED_EVENTS,
    "commands": COMMANDS,
    "text_lines": TEXT_LINES,
    "quote_messages": QUOTE_MESSAGES,
    "bid_history": BID_HISTORY,
    "buyers": BUYERS,
    "shop_orders": SHOP_ORDERS,
    "nested_rows": NESTED_ROWS,
    "nested_lookup": NESTED_ROWS,
    "snapshot_files": SNAPSHOT_FILES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; declared schema when the table is one of ours."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a folder of Parquet files holding one of our tables.

    ``path`` is a directory; new files dropped into it become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_any(spark: SparkSession, name_or_path: str, fmt: str | None = None) -> DataFrame:
    """A catalog table by name (``fmt`` None), or files of any format by path
    (``parquet``, ``iceberg`` and others whose connector is installed)."""
    if fmt is None:
        return spark.table(name_or_path)
    return spark.read.format(fmt).load(name_or_path)


def register(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` available to SQL as a temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return df


def stream_stored(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one stored table, from its first file on.

    A table may be a single file; the file source takes one only where a pattern names it.
    """
    return stream_table(spark, table_path(base_dir, name).removesuffix("t") + "[t]", name, max_files_per_trigger)
