"""Jobs that exist only as streams, run over a stored table.

The table is replayed in arrival order, one range at a time: each range is
appended to the job's input folder with all tasks, and the streaming job is
(re)started on the same checkpoint to take it up (``availableNow``).  So every
run also exercises restart from the checkpoint.  The result is read back from
what the job committed.  All files go to a fresh folder below the session's
shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.merges import keep_last
from rivulet.operators.ordered import Prefix, keyed_prefix
from rivulet.plans import quotes
from rivulet.plans import sensors as sensors_sql
from rivulet.plans.quotes import upsert_log_current
from rivulet.session import new_run_dir
from rivulet.sinks.batches import read_batches
from rivulet.sinks.keyed_tables import read_keyed
from rivulet.sources.replay import run_range_by_range
from rivulet.functions.csvparse import parse_fields
from rivulet.functions.payloads import decode_measurement
from rivulet.sources.tables import read_table, stream_stored, stream_table
from rivulet.sources.topics import BID_FIELDS, QUOTE_FIELDS
from rivulet.streaming import fraud, jobs, running, sensors, trailing, upserts, windows
from rivulet.streaming.text import run_to_table

RANGES = 4
AROUND_MS = 600_000
ONCE = {"availableNow": True}


def fraud_detector_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming fraud job over all transactions and read each
    account's detector state back from the job's checkpoint."""
    run = new_run_dir(spark, "fraud")
    tx = read_table(spark, tables_dir, "transactions")
    run_range_by_range(
        tx, "seq", RANGES, f"{run}/input",
        lambda: fraud.run_fraud_job(spark, f"{run}/input", f"{run}/output", f"{run}/checkpoint", trigger=ONCE),
    )
    return fraud.read_fraud_state(spark, f"{run}/checkpoint").where(F.col("last_small_seq").isNotNull())


def sensor_rollup_with_late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming sensor roll-up over the message log replayed in arrival
    order: window totals omit messages whose window had already closed under
    the merged watermark of all partitions."""
    run = new_run_dir(spark, "sensors")
    log = read_table(spark, tables_dir, "sensor_messages")
    # A message arrives when its partition's clock reaches it: the partition's
    # newest record time up to its offset.
    arrival = keyed_prefix(log, ["partition"], "offset", [Prefix("arrival_ms", "max", F.col("ts_ms"))]).persist()
    try:
        run_range_by_range(
            arrival, "arrival_ms", RANGES, f"{run}/input",
            lambda: sensors.run_sensor_job(spark, f"{run}/input", f"{run}/output", f"{run}/checkpoint", trigger=ONCE),
        )
    finally:
        arrival.unpersist()
    return read_batches(spark, f"{run}/output/areas").drop("batch")


def _replayed_to_table(spark: SparkSession, table: DataFrame, name: str, run: str, build) -> DataFrame:
    def start():
        return run_to_table(build(stream_table(spark, f"{run}/input", name)), f"{run}/output",
                            f"{run}/checkpoint", "append", ONCE)

    run_range_by_range(table, "seq", RANGES, f"{run}/input", start)
    return read_batches(spark, f"{run}/output").drop("batch")


def trailing_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing count run as a stream with eviction below the watermark
    minus 10 s, over keyed events replayed in arrival order."""
    run = new_run_dir(spark, "trailing")
    events = read_table(spark, tables_dir, "keyed_events")
    return _replayed_to_table(spark, events, "keyed_events", run, trailing.trailing_count_stream)


def running_amount_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account running totals computed by the streaming job over the
    transactions replayed in arrival order; each row is emitted once."""
    run = new_run_dir(spark, "running")
    tx = read_table(spark, tables_dir, "transactions")
    run_range_by_range(
        tx, "seq", RANGES, f"{run}/input",
        lambda: running.run_running_totals(stream_table(spark, f"{run}/input", "transactions"), f"{run}/output",
                                           f"{run}/checkpoint", ONCE),
    )
    return read_batches(spark, f"{run}/output/rows").drop("batch")


def connected_pair_sum_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two transaction feeds read as two streams and connected, with the
    per-account pairing slot kept in state across micro-batches."""
    run = new_run_dir(spark, "pairs")
    tx = read_table(spark, tables_dir, "transactions")

    def start():
        feeds = [stream_table(spark, f"{run}/input", "transactions").where(F.col("feed") == feed) for feed in ("a", "b")]
        return running.run_pair_sums(feeds, f"{run}/output", f"{run}/checkpoint", ONCE)

    run_range_by_range(tx, "seq", RANGES, f"{run}/input", start)
    return read_batches(spark, f"{run}/output/rows").drop("batch")


def accumulate_quote_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quotes topic streamed from its earliest offset onto the totals
    stored in the upsert log; the newest table version is the result, and the
    changed totals are appended to the log as upsert messages."""
    run = new_run_dir(spark, "quote-totals")
    quotes = read_table(spark, tables_dir, "quote_messages").where(F.col("topic") == "quotes")
    stored = upsert_log_current(spark, tables_dir)
    run_range_by_range(
        quotes, "ts_ms", RANGES, f"{run}/input",
        lambda: upserts.run_quote_totals_job(spark, f"{run}/input", stored, f"{run}/table", f"{run}/log",
                                             f"{run}/checkpoint", ONCE),
    )
    return read_keyed(spark, f"{run}/table")


def sales_by_country_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events streamed into an upsert table of totals per country,
    joined to the current buyers; the newest table version is the result."""
    run = new_run_dir(spark, "sales")
    orders = read_table(spark, tables_dir, "shop_orders")
    buyers = keep_last(read_table(spark, tables_dir, "buyers"), ["id"], "seq")
    run_range_by_range(
        orders, "seq", RANGES, f"{run}/input",
        lambda: upserts.run_sales_by_country_job(spark, f"{run}/input", buyers, f"{run}/table",
                                                 f"{run}/checkpoint", ONCE),
    )
    return read_keyed(spark, f"{run}/table")


def fraud_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the streaming fraud job over all transactions, read back from
    the alert sink it committed; equal to the batch rule however the rows fall
    into micro-batches and restarts."""
    run = new_run_dir(spark, "fraud-alerts")
    tx = read_table(spark, tables_dir, "transactions")
    run_range_by_range(
        tx, "seq", RANGES, f"{run}/input",
        lambda: fraud.run_fraud_job(spark, f"{run}/input", f"{run}/output", f"{run}/checkpoint", trigger=ONCE),
    )
    return read_batches(spark, f"{run}/output/alerts").select("seq", "account_id", "ts_ms", "amount", "prev_seq")


def running_average_job_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running-average job as a stream over the transactions replayed range
    by range: damped averages in per-account state, the halving average folded
    across micro-batches from each batch's committed last value."""
    run = new_run_dir(spark, "running-average")
    tx = read_table(spark, tables_dir, "transactions")
    run_range_by_range(
        tx, "seq", RANGES, f"{run}/input",
        lambda: running.run_running_average_job(spark, f"{run}/input", f"{run}/output", f"{run}/checkpoint",
                                                trigger=ONCE),
    )
    return read_batches(spark, f"{run}/output/rows").select(
        "seq", "copy", "account_id", "amount", "damped_avg", "halving_avg"
    )


def sliding_updates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-event sliding updates as a stream over keyed events replayed
    range by range, with a 1,000 s watermark; late events are judged against
    the watermark of the micro-batch they arrive in, and windows the final
    watermark has passed get their closing row."""
    run = new_run_dir(spark, "sliding")
    events = read_table(spark, tables_dir, "keyed_events")
    return _replayed_to_table(spark, events, "keyed_events", run, windows.sliding_update_stream)


def largest_transaction_per_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest transaction per account and 5-second window as a stream over
    the transactions replayed range by range, emitted as windows close under a
    watermark one hour behind the newest transaction."""
    run = new_run_dir(spark, "largest")
    tx = read_table(spark, tables_dir, "transactions")
    return _replayed_to_table(
        spark, tx, "transactions", run, lambda s: windows.largest_per_window_stream(s, delay="1 hour")
    )


def orders_with_buyer_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order event, read as a stream, with the buyer's details as they stood when it arrived."""
    run = new_run_dir(spark, "orders-with-buyer")
    orders, buyers = stream_stored(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "buyers")
    jobs.run_orders_with_buyer(orders, buyers, f"{run}/orders", f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, f"{run}/orders").drop("batch")


def upsert_log_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed totals topic, read as a stream, as a change log with the totals before and after each change."""
    run = new_run_dir(spark, "log-changes")
    log = stream_stored(spark, tables_dir, "quote_messages").where(F.col("topic") == "quote_totals")
    jobs.run_log_changes(log, run, f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, f"{run}/changes").drop("batch")


def events_around_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events came in the ten minutes before and after each command; both are read as streams."""
    run = new_run_dir(spark, "around-commands")
    commands, events = (stream_stored(spark, tables_dir, name) for name in ("commands", "keyed_events"))
    jobs.run_counts_around(commands, events, AROUND_MS, run, f"{run}/checkpoint").awaitTermination()
    counts = read_keyed(spark, f"{run}/counts")
    return counts.select("seq", "ts_ms", "bag", F.col("before").alias("events_before"), F.col("after").alias("events_after"))


def buyer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table of buyers with validity ranges, kept up to date by a stream of their rows."""
    run = new_run_dir(spark, "buyer-history")
    jobs.run_buyer_history(stream_stored(spark, tables_dir, "buyers"), f"{run}/history", f"{run}/checkpoint").awaitTermination()
    return read_keyed(spark, f"{run}/history")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that the quote, bid and sensor jobs reject, raw and with its origin.

    The inputs are read as streams, and the records that parse flow on beside the
    rejected ones.  Copies that were delivered again are equal rows here, so they count once.
    """
    run = new_run_dir(spark, "rejected")
    log = stream_stored(spark, tables_dir, "quote_messages")
    place, line = F.concat_ws(":", "partition", "offset"), F.concat_ws(":", "file_path", "line_no")
    inputs = {
        "quotes": (log.where(F.col("topic") == "quotes"), parse_fields(F.col("value"), QUOTE_FIELDS).isNotNull(), place, F.col("value")),
        "bids": (log.where(F.col("topic") == "bids"), parse_fields(F.col("value"), BID_FIELDS).isNotNull(), place, F.col("value")),
        "sensors": (stream_stored(spark, tables_dir, "sensor_messages"), decode_measurement(F.col("payload"))["valid"], place, F.col("payload")),
        "history": (stream_stored(spark, tables_dir, "bid_history"), parse_fields(F.col("line"), BID_FIELDS).isNotNull(), line, F.col("line")),
    }
    queries = [jobs.run_with_rejects(*parts, f"{run}/{source}", f"{run}/{source}/checkpoint") for source, parts in inputs.items()]
    for query in queries:
        query.awaitTermination()
    found = [read_batches(spark, f"{run}/{source}/rejected").select(F.lit(source).alias("source"), "origin", "raw") for source in inputs]
    return reduce(DataFrame.unionByName, found).distinct()


REJECTED_RECORDS_SQL = r"""
WITH q AS (SELECT DISTINCT topic, "partition", "offset", value FROM quote_messages WHERE topic IN ('quotes', 'bids')),
g AS (SELECT 'quotes' AS topic, "partition", "offset" FROM (""" + quotes.PARSE_QUOTE_MESSAGES_SQL + """)
      UNION ALL SELECT CASE phase WHEN 'live' THEN 'bids' ELSE phase END, CAST(string_split(origin, ':')[1] AS INT), CAST(string_split(origin, ':')[2] AS BIGINT)
      FROM (""" + quotes.BACKFILL_THEN_LIVE_SQL + """) WHERE phase = 'live'),
h AS (SELECT origin FROM (""" + quotes.BACKFILL_THEN_LIVE_SQL + """) WHERE phase = 'history')
SELECT topic AS source, "partition" || ':' || "offset" AS origin, encode(value) AS raw FROM q ANTI JOIN g USING (topic, "partition", "offset")
UNION ALL SELECT 'history', file_path || ':' || line_no, encode(line) FROM bid_history WHERE file_path || ':' || line_no NOT IN (SELECT origin FROM h)
UNION ALL SELECT 'sensors', m."partition" || ':' || m."offset", payload FROM (SELECT DISTINCT "partition", "offset", payload FROM sensor_messages) m
ANTI JOIN (""" + sensors_sql.DECODE_SENSOR_PAYLOADS_SQL + """) d ON m."partition" = d."partition" AND m."offset" = d."offset"
"""
