"""The fraud detector as a Structured Streaming job with per-account state.

The state is a keyed table inside the job's checkpoint (:mod:`rivulet.sinks.keyed_tables`).
Per account it holds:

* the latest transaction, which the account's next one is judged by, so alerts do not
  depend on how rows fall into micro-batches;
* ``timer_ms``, set while the latest amount is small.  The flag is pending until any
  account's clock (``newest_ms``) reaches the timer;
* ``small``: the account's last small transaction.

A micro-batch is judged by the same spread scan as a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.operators.fraud import detect_fraud
from rivulet.sinks.batches import write_batch
from rivulet.sinks.keyed_tables import read_keyed, upsert
from rivulet.sinks.writers import alert_lines
from rivulet.streaming.jobs import run_batches

ALERT_SCHEMA = "seq long, account_id long, ts_ms long, amount double, prev_seq long"
_ALERT_COLUMNS = ["seq", "account_id", "ts_ms", "amount", "prev_seq"]


WALL_CLOCK_STATE = "pending boolean, last_is_small boolean, small_seq long, small_clock long"


def _wall_clock_detector(small: float, large: float, within: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending, last_is_small, s_seq, s_clock = state.get if state.exists else (False, False, None, None)
        if state.hasTimedOut:
            # A minute of processing time passed since the last small amount.
            state.update((False, last_is_small, s_seq, s_clock))
            yield pd.DataFrame(columns=_ALERT_COLUMNS)
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        alerts = []
        account = int(key[0])
        for seq, ts, amount, clock in zip(rows["seq"], rows["ts_ms"], rows["amount"], rows["clock"]):
            if pending and last_is_small and amount > large and clock - s_clock < within:
                alerts.append((int(seq), account, int(ts), float(amount), s_seq))
            if amount < small:
                pending, last_is_small, s_seq, s_clock = True, True, int(seq), int(clock)
            else:
                pending, last_is_small = False, False
        state.update((pending, last_is_small, s_seq, s_clock))
        if pending:
            state.setTimeoutDuration(within)
        yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS)

    return step


def fraud_alert_stream_wall_clock(
    transactions: DataFrame, small: float = 1.0, large: float = 500.0, within_ms: int = 60_000
) -> DataFrame:
    """Alerts of a transaction stream with the time limit on the processing
    wall clock: each micro-batch's rows carry the batch's processing time, and
    a processing-time timer clears the pending flag a minute after the last
    small amount (``append`` mode)."""
    clocked = transactions.select("seq", "account_id", "ts_ms", "amount").withColumn(
        "clock", F.unix_millis(F.current_timestamp())
    )
    return clocked.groupBy("account_id").applyInPandasWithState(
        _wall_clock_detector(small, large, within_ms),
        ALERT_SCHEMA,
        WALL_CLOCK_STATE,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def run_fraud_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint: str,
    small: float = 1.0,
    large: float = 500.0,
    within_ms: int = 60_000,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the streaming fraud job over a folder of transaction Parquet files.

    Each micro-batch writes its alerts under ``<output_dir>/alerts`` and one
    ``Alert(<account>)`` line per alert under ``<output_dir>/alert_lines``,
    committed per batch (:mod:`rivulet.sinks.batches`), so restarts neither
    lose nor repeat alerts.  ``trigger``
    defaults to ``availableNow``.  Returns the started query.
    """
    from rivulet.sources.tables import stream_table

    source = stream_table(spark, input_dir, "transactions", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        def merge(held: DataFrame | None, new: DataFrame) -> DataFrame:
            row = F.struct("seq", "ts_ms", "amount", "loc")
            rows = new.select("account_id", "seq", "ts_ms", "amount", "loc", F.col("ts_ms").alias("newest_ms"),
                              F.when(F.col("amount") < small, row).alias("small"), F.lit(True).alias("new"))
            if held is not None:
                rows = rows.unionByName(held.drop("timer_ms").withColumn("new", F.lit(False)))
            alerts = detect_fraud(rows, small=small, large=large, within=within_ms).where("new").select(*_ALERT_COLUMNS)
            written = spark.read.schema(alerts.schema).parquet(write_batch(alerts, f"{output_dir}/alerts", batch_id))
            write_batch(alert_lines(written), f"{output_dir}/alert_lines", batch_id, fmt="text")
            state = rows.groupBy("account_id").agg(
                F.max(row).alias("last"), F.max("small").alias("small"), F.max("newest_ms").alias("newest_ms")
            )
            timer = F.when(F.col("last.amount") < small, F.col("last.ts_ms") + within_ms)
            return state.select("account_id", "last.*", "small", "newest_ms", timer.alias("timer_ms"))

        upsert(batch.where(F.col("account_id").isNotNull()), batch_id, f"{checkpoint}/accounts", ["account_id"], merge)

    return run_batches(source, checkpoint, apply, trigger)


def read_fraud_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The detector's saved state, read from the job's checkpoint: a row for each account that ever had a small amount."""
    accounts = read_keyed(spark, f"{checkpoint}/accounts")
    newest = accounts.agg(F.max("newest_ms").alias("clock"))
    flag = F.coalesce(F.col("clock") < F.col("timer_ms"), F.lit(False))
    return accounts.where(F.col("small").isNotNull()).crossJoin(F.broadcast(newest)).select(
        "account_id",
        flag.alias("flag"),
        F.when(flag, F.col("timer_ms")).alias("timer_ms"),
        F.col("small.seq").alias("last_small_seq"),
        F.col("small.ts_ms").alias("last_small_ts_ms"),
        F.col("small.amount").alias("last_small_amount"),
        F.col("small.loc").alias("last_small_loc"),
    )
