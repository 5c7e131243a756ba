"""Jobs that depend on the processing clock, with clocks that the tests set."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.plans import sensors, transactions
from rivulet.sinks.batches import read_batches
from rivulet.sinks.keyed_tables import read_keyed
from rivulet.sources.tables import TRANSACTIONS, stream_table
from rivulet.streaming.jobs import run_wall_clock_job

# Made-up transactions: account 1 has its pair within a minute, account 2 has it later.
ROWS = [
    [(1, 1, 0, 0.5, "x", "a"), (2, 2, 0, 0.5, "x", "a")],
    [(3, 1, 900_000, 600.0, "x", "a")],
    [(4, 2, 1, 600.0, "x", "a"), (5, 1, 2, 7.0, "x", "b")],
]
TIMES = [1_000, 60_999, 61_000]


def test_stream_goes_by_the_clock_it_is_given(spark, tmp_path):
    times = iter(TIMES)
    for rows in ROWS:  # each is taken up by a restart
        spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        tx = stream_table(spark, f"{tmp_path}/in", "transactions")
        run_wall_clock_job(tx, str(tmp_path), f"{tmp_path}/ck", clock=lambda: next(times)).awaitTermination()
    assert [(r["seq"], r["prev_seq"]) for r in read_batches(spark, f"{tmp_path}/alerts").collect()] == [(3, 1)]
    largest = read_keyed(spark, f"{tmp_path}/largest").select("account_id", "window_start_ms", "seq").collect()
    assert sorted(map(tuple, largest)) == [(1, 0, 1), (1, 60_000, 3), (2, 0, 2), (2, 60_000, 4)]


def test_batch_goes_by_the_clock_it_is_given(spark, tmp_path):
    rows = [r for part in ROWS for r in part]
    spark.createDataFrame(rows, TRANSACTIONS).write.parquet(f"{tmp_path}/transactions.parquet")
    at = F.create_map(*[F.lit(x) for part, t in zip(ROWS, TIMES) for r in part for x in (r[0], t)])
    clock = lambda tx: tx.withColumn("proc_ms", at[F.col("seq").cast("int")].cast("long"))
    alerts = transactions.fraud_alerts_wall_clock(spark, str(tmp_path), clock)
    assert [(r["seq"], r["prev_seq"]) for r in alerts.collect()] == [(3, 1)]
    largest = transactions.largest_transaction_wall_clock(spark, str(tmp_path), clock).select("account_id", "window_start_ms", "seq")
    assert sorted(map(tuple, largest.collect())) == [(1, 0, 1), (1, 60_000, 3), (2, 0, 2), (2, 60_000, 4)]


def test_arrival_clock_never_goes_back(spark, odd_dir):
    rows = transactions.fraud_alerts_wall_clock(spark, odd_dir, transactions.arrival_clock).collect()
    assert rows and all(r["proc_ms"] >= r["ts_ms"] for r in rows)


def test_windows_are_emitted_by_the_first_later_message(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/sensor_messages.parquet")
    times = sorted({r["ts_ms"] for r in log.collect()})
    ends = {r["window_end"] for r in sensors.location_window_totals(spark, small_dir).select("window_end").collect()}
    lags = [t - e for e in sorted(ends) for t in [next((t for t in times if t - 250 >= e), None)] if t is not None][-10_000:]
    row = sensors.window_emit_lag(spark, small_dir).first()
    assert (row["windows"], row["min_lag_ms"], row["max_lag_ms"]) == (len(lags), min(lags), max(lags)) and min(lags) >= 250
