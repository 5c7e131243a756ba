"""Streaming jobs against their batch forms, including a restart part-way
through the input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from rivulet.operators import fraud, sliding
from rivulet.plans import sensors, shop, text
from rivulet.sinks.batches import read_batches
from rivulet.sinks.keyed_tables import read_keyed
from rivulet.sources.files import watch_lines
from rivulet.sources.replay import replay_in_order
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import sensors as sensor_stream
from rivulet.streaming import text as text_stream
from rivulet.streaming import trailing, upserts
from rivulet.streaming.fraud import read_fraud_state, run_fraud_job


def _run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _finish(q):
    q.awaitTermination(600)
    assert not q.isActive
    assert q.exception() is None


def test_fraud_stream_restart_matches_batch(spark, small_dir):
    run = _run_dir()
    tx = read_table(spark, small_dir, "transactions")
    bounds = tx.approxQuantile("seq", [0.5], 0.0)
    first, second = tx.where(F.col("seq") <= bounds[0]), tx.where(F.col("seq") > bounds[0])
    replay_in_order(first, "seq", 2, f"{run}/in")
    _finish(run_fraud_job(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1))
    # New files arrive while the job is down; it resumes from its checkpoint.
    replay_in_order(second, "seq", 2, f"{run}/in")
    _finish(run_fraud_job(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1))
    alerts = read_batches(spark, f"{run}/out/alerts").select("seq", "account_id", "ts_ms", "amount", "prev_seq")
    assert_same_rows(alerts.collect(), fraud.detect_fraud(tx).select(*alerts.columns).collect())
    lines = read_batches(spark, f"{run}/out/alert_lines", "text").collect()
    assert len(lines) == alerts.count()
    assert all(r["value"].startswith("Alert(") for r in lines)
    state = read_fraud_state(spark, f"{run}/ckpt")
    assert_same_rows(state.collect(), fraud.fraud_state(tx).select(*state.columns).collect())


def test_trailing_stream_without_eviction_matches_batch(spark, small_dir):
    run = _run_dir()
    events = read_table(spark, small_dir, "keyed_events")
    replay_in_order(events, "seq", 3, f"{run}/in")
    # An allowed disorder longer than the data's keeps every count retained.
    counts = trailing.trailing_count_stream(stream_table(spark, f"{run}/in", "keyed_events", 1), 10_000, 10**10)
    _finish(text_stream.run_to_table(counts, f"{run}/out", f"{run}/ckpt", "append", {"availableNow": True}))
    got = read_batches(spark, f"{run}/out").drop("batch")
    expected = sliding.trailing_count(events, "key", "seq", "ts_ms", 10_000)
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())


def test_trailing_stream_evicts_old_counts(spark):
    run = _run_dir()
    # One event per micro-batch; the last one arrives far behind the watermark.
    rows = [(1, 2, 100_000), (2, 2, 108_000), (3, 2, 300_000), (4, 2, 105_000)]
    for r in rows:
        spark.createDataFrame([r], "seq long, key long, ts_ms long").withColumn(
            "running_count", F.lit(0).cast("long")
        ).withColumn("window_start", F.lit(-1).cast("long")).withColumn(
            "bag", F.array().cast("array<int>")
        ).write.mode("append").parquet(f"{run}/in")
        # Restart for each event, so each is a micro-batch of its own.
        counts = trailing.trailing_count_stream(stream_table(spark, f"{run}/in", "keyed_events"), 10_000, 0)
        _finish(text_stream.run_to_table(counts, f"{run}/out", f"{run}/ckpt", "append", {"availableNow": True}))
    got = {r["seq"]: r["running_count"] for r in read_batches(spark, f"{run}/out").collect()}
    # In batch event 4 would also count event 1; the stream has evicted it.
    assert got == {1: 1, 2: 2, 3: 1, 4: 1}


def _write_tree(root, files):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_watched_folder_word_and_line_counts(spark):
    run = _run_dir()
    # A made-up watched folder for the test.
    files = {
        "a/notes.txt": ["Hello, world", "hello café", ""],
        "grp2/z.txt": ["İstanbul -- x"],
        "Grp1/y.txt": ["one two  two"],
        "GRP3/skip.txt": ["never counted"],
        "sub/GRPx.txt": ["never counted"],
        "_tmp/x.txt": ["never counted"],
        ".hidden.txt": ["never counted"],
    }
    _write_tree(f"{run}/watch", files)
    lines = text_stream.admitted(watch_lines(spark, f"{run}/watch"))
    _finish(text_stream.run_to_table(text_stream.word_totals(lines), f"{run}/words", f"{run}/c1", "update",
                                     {"availableNow": True}))
    _finish(text_stream.run_to_table(text_stream.line_total(lines), f"{run}/lines", f"{run}/c2", "complete",
                                     {"availableNow": True}))
    words = read_batches(spark, f"{run}/words").groupBy("word").agg(F.max("count").alias("count"))
    rows = [(p, i + 1, line) for p, ls in files.items() for i, line in enumerate(ls)]
    table = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    expected = text.word_counts(text.admitted_lines(table))
    assert_same_rows(words.collect(), expected.collect())
    assert {r["word"] for r in words.collect()} == {"hello", "world", "caf", "i", "stanbul", "x", "one", "two"}
    total = read_batches(spark, f"{run}/lines").agg(F.max("lines")).first()[0]
    assert total == text.admitted_lines(table).count() == 5


def test_word_updates_stream(spark):
    run = _run_dir()
    _write_tree(f"{run}/watch", {"a.txt": ["b a b", "b"]})
    lines = watch_lines(spark, f"{run}/watch")
    _finish(text_stream.run_to_table(text_stream.word_updates(lines), f"{run}/out", f"{run}/ckpt", "append",
                                     {"availableNow": True}))
    got = sorted(tuple(r) for r in read_batches(spark, f"{run}/out").select("word", "running_count").collect())
    assert got == [("a", 1), ("b", 1), ("b", 2), ("b", 3)]


def test_sales_by_country_stream_matches_batch(spark, small_dir):
    run = _run_dir()
    orders = read_table(spark, small_dir, "shop_orders")
    replay_in_order(orders, "seq", 3, f"{run}/in")
    buyers = shop.current_buyers(spark, small_dir)
    q = upserts.run_sales_by_country_job(spark, f"{run}/in", buyers, f"{run}/table", f"{run}/ckpt",
                                         {"availableNow": True})
    _finish(q)
    got = read_keyed(spark, f"{run}/table").where(F.col("total") != 0)
    expected = shop.sales_by_country(spark, small_dir).where(F.col("total").isNotNull() & (F.col("total") != 0))
    assert_same_rows(got.collect(), expected.collect())


def test_sensor_stream_with_generous_delay_matches_batch(spark, small_dir):
    run = _run_dir()
    log = read_table(spark, small_dir, "sensor_messages")
    replay_in_order(log, "ts_ms", 3, f"{run}/in")
    q = sensor_stream.run_sensor_job(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt",
                                     trigger={"availableNow": True}, max_files_per_trigger=1, delay="1 hour")
    _finish(q)
    observed = [p["observedMetrics"] for p in q.recentProgress if p.get("observedMetrics")]
    assert any("sensor_payloads" in m for m in observed)
    assert any("window_emit_lag" in m for m in observed)
    got = read_batches(spark, f"{run}/out/areas").drop("batch")
    lag = read_batches(spark, f"{run}/out/lag/summary").orderBy("batch").collect()[-1]
    windows = read_batches(spark, f"{run}/out/lag/samples").where(F.col("batch") == lag["batch"]).count()
    assert lag["windows"] == windows <= 10_000 and lag["p50_lag_ms"] > 0
    newest = log.agg(F.max("ts_ms")).first()[0]
    closed = sensors.sensor_rollup(spark, small_dir).where(F.col("window_end") <= F.lit(newest - 3_600_000))
    assert got.count() > 0
    assert_same_rows(got.collect(), closed.collect())


def test_sliding_update_stream_one_event_per_batch_matches_batch(spark):
    from rivulet.streaming.windows import sliding_update_stream

    run = _run_dir()
    # Disorder within and beyond the allowed 20 s; the stream is restarted for
    # each made-up event, so every event is a micro-batch of its own.
    ts = [6000, 5000, 12000, 40000, 9000, 41000, 15000]
    for seq, t in enumerate(ts, start=1):
        spark.createDataFrame([(seq, 2, t)], "seq long, key long, ts_ms long").withColumn(
            "running_count", F.lit(0).cast("long")
        ).withColumn("window_start", F.lit(-1).cast("long")).withColumn(
            "bag", F.array().cast("array<int>")
        ).write.mode("append").parquet(f"{run}/in")
        updates = sliding_update_stream(stream_table(spark, f"{run}/in", "keyed_events"), delay="20 seconds")
        _finish(text_stream.run_to_table(updates, f"{run}/out", f"{run}/ckpt", "append", {"availableNow": True}))
    got = read_batches(spark, f"{run}/out").drop("batch")
    events = spark.createDataFrame([(s, 2, t) for s, t in enumerate(ts, start=1)], "seq long, key long, ts_ms long")
    entries = sliding.window_entries(events, "seq", "ts_ms", 10_000, 2_000, 20_000)
    expected = sliding.sliding_updates(entries, "key", "seq", "ts_ms")
    per_event = got.where(~F.col("is_final"))
    assert_same_rows(per_event.collect(), expected.where(~F.col("is_final")).select(*got.columns).collect())
    # Closing rows come only for windows the final watermark has passed.
    newest = max(ts)
    closed = expected.where(F.col("is_final") & (F.col("window_start") + 10_000 <= newest - 20_000))
    assert_same_rows(got.where("is_final").collect(), closed.select(*got.columns).collect())


def test_largest_per_window_stream_matches_batch(spark, small_dir):
    from rivulet.plans import transactions
    from rivulet.streaming.windows import largest_per_window_stream

    run = _run_dir()
    tx = read_table(spark, small_dir, "transactions")
    replay_in_order(tx, "seq", 3, f"{run}/in")
    # Transactions arrive up to 15 minutes late; allow an hour of disorder.
    best = largest_per_window_stream(stream_table(spark, f"{run}/in", "transactions", 1), delay="1 hour")
    _finish(text_stream.run_to_table(best, f"{run}/out", f"{run}/ckpt", "append", {"availableNow": True}))
    got = read_batches(spark, f"{run}/out").drop("batch")
    newest = tx.agg(F.max("ts_ms")).first()[0]
    expected = transactions.largest_transaction_per_window(spark, small_dir).where(
        F.col("window_end_ms") <= F.lit(newest - 3_600_000)
    )
    assert got.count() > 0
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())


def test_sensor_quarantine_stream(spark, small_dir):
    run = _run_dir()
    log = read_table(spark, small_dir, "sensor_messages")
    replay_in_order(log, "ts_ms", 2, f"{run}/in")
    _finish(sensor_stream.run_quarantine_job(spark, f"{run}/in", f"{run}/bad", f"{run}/ckpt", {"availableNow": True}))
    bad = read_batches(spark, f"{run}/bad").select("partition", "offset").distinct().count()
    assert bad == sensors.invalid_payload_count(spark, small_dir).first()["invalid_messages"]


def test_running_average_stream_matches_batch(spark, small_dir):
    from rivulet.plans import transactions
    from rivulet.streaming.running import run_running_average_job

    run = _run_dir()
    tx = read_table(spark, small_dir, "transactions")
    replay_in_order(tx, "seq", 3, f"{run}/in")
    q = run_running_average_job(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1)
    _finish(q)
    assert len(q.recentProgress) >= 3
    got = read_batches(spark, f"{run}/out/rows").select(
        "seq", "copy", "account_id", "amount", "damped_avg", "halving_avg")
    assert_same_rows(got.collect(), transactions.running_average_job(spark, small_dir).collect())


def test_wall_clock_fraud_stream_in_one_batch_matches_the_untimed_rule(spark, small_dir):
    from rivulet.streaming.fraud import fraud_alert_stream_wall_clock

    run = _run_dir()
    tx = read_table(spark, small_dir, "transactions")
    replay_in_order(tx, "seq", 1, f"{run}/in")
    alerts = fraud_alert_stream_wall_clock(stream_table(spark, f"{run}/in", "transactions"))
    # Processing-time timers keep an "available now" run going; take one batch.
    q = text_stream.run_to_table(alerts, f"{run}/out", f"{run}/ckpt", "append", {"once": True})
    q.awaitTermination(120)
    assert not q.isActive and q.exception() is None
    got = read_batches(spark, f"{run}/out").drop("batch")
    # All rows share one processing instant, so every small-then-large pair alerts.
    expected = fraud.detect_fraud(tx, within=None).select(*got.columns)
    assert_same_rows(got.collect(), expected.collect())


def _restarted(spark, rows, start):
    """Made-up transactions in three parts; the job is started anew for each."""
    run = _run_dir()
    schema = "seq long, account_id long, ts_ms long, amount double, loc string, feed string"
    for part in (rows[:5], rows[5:6], rows[6:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{run}/in")
        _finish(start(stream_table(spark, f"{run}/in", "transactions"), f"{run}/out", f"{run}/ckpt"))
    return read_batches(spark, f"{run}/out/rows").drop("batch"), spark.createDataFrame(rows, schema)


ROWS = [(seq, 1 + seq * seq % 4, 1000 * seq, 0.25 * seq, "x", "ab"[seq % 2]) for seq in range(1, 15)]


def test_running_totals_go_on_after_restarts(spark):
    from rivulet.operators.averages import running_sum
    from rivulet.streaming.running import run_running_totals

    got, rows = _restarted(spark, ROWS, run_running_totals)
    expected = running_sum(rows, "account_id", "amount", "seq").select(*got.columns)
    assert_same_rows(got.collect(), expected.collect())


def test_pairs_span_restarts_and_feeds(spark):
    from rivulet.operators.pairing import pair_sum
    from rivulet.streaming.running import run_pair_sums

    def start(rows, root, checkpoint):
        return run_pair_sums([rows.where("feed = 'a'"), rows.where("feed = 'b'")], root, checkpoint)

    got, rows = _restarted(spark, ROWS, start)
    assert_same_rows(got.collect(), pair_sum(rows, "account_id", "amount", "seq").select(*got.columns).collect())


def test_another_accounts_clock_clears_the_fraud_flag(spark):
    run = _run_dir()
    # Made-up transactions: account 1 ends with a small amount, and account 2 moves the clock on after a restart.
    schema = "seq long, account_id long, ts_ms long, amount double, loc string, feed string"
    for row, flag, timer in [((1, 1, 1_000, 0.5, "x", "a"), True, 61_000), ((2, 2, 60_999, 9.0, "x", "a"), True, 61_000), ((3, 2, 61_000, 9.0, "x", "a"), False, None)]:
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{run}/in")
        _finish(run_fraud_job(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt"))
        assert [tuple(r) for r in read_fraud_state(spark, f"{run}/ckpt").collect()] == [(1, flag, timer, 1, 1_000, 0.5, "x")]


def test_sliding_windows_share_their_state(spark):
    from rivulet.streaming.windows import SLOTS, sliding_update_stream

    run = _run_dir()
    events = spark.range(400).selectExpr("id AS seq", "id % 7 AS key", "id * 1000 AS ts_ms", "0L AS running_count", "-1L AS window_start", "CAST(array() AS array<int>) AS bag")
    events.write.parquet(f"{run}/in")
    updates = sliding_update_stream(stream_table(spark, f"{run}/in", "keyed_events"), delay="20 seconds")
    q = text_stream.run_to_table(updates, f"{run}/out", f"{run}/ckpt", "append", {"availableNow": True})
    _finish(q)
    # All windows begin in the hour before 0 or the one after.
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress) <= 2 * SLOTS
    entries = sliding.window_entries(events, "seq", "ts_ms", 10_000, 2_000, 10_000_000)
    got, expected = read_batches(spark, f"{run}/out").drop("batch"), sliding.sliding_updates(entries, "key", "seq", "ts_ms")
    expected = expected.where("not is_final or window_start + 10000 <= 399000 - 20000")
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())
