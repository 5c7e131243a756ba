"""Streaming jobs whose input arrives in several micro-batches and restarts, against SQL over
all of it, and the operators below them with hot keys cut into small ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from rivulet.operators.around import counts_around
from rivulet.operators.asof import as_of
from rivulet.operators.history import total_changes, validity_ranges
from rivulet.plans import keyed, shop
from rivulet.sinks.batches import read_batches
from rivulet.sinks.keyed_tables import read_keyed
from rivulet.sources.files import watch_lines
from rivulet.sources.replay import replay_in_order
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import jobs
from rivulet.streaming.sensors import run_sensor_job
from rivulet.streaming.text import word_totals


def in_pieces(spark, folder, name, order, run, start):
    """Feed a job three files and, after a restart, two more; every file is a micro-batch."""
    table = read_table(spark, folder, name)
    middle = table.approxQuantile(order, [0.6], 0.0)[0]
    for part, files in ((table.where(F.col(order) <= middle), 3), (table.where(F.col(order) > middle), 2)):
        replay_in_order(part, order, files, f"{run}/{name}")
        start(stream_table(spark, f"{run}/{name}", name, max_files_per_trigger=1)).awaitTermination()


def test_orders_keep_the_buyer_of_their_arrival(spark, small_dir, tmp_path):
    buyers = read_table(spark, small_dir, "buyers")
    later = buyers.withColumn("seq", F.col("seq") + 10**17).withColumn("name", F.lit("edited later"))
    in_pieces(spark, small_dir, "shop_orders", "seq", tmp_path, lambda s: jobs.run_orders_with_buyer(s, buyers.unionByName(later), f"{tmp_path}/out", f"{tmp_path}/ck"))
    got = read_batches(spark, f"{tmp_path}/out").drop("batch")
    assert_same_rows(got.collect(), duck(small_dir).execute(shop.ORDERS_WITH_BUYER_SQL).fetchall())


def test_deleted_keys_come_back_and_replayed_changes_give_the_table(spark, tmp_path):
    values = ["1,1.0,2.0", None, None, "1,5,6", "1,5,6", "not a total", "1,7,8e1"]
    rows = [("quote_totals", 0, k, k, "1", v) for k, v in enumerate(values)] + [("quote_totals", 0, 99, 9, None, "1,1,1")]
    for row in rows:
        spark.createDataFrame([row], "topic string, partition int, offset long, ts_ms long, msg_key string, value string").write.mode("append").parquet(f"{tmp_path}/in")
    for _ in range(2):  # nothing new comes with the second run
        jobs.run_log_changes(stream_table(spark, f"{tmp_path}/in", "quote_messages"), str(tmp_path), f"{tmp_path}/ck").awaitTermination()
    got = read_batches(spark, f"{tmp_path}/changes").select("offset", "change", "old_bid_sum", "bid_sum").collect()
    assert sorted(map(tuple, got)) == [(0, "insert", None, 1.0), (1, "delete", 1.0, None), (3, "insert", None, 5.0), (4, "update", 5.0, 5.0), (5, "delete", 5.0, None), (6, "insert", None, 7.0)]


def test_buyer_history_is_closed_by_later_rows(spark, small_dir, tmp_path):
    in_pieces(spark, small_dir, "buyers", "seq", tmp_path, lambda s: jobs.run_buyer_history(s, f"{tmp_path}/out", f"{tmp_path}/ck"))
    assert_same_rows(read_keyed(spark, f"{tmp_path}/out").collect(), duck(small_dir).execute(shop.BUYER_HISTORY_SQL).fetchall())


def test_events_around_commands_with_a_silent_input(spark, small_dir, tmp_path):
    """The events come first and in pieces; then only commands come, and at last only events."""
    read_table(spark, small_dir, "commands").where("false").write.parquet(f"{tmp_path}/commands")
    commands = lambda: stream_table(spark, f"{tmp_path}/commands", "commands")
    start = lambda events: jobs.run_counts_around(commands(), events, 600_000, str(tmp_path), f"{tmp_path}/ck")
    first = read_table(spark, small_dir, "keyed_events")
    half = first.where("seq % 2 = 0")
    replay_in_order(half, "seq", 2, f"{tmp_path}/keyed_events")
    events = lambda: stream_table(spark, f"{tmp_path}/keyed_events", "keyed_events", 1)
    start(events()).awaitTermination()
    read_table(spark, small_dir, "commands").write.mode("append").parquet(f"{tmp_path}/commands")
    start(events()).awaitTermination()
    first.where("seq % 2 != 0").coalesce(1).write.mode("append").parquet(f"{tmp_path}/keyed_events")
    start(events()).awaitTermination()
    got = read_keyed(spark, f"{tmp_path}/counts").select("seq", "ts_ms", "bag", "before", "after")
    assert_same_rows(got.collect(), duck(small_dir).execute(keyed.EVENTS_AROUND_COMMANDS_SQL).fetchall())


def test_words_are_counted_once_across_restarts(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for number, text in enumerate(["one two\nTWO", "two, three", ""]):
        (tmp_path / "in" / f"{number}.txt").write_text(text)
        totals = word_totals(watch_lines(spark, f"{tmp_path}/in"))
        jobs.run_latest_totals(totals, "word", f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    assert sorted(map(tuple, read_keyed(spark, f"{tmp_path}/out").collect())) == [("one", 1), ("three", 1), ("two", 3)]


@pytest.fixture(scope="module")
def hot(spark):
    """Key 7 holds most rows; times and values repeat."""
    chosen = random.Random(11)
    rows = [(k, 7 if chosen.random() < 0.7 else chosen.randrange(5) or None, chosen.choice(["a", "a", "b", None]), chosen.randrange(300), chosen.randrange(-3, 4)) for k in range(900)]
    return spark.createDataFrame(rows, "seq long, k long, v string, t long, amount long").repartition(3).cache()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ranges_of_hot_keys_change_no_result(hot):
    orders, versions = hot.where("seq % 3 = 0").select("seq", "k"), hot.where("seq % 3 > 0 and k is not null")
    scans = [
        lambda n: as_of(orders, versions, "k", "seq", ["v"], rows_per_bucket=n),
        lambda n: validity_ranges(versions, ["k"], "seq", ["v"], rows_per_bucket=n),
        lambda n: total_changes(versions.withColumn("seq", F.floor(F.col("seq") / 2)), "k", "seq", F.col("amount"), F.signum("amount").cast("long"), rows_per_bucket=n),
        lambda n: counts_around(orders.select("seq", F.col("seq").alias("t")), "seq", "t", hot, 25, rows_per_bucket=n),
    ]
    for scan in scans:
        whole = rows_of(scan(None))
        assert whole and whole == rows_of(scan(40))


def test_outages_are_found_in_one_pass_over_the_payloads(spark, tmp_path):
    from rivulet.plans.sensors import sensor_outages

    # Made-up messages: a silence of just an hour, a longer one, a copy, and an invalid last message that moves the clock.
    payload = '{"sensorId": %d, "value": 1.5, "location": "A1", "measurementInformation": "x"}'
    hour = 3_600_000
    rows = [(1, -5), (1, hour - 5), (1, 2 * hour), (1, 2 * hour), (2, 10), (2, 3 * hour)]
    messages = [(0, n, ts, bytearray(b"k"), bytearray((payload % sensor).encode())) for n, (sensor, ts) in enumerate(rows)]
    messages.append((0, 99, 3 * hour + 1, bytearray(b"k"), bytearray(b"{")))
    df = spark.createDataFrame(messages, "partition int, offset long, ts_ms long, msg_key binary, payload binary")
    df.write.parquet(f"{tmp_path}/sensor_messages.parquet")
    found = sensor_outages(spark, str(tmp_path))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, hour - 5, 2 * hour, hour + 5), (1, 2 * hour, None, hour + 1), (2, 10, 3 * hour, 3 * hour - 10),
    ]


def _most_tasks(spark, query):
    """The largest number of tasks in a stage of the finished ``query``."""
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_new_files_are_listed_in_few_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(60):
        (tmp_path / "in" / f"{i}.txt").write_text("one two\n")
    totals = word_totals(watch_lines(spark, f"{tmp_path}/in"))
    query = jobs.run_latest_totals(totals, "word", f"{tmp_path}/out", f"{tmp_path}/ck")
    query.awaitTermination()
    assert {tuple(r) for r in read_keyed(spark, f"{tmp_path}/out").collect()} == {("one", 60), ("two", 60)}
    assert _most_tasks(spark, query) < 60


def test_state_partitions_fit_the_cores(spark, tmp_path):
    log = spark.range(3000).selectExpr(
        "0 AS partition", "id AS offset", "id * 10 AS ts_ms", "binary('a') AS msg_key",
        """binary('{"sensorId": 1, "value": 2.0, "location": "A1"}') AS payload""",
    )
    log.withColumn("partition", F.col("partition").cast("int")).write.parquet(f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run_sensor_job(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck", trigger=jobs.ONCE).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [d for d in (tmp_path / "ck" / "state" / "0").iterdir() if d.name.isdigit()]
    assert len(kept) == 2 * spark.sparkContext.defaultParallelism
