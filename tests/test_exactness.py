"""Cases in which a shortcut would lose precision, late data or malformed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rivulet.functions.payloads import decode_measurement
from rivulet.operators import averages
from rivulet.sinks.batches import read_latest
from rivulet.sinks.keyed_tables import read_keyed
from rivulet.streaming.upserts import run_quote_totals_job


def test_averages_keep_all_history(spark):
    values = [1000.0] + [0.0] * 100 + [5.0, 7.25] * 700
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "k long, seq long, x double")
    damped = averages.damped_average(df, "k", "x", "seq")
    rows = averages.halving_average(damped, "x", "seq").orderBy("seq").collect()
    a = g = 0.0
    for n, (row, x) in enumerate(zip(rows, values), 1):
        a = (a + x) / n
        g = x if n == 1 else (g + x) / 2
        assert row["damped_avg"] == pytest.approx(a, rel=1e-9, abs=0)
        assert row["halving_avg"] == pytest.approx(g, rel=1e-9, abs=0)


def test_payload_is_one_object_with_finite_value(spark):
    good = '{"sensorId": 3, "value": 1.5, "location": "a", "measurementInformation": "b"}'
    texts = [good, f" {good} ", good + " more", good + good, good + "]", good + ',"end"', good + ',"end"]', good.replace("1.5", "1e400")]
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "p binary").select(decode_measurement(F.col("p"))["valid"].alias("ok"))
    assert [bool(r["ok"]) for r in rows.collect()] == [True, True] + [False] * 6


def test_quotes_three_hours_late_are_counted_once(spark, tmp_path):
    """The second run brings a partition that lags by three hours, a copy of an earlier message and a made-up malformed one."""
    schema = "topic string, partition int, offset long, ts_ms long, msg_key string, value string"
    hour, quote = 3_600_000, "{},1.0,2.0,2026-03-02 10:15:30.12"
    first = [("quotes", 0, i, 10 * hour + i, "1", quote.format(1)) for i in range(3)]
    late = [("quotes", 1, 0, 7 * hour, "2", quote.format(2)), first[0], ("quotes", 1, 1, 7 * hour, "2", "n/a")]
    stored = spark.createDataFrame([], "id long, bid_sum double, ask_sum double")
    for rows in (first, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        query = run_quote_totals_job(spark, f"{tmp_path}/in", stored, f"{tmp_path}/table", f"{tmp_path}/log", f"{tmp_path}/ck", quarantine_dir=f"{tmp_path}/bad")
        assert query.awaitTermination(120)
    assert sorted(tuple(r) for r in read_keyed(spark, f"{tmp_path}/table").select("id", "bid_sum", "ask_sum").collect()) == [(1, 3.0, 6.0), (2, 1.0, 2.0)]
    assert [r["value"] for r in read_latest(spark, f"{tmp_path}/bad").collect()] == ["n/a"]
