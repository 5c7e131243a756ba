"""Sinks and upkeep: written data reads back to what was written."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from oracle import assert_same_rows
from rivulet.sinks import writers
from rivulet.sinks.batches import few_rows


def test_rolled_csv_files_stay_near_the_size(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    rows = spark.range(20000).select(
        F.col("id"), (F.col("id") * 0.37).alias("bid_price"),
        F.lit("2026-03-02 10:15:30.12").cast("timestamp_ntz").alias("order_time"),
    )
    writers.write_csv_rolled(rows.repartition(2), out, target_bytes=50_000)
    sizes = [os.path.getsize(os.path.join(out, f)) for f in os.listdir(out) if f.endswith(".csv")]
    assert len(sizes) > 2 and max(sizes) < 60_000
    back = writers.read_csv_files(spark, out, "id long, bid_price double, order_time timestamp_ntz")
    assert_same_rows(back.collect(), rows.collect())


def test_output_of_another_stream_is_refused(spark):
    """A stream that lost its checkpoint must not mix its batches with older output."""
    from rivulet.sinks.batches import read_batches, write_batch

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(5).write.parquet(f"{base}/in")

    def run(checkpoint):
        stream = spark.readStream.schema("id long").parquet(f"{base}/in")
        writer = stream.writeStream.foreachBatch(lambda rows, batch: write_batch(rows, f"{base}/out", batch))
        writer.option("checkpointLocation", f"{base}/{checkpoint}").trigger(availableNow=True).start().awaitTermination()

    run("first")
    spark.range(5, 7).write.mode("append").parquet(f"{base}/in")
    run("first")
    assert sorted(r["id"] for r in read_batches(spark, f"{base}/out").collect()) == list(range(7))
    with pytest.raises(StreamingQueryException, match="another stream"):
        run("second")
    assert read_batches(spark, f"{base}/out").count() == 7


def test_replayed_batches_are_read_once(spark):
    from rivulet.sinks.batches import read_batches, read_latest, write_batch

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    b = spark.createDataFrame([(3, "z")], "k long, v string")
    write_batch(a, root, 0)
    write_batch(a, root, 0)  # the same batch written again after a restart
    write_batch(b, root, 1)
    rows = sorted(tuple(r) for r in read_batches(spark, root).collect())
    assert rows == [(1, "x", 0), (2, "y", 0), (3, "z", 1)]
    assert [tuple(r) for r in read_latest(spark, root).collect()] == [(3, "z")]
    assert sorted(tuple(r) for r in read_latest(spark, root, before=1).collect()) == [(1, "x"), (2, "y")]


def test_read_any_register_and_console(spark, small_dir, capsys):
    from rivulet.sources.tables import read_any, register

    buyers = read_any(spark, f"{small_dir}/buyers.parquet", "parquet")
    register(buyers, "buyers_view")
    assert read_any(spark, "buyers_view").count() == buyers.count()
    writers.to_console(spark.sql("SELECT count(*) AS n FROM buyers_view"))
    assert "n" in capsys.readouterr().out


def test_few_rows_need_no_python_worker(spark):
    rows = [{"bucket": 0, "path": None, "note": 'a "b" é'}, {"bucket": 1, "path": "x", "note": None}]
    df = few_rows(spark, rows, "bucket int, path string, note string")
    assert [r.asDict() for r in df.collect()] == rows
    assert "ExistingRDD" not in df._jdf.queryExecution().toString()
    assert df.rdd.getNumPartitions() == 1
