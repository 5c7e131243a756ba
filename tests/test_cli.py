"""The command line runs batch jobs and streaming jobs end to end."""

from __future__ import annotations

import tempfile

from rivulet.__main__ import batch_jobs, main
from rivulet.plans import keyed, tables, transactions
from rivulet.sinks.batches import read_batches
from rivulet.sources.replay import replay_in_order
from rivulet.sources.tables import read_table


def test_run_writes_a_batch_job(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/alerts"
    main(["run", "fraud_alerts", "--tables", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == transactions.fraud_alerts(spark, small_dir).count()
    assert "sliding_updates" in batch_jobs()


def test_stream_once_processes_the_input(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay_in_order(read_table(spark, small_dir, "keyed_events"), "seq", 2, f"{run}/in")
    main(["stream", "sliding", "--input", f"{run}/in", "--output", f"{run}/out", "--checkpoint", f"{run}/ckpt",
          "--once"])
    per_event = read_batches(spark, f"{run}/out").where("NOT is_final").count()
    batch = keyed.sliding_updates(spark, small_dir).where("NOT is_final").count()
    # The stream sees lateness per micro-batch; it can only let more events in.
    assert per_event >= batch > 0


def test_compact_and_expire(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["compact", "--input", f"{small_dir}/buyers.parquet", "--output", f"{run}/buyers", "--tasks", "2"])
    assert spark.read.parquet(f"{run}/buyers").count() == read_table(spark, small_dir, "buyers").count()
    main(["expire", "--input", small_dir, "--output", run])
    kept, unused = spark.read.parquet(f"{run}/snapshots"), spark.read.parquet(f"{run}/unused")
    assert kept.join(unused, ["table_name", "file_path"]).isEmpty()
    assert unused.count() == tables.expired_snapshot_files(spark, small_dir).count()
