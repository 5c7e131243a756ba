"""Command line: run a batch job over a table folder, or start a streaming job.

    python -m rivulet list
    python -m rivulet run fraud_alerts --tables /data/tables --output /data/out/fraud_alerts
    python -m rivulet compact --input /data/log --output /data/log-v2 --target-bytes 10485760 --tasks 5
    python -m rivulet expire --input /tables --output /tables/next --older-than "10 minutes"
    python -m rivulet stream fraud --input /in/tx --output /out/fraud --checkpoint /ckpt/fraud --small 1 --large 500
    python -m rivulet stream fraud-wall-clock --input /in/tx --output /out/fraud --checkpoint /ckpt/fraud-wc
    python -m rivulet stream sensors --input /in/log --output /out/sensors --checkpoint /ckpt/sensors
    python -m rivulet stream sliding --input /in/events --output /out/sliding --checkpoint /ckpt/sliding
    python -m rivulet stream trailing --input /in/events --output /out/trailing --checkpoint /ckpt/trailing
    python -m rivulet stream largest --input /in/tx --output /out/largest --checkpoint /ckpt/largest
    python -m rivulet stream words --input /watched --output /out/words --checkpoint /ckpt/words [--filtered]
    python -m rivulet stream lines --input /watched --output /out/lines --checkpoint /ckpt/lines
    python -m rivulet stream quote-totals --input /in/log --stored /tables --output /out/totals --checkpoint /ckpt/q
    python -m rivulet stream sales --input /in/orders --stored /tables --output /out/sales --checkpoint /ckpt/sales
    python -m rivulet stream running-average --input /in/tx --output /out/avg --checkpoint /ckpt/avg
    python -m rivulet stream backfill --history /in/hist --input /in/log --output /out/bids --checkpoint /ckpt/b

``--once`` processes what is there and stops (``availableNow``); otherwise the
job runs at its trigger interval until stopped.  Streams resume from their
checkpoint.

``compact`` rewrites a folder of Parquet files into the new folder ``--output`` and prints
the files of both.  ``expire`` writes the snapshot listing without expired snapshots to
``<output>/snapshots``, and the files that only those used to ``<output>/unused``, for the
table's owner to delete.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rivulet.operators import upkeep
from rivulet.plans import keyed, quotes, sensors, shop, tables, text, transactions
from rivulet.session import apply_cluster_conf
from rivulet.sources.tables import read_table

PLAN_MODULES = [transactions, shop, text, sensors, quotes, tables, keyed]


def batch_jobs() -> dict:
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def _trigger(args, seconds: int) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": f"{args.every or seconds} seconds"}


def _stream(spark: SparkSession, args) -> None:
    from rivulet.sources.files import watch_lines
    from rivulet.sources.tables import stream_table
    from rivulet.streaming import backfill, fraud, sensors as sensor_jobs, text as text_jobs, trailing, upserts
    from rivulet.streaming import windows as window_jobs

    kind = args.kind
    if kind == "fraud":
        q = fraud.run_fraud_job(spark, args.input, args.output, args.checkpoint, args.small, args.large,
                                args.within_ms, _trigger(args, 3))
    elif kind == "fraud-wall-clock":
        df = fraud.fraud_alert_stream_wall_clock(stream_table(spark, args.input, "transactions"), args.small,
                                                 args.large, args.within_ms)
        # Processing-time timers never let an "available now" run end; --once takes one batch.
        trigger = {"once": True} if args.once else _trigger(args, 3)
        q = text_jobs.run_to_table(df, args.output, args.checkpoint, "append", trigger)
    elif kind == "sensors":
        sensor_jobs.run_quarantine_job(spark, args.input, f"{args.output}/quarantine", f"{args.checkpoint}-quarantine",
                                       _trigger(args, 5))
        q = sensor_jobs.run_sensor_job(spark, args.input, args.output, args.checkpoint, _trigger(args, 5),
                                       delay=args.delay or "250 milliseconds")
    elif kind == "sliding":
        df = window_jobs.sliding_update_stream(stream_table(spark, args.input, "keyed_events"),
                                               delay=args.delay or "1000 seconds")
        q = text_jobs.run_to_table(df, args.output, args.checkpoint, "append", _trigger(args, 2))
    elif kind == "trailing":
        df = trailing.trailing_count_stream(stream_table(spark, args.input, "keyed_events"))
        q = text_jobs.run_to_table(df, args.output, args.checkpoint, "append", _trigger(args, 2))
    elif kind == "largest":
        df = window_jobs.largest_per_window_stream(stream_table(spark, args.input, "transactions"),
                                                   delay=args.delay or "0 seconds")
        q = text_jobs.run_to_table(df, args.output, args.checkpoint, "append", _trigger(args, 10))
    elif kind in ("words", "lines"):
        lines = watch_lines(spark, args.input)
        if args.filtered or kind == "lines":
            lines = text_jobs.admitted(lines)
        df = text_jobs.word_totals(lines) if kind == "words" else text_jobs.line_total(lines)
        q = text_jobs.run_to_table(df, args.output, args.checkpoint, "update" if kind == "words" else "complete",
                                   _trigger(args, 2))
    elif kind == "quote-totals":
        stored = quotes.upsert_log_current(spark, args.stored)
        q = upserts.run_quote_totals_job(spark, args.input, stored, f"{args.output}/table", f"{args.output}/log",
                                         args.checkpoint, _trigger(args, 10))
    elif kind == "sales":
        from rivulet.operators.merges import keep_last

        # Declare the keyed buyer table, load it, and join orders to its current rows.
        buyers = keep_last(shop.load_buyers_table(spark, args.stored), ["id"], "seq")
        q = upserts.run_sales_by_country_job(spark, args.input, buyers, f"{args.output}/table", args.checkpoint,
                                             _trigger(args, 10))
    elif kind == "running-average":
        from rivulet.streaming.running import run_running_average_job

        q = run_running_average_job(spark, args.input, args.output, args.checkpoint, args.small, _trigger(args, 2))
    elif kind == "backfill":
        q = backfill.run_backfill_then_live(spark, args.history, args.input, f"{args.output}/rows",
                                            f"{args.output}/quarantine", args.checkpoint, args.switch_ts,
                                            _trigger(args, 2))
    else:
        raise SystemExit(f"unknown stream {kind}")
    q.awaitTermination()
    for other in spark.streams.active:
        other.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="parquet")
    compact = sub.add_parser("compact")
    compact.add_argument("--input", required=True)
    compact.add_argument("--output", required=True)
    compact.add_argument("--target-bytes", type=int, default=upkeep.TARGET_FILE_BYTES)
    compact.add_argument("--tasks", type=int, default=upkeep.MAX_TASKS)
    expire = sub.add_parser("expire")
    expire.add_argument("--input", required=True)
    expire.add_argument("--output", required=True)
    expire.add_argument("--older-than", default=upkeep.EXPIRE_AFTER)
    st = sub.add_parser("stream")
    st.add_argument("kind")
    st.add_argument("--input", required=True)
    st.add_argument("--output", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--stored")
    st.add_argument("--history")
    st.add_argument("--switch-ts", type=int, default=-1)
    st.add_argument("--small", type=float, default=1.0)
    st.add_argument("--large", type=float, default=500.0)
    st.add_argument("--within-ms", type=int, default=60_000)
    st.add_argument("--delay")
    st.add_argument("--every", type=int)
    st.add_argument("--filtered", action="store_true")
    st.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(batch_jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"rivulet-{getattr(args, 'job', None) or getattr(args, 'kind', None) or args.command}").getOrCreate()
    apply_cluster_conf(spark)
    if args.command == "run":
        batch_jobs()[args.job](spark, args.tables).write.mode("errorifexists").format(args.format).save(args.output)
    elif args.command == "compact":
        report = upkeep.compact(spark, args.input, args.output, args.target_bytes, args.tasks)
        report.select("action", F.size("files").alias("files"), "bytes", "records").show()
    elif args.command == "expire":
        listing = read_table(spark, args.input, "snapshot_files")
        upkeep.commit_expiry(listing, f"{args.output}/snapshots", args.older_than).write.parquet(f"{args.output}/unused")
    else:
        _stream(spark, args)


if __name__ == "__main__":
    main()
