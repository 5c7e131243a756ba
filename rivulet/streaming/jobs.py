"""Streaming jobs that keep tables and change logs up to date, one micro-batch at a time.

Each job takes its inputs as streams, writes below ``root``, and returns the started
query.  State lies in keyed tables (:mod:`rivulet.sinks.keyed_tables`), which a batch
reads and rewrites only where it has keys, so a hot key is handled by the same spread
scans as in batch.  Restarted from its checkpoint, a job neither loses nor repeats rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.around import counts_around
from rivulet.operators.asof import as_of
from rivulet.operators.fraud import detect_fraud
from rivulet.operators.history import validity_ranges
from rivulet.operators.windows import window_max_row
from rivulet.sinks.batches import write_batch
from rivulet.sinks.keyed_tables import upsert
from rivulet.sources.topics import log_changes
from rivulet.streaming.state import start_stateful

ONCE = {"availableNow": True}
BUYER = ["name", "country", "postal_code"]


def run_batches(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], object], trigger: dict | None = None, mode: str = "append"):
    """Start ``stream`` with ``apply(batch, batch_id)`` for each micro-batch, which is computed once."""

    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(mode).foreachBatch(kept).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or ONCE))
    # Running aggregates are what comes as updates; jobs that append hold their state in tables.
    return writer.start() if mode == "append" else start_stateful(stream.sparkSession, writer)


def orders_with_buyer(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Order events with the buyer's details as they stood when each order arrived."""
    found = as_of(orders, buyers, "customer_id", "seq", ["name", "country"], version_key="id", name="buyer")
    return found.select(
        F.col("seq").alias("order_seq"), "order_id", "customer_id", "total", "status",
        F.col("buyer.seq").alias("buyer_seq"), "buyer.name", "buyer.country",
    )


def run_orders_with_buyer(orders: DataFrame, buyers: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Stream orders and attach to each the buyer's details of that moment; later edits don't change them."""
    return run_batches(orders, checkpoint, lambda batch, number: write_batch(orders_with_buyer(batch, buyers), root, number), trigger)


def run_log_changes(log: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Stream an upsert log into a change log, ``<root>/changes``.

    The last message of every key is kept in ``<root>/last``.  Messages up to its offset
    are copies that were delivered again.
    """

    def apply(batch: DataFrame, number: int) -> None:
        def merge(last: DataFrame | None, messages: DataFrame) -> DataFrame:
            new, held = messages.withColumn("new", F.lit(True)), messages
            if last is not None:
                reached = last.select("msg_key", F.col("offset").alias("reached"))
                new = new.join(reached, "msg_key", "left").where(F.coalesce(F.col("offset") > F.col("reached"), F.lit(True))).drop("reached")
                new = new.unionByName(last.withColumn("new", F.lit(False)))
                held = held.unionByName(last)
            write_batch(log_changes(new).where("new").drop("new"), f"{root}/changes", number)
            newest = held.groupBy("msg_key").agg(F.max(F.struct("offset", "partition", "value")).alias("m"))
            return newest.select("m.partition", "m.offset", "msg_key", "m.value")

        messages = batch.where(F.col("msg_key").isNotNull()).select("partition", "offset", "msg_key", "value").distinct()
        upsert(messages, number, f"{root}/last", ["msg_key"], merge)

    return run_batches(log, checkpoint, apply, trigger)


def run_counts_around(commands: DataFrame, events: DataFrame, reach_ms: int, root: str, checkpoint: str, trigger: dict | None = None):
    """Stream commands and events, and keep in ``<root>/counts`` how many events lie around each command.

    Both inputs are laid on one line of time, in slots as long as the reach.  New rows
    change only commands of their own slot and the two next to it, which are counted
    again.  No result waits for an input: a silent one simply adds nothing.
    """
    slot = F.floor(F.col("ts_ms") / F.lit(reach_ms)).cast("long")
    tagged = events.select("ts_ms", F.lit(1).cast("long").alias("n")).unionByName(
        commands.select("ts_ms", F.lit(0).cast("long").alias("n"), "seq", "bag"), allowMissingColumns=True
    )

    def merge(line: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if line is None else new.unionByName(line)
        counted = rows.where("seq is null and n > 0").groupBy("slot", "ts_ms").agg(F.sum("n").alias("n"))
        return counted.unionByName(rows.where("seq is not null").dropDuplicates(["seq"]), allowMissingColumns=True)

    def near(rows: DataFrame, reach: int) -> DataFrame:
        return rows.select(F.explode(F.sequence(F.col("slot") - reach, F.col("slot") + reach)).alias("slot")).distinct()

    def apply(batch: DataFrame, number: int) -> None:
        new = batch.withColumn("slot", slot)
        # Rows that count nothing bring in the slots whose events the changed commands see.
        asked = near(new.select("slot").distinct(), 2).unionByName(new.limit(0), allowMissingColumns=True)
        line = upsert(new.unionByName(asked), number, f"{root}/line", ["slot"], merge)
        changed = line.where("seq is not null").join(near(new.select("slot").distinct(), 1), "slot", "left_semi").select("seq", "ts_ms", "bag")
        counts = counts_around(changed, "seq", "ts_ms", line.where("seq is null"), reach_ms, "n")
        upsert(counts, number, f"{root}/counts", ["seq"], replaced("seq"))

    return run_batches(tagged, checkpoint, apply, trigger)


def replaced(*keys: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """A merge in which new rows take the place of stored ones with the same keys."""
    return lambda stored, new: new if stored is None else new.unionByName(stored.join(new, list(keys), "left_anti").select(new.columns))


def run_buyer_history(buyers: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Stream buyer rows into a history table with validity ranges.

    Buyer rows arrive in the order of ``seq``.  A stored version stands for the row that
    began it, so new rows either repeat the current version or close it.
    """

    def merge(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        if stored is not None:
            rows = rows.unionByName(stored.select("id", F.col("valid_from").alias("seq"), *BUYER))
        return validity_ranges(rows, ["id"], "seq", BUYER)

    return run_batches(buyers.select("id", "seq", *BUYER), checkpoint, lambda batch, number: upsert(batch, number, root, ["id"], merge), trigger)


def run_with_rejects(records: DataFrame, valid: Column, origin: Column, raw: Column, root: str, checkpoint: str, trigger: dict | None = None):
    """Stream records into ``<root>/good``, and those that are not ``valid`` into ``<root>/rejected``, raw and with their origin."""
    judged = records.withColumn("valid", F.coalesce(valid, F.lit(False)))

    def apply(batch: DataFrame, number: int) -> None:
        write_batch(batch.where("valid").drop("valid"), f"{root}/good", number)
        write_batch(batch.where("not valid").select(origin.alias("origin"), raw.cast("binary").alias("raw")), f"{root}/rejected", number)

    return run_batches(judged, checkpoint, apply, trigger)


def run_latest_totals(totals: DataFrame, key: str, root: str, checkpoint: str, trigger: dict | None = None):
    """Stream running totals in update mode: a key's new total takes the place of the earlier one."""
    return run_batches(totals, checkpoint, lambda batch, number: upsert(batch, number, root, [key], replaced(key)), trigger, mode="update")


def run_wall_clock_job(
    transactions: DataFrame, root: str, checkpoint: str, clock: Callable[[], int] | None = None, trigger: dict | None = None,
    within_ms: int = 60_000, window_ms: int = 5_000,
):
    """Judge transactions by the time at which they are processed.

    ``<root>/alerts`` gets an alert where a small amount is followed by a large one within
    ``within_ms``; ``<root>/largest`` holds the largest transaction per account and window of
    ``window_ms``.  ``clock`` tells the time in epoch milliseconds, once for each micro-batch;
    the system's clock is the default.
    """
    now = clock or (lambda: int(time.time() * 1000))
    columns = ["seq", "account_id", "ts_ms", "amount", "loc", "feed"]

    def apply(batch: DataFrame, number: int) -> None:
        stamped = batch.select(*columns, F.lit(now()).cast("long").alias("proc_ms"))

        def last(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            rows = new if stored is None else new.unionByName(stored)
            alerts = detect_fraud(rows, clock="proc_ms", within=within_ms)
            write_batch(alerts.join(new.select("seq"), "seq", "left_semi"), f"{root}/alerts", number)
            newest = rows.groupBy("account_id").agg(F.max(F.struct("seq", "ts_ms", "amount", "loc", "feed", "proc_ms")).alias("r"))
            return newest.select("account_id", "r.*").select(new.columns)

        def largest(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            return window_max_row(new if stored is None else new.unionByName(stored.select(new.columns)), "account_id", "amount", "proc_ms", "seq", window_ms, [c for c in new.columns if c != "account_id"])

        upsert(stamped, number, f"{root}/last", ["account_id"], last)
        upsert(stamped, number, f"{root}/largest", ["account_id"], largest)

    return run_batches(transactions, checkpoint, apply, trigger)
