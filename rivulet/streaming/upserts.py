"""Keyed upsert tables fed by streams: quote totals per id, and sales per country.

Each micro-batch rewrites only the buckets of the table that hold its keys
(:mod:`rivulet.sinks.keyed_tables`); a batch repeated after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.quotes import accumulate, quote_sums_of
from rivulet.sinks.batches import write_batch
from rivulet.sinks.keyed_tables import upsert
from rivulet.sinks.writers import upsert_messages
from rivulet.sources.topics import QUOTE_FIELDS, first_deliveries, parse_csv_messages
from rivulet.streaming.jobs import run_batches


def run_quote_totals_job(
    spark: SparkSession,
    quotes_dir: str,
    stored: DataFrame,
    table_root: str,
    log_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    quarantine_dir: str | None = None,
):
    """Stream the quotes topic (Parquet files of the message log) from the
    earliest offset, add each micro-batch's quote sums onto the stored totals,
    and append the changed totals to the upsert log as CSV key and value.

    ``stored`` is the initial totals table (the upsert log read as a table).
    Malformed messages are written below ``quarantine_dir``, if given.
    Returns the started query; ``trigger`` defaults to ``availableNow``.
    """
    from rivulet.sources.tables import stream_table

    log = stream_table(spark, quotes_dir, "quote_messages").where(F.col("topic") == "quotes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            totals(batch, batch_id)
        finally:
            batch.unpersist()

    def totals(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_csv_messages(batch, QUOTE_FIELDS)
        if quarantine_dir:
            write_batch(bad, quarantine_dir, batch_id)
        delta = quote_sums_of(good)
        table = upsert(delta, batch_id, table_root, ["id"], accumulate, initial=stored)
        changed = table.join(delta.select("id"), "id", "left_semi")
        write_batch(upsert_messages(changed, ["id"], ["id", "bid_sum", "ask_sum"]), log_dir, batch_id)

    writer = first_deliveries(log).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _latest_orders(held: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per order the last customer and total that are not null, and what they were before ``new``."""
    rows = new.select("order_id", "seq", "customer_id", F.col("total").cast("long").alias("total"))
    if held is None:
        held = rows.limit(0)
    rows = rows.unionByName(held.select("order_id", F.lit(None).cast("long").alias("seq"), "customer_id", "total"))
    earlier = F.col("seq").isNull()
    now = {c: F.max(F.when(~earlier & F.col(c).isNotNull(), F.struct("seq", c)))[c] for c in ("customer_id", "total")}
    was = {c: F.max(F.when(earlier, F.col(c))) for c in now}
    return rows.groupBy("order_id").agg(
        *[F.coalesce(now[c], was[c]).alias(c) for c in now], *[was[c].alias(f"was_{c}") for c in now]
    )


def _order_deltas(orders: DataFrame) -> DataFrame:
    """The changes that orders make to their customers' totals: minus the old total, plus the new one."""
    same = F.col("customer_id").eqNullSafe(F.col("was_customer_id")) & F.col("total").eqNullSafe(F.col("was_total"))
    changes = F.array(
        F.struct(F.col("was_customer_id").alias("customer_id"), (-F.col("was_total")).alias("total")),
        F.struct("customer_id", "total"),
    )
    return orders.where(~same).select(F.inline(changes)).where("customer_id is not null and total is not null")


def run_sales_by_country_job(
    spark: SparkSession,
    orders_dir: str,
    current_buyers: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Stream order events, join their total changes to current buyers and
    upsert totals per country, one table version per micro-batch (the trigger
    interval is the checkpoint interval, 10 s by default)."""
    from rivulet.sources.tables import stream_table

    orders = stream_table(spark, orders_dir, "shop_orders").select("order_id", "seq", "customer_id", "total")
    buyers = current_buyers.select("id", "country").where(F.col("country").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = upsert(batch, batch_id, f"{table_root}/orders", ["order_id"], _latest_orders)
        per_country = (
            _order_deltas(latest).join(buyers, F.col("customer_id") == F.col("id"))
            .groupBy("country")
            .agg(F.sum("total").alias("total"))
        )

        def merge(prev: DataFrame | None, d: DataFrame) -> DataFrame:
            if prev is None:
                return d
            return prev.unionByName(d).groupBy("country").agg(F.sum("total").alias("total"))

        upsert(per_country, batch_id, table_root, ["country"], merge)

    return run_batches(orders, checkpoint, apply, trigger or {"processingTime": "10 seconds"})
