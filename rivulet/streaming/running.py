"""Per-account running state over transaction streams: running totals, damped
averages and the shared pairing slot of two connected feeds.

What an account's next transactions need is held in a keyed table
(:mod:`rivulet.sinks.keyed_tables`).  Each micro-batch goes on from there with the same
spread scans as a stored table, so every row is emitted once with the value a batch run
gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.averages import damped_average, duplicate_where, halving_average, running_sum
from rivulet.operators.pairing import pair_sum, union_all
from rivulet.sinks.batches import read_latest, write_batch
from rivulet.sinks.keyed_tables import upsert
from rivulet.streaming.jobs import replaced, run_batches


def _resumed(held: DataFrame | None, new: DataFrame, order: str) -> DataFrame:
    """The rows of a micro-batch (``new``), and before them in ``order`` what is held of earlier ones."""
    rows = new.withColumn("new", F.lit(True))
    if held is None:
        return rows
    first = new.agg(F.min(order)).first()[0] or 0
    earlier = held.withColumn(order, F.lit(first - 1).cast("long")).withColumn("new", F.lit(False))
    return rows.unionByName(earlier, allowMissingColumns=True)


def run_running_totals(transactions: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Stream the running total of ``amount`` per account after every transaction into ``<root>/rows``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        def merge(held: DataFrame | None, new: DataFrame) -> DataFrame:
            totals = running_sum(_resumed(held, new, "seq"), "account_id", "amount", "seq").where("new")
            path = write_batch(totals.select("seq", "account_id", "running_total"), f"{root}/rows", batch_id)
            last = new.sparkSession.read.schema("seq long, account_id long, running_total double").parquet(path)
            last = last.groupBy("account_id").agg(F.max_by("running_total", "seq").alias("amount"))
            return replaced("account_id")(held, last)

        upsert(batch, batch_id, f"{root}/held", ["account_id"], merge)

    return run_batches(transactions.select("seq", "account_id", "amount"), checkpoint, apply, trigger)


def run_pair_sums(feeds: list[DataFrame], root: str, checkpoint: str, trigger: dict | None = None):
    """Connect transaction feeds; per account one slot is shared by all feeds.
    Every second record goes to ``<root>/rows`` with the slot's amount added."""
    columns = ["seq", "account_id", "ts_ms", "amount", "loc", "feed"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        def merge(held: DataFrame | None, new: DataFrame) -> DataFrame:
            rows = _resumed(held, new, "seq")
            write_batch(pair_sum(rows, "account_id", "amount", "seq").select(*columns), f"{root}/rows", batch_id)
            slots = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.max_by("amount", "seq").alias("amount"))
            return slots.where("n % 2 = 1").drop("n")

        upsert(batch, batch_id, f"{root}/held", ["account_id"], merge)

    return run_batches(union_all(*[f.select(*columns) for f in feeds]), checkpoint, apply, trigger)


def run_running_average_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint: str,
    small: float = 1.0,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """The running-average job as a stream: duplicate small transactions,
    damp-average per account in keyed state, then halve-average across all
    accounts.

    The halving average is one sequence over every record, so each
    micro-batch folds its records in ``(seq, copy)`` order starting from the
    last value of the previous batch, which is read from the committed output;
    within a batch the fold runs on the cut-into-ranges scan.  Output is
    committed per batch, so a replayed batch gives the same rows.
    """
    from rivulet.sources.tables import stream_table

    source = stream_table(spark, input_dir, "transactions", max_files_per_trigger).select("seq", "account_id", "amount")
    dup = duplicate_where(source, F.col("amount") < F.lit(small)).withColumn(
        "ord", F.col("seq") * F.lit(2) + F.col("copy")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        def merge(held: DataFrame | None, new: DataFrame) -> DataFrame:
            if held is not None:
                held = held.withColumn("amount", F.col("damped_avg") * F.col("records")).drop("damped_avg")
            rows = _resumed(held, new.withColumn("records", F.lit(1).cast("long")), "ord")
            damped = damped_average(rows, "account_id", "amount", "ord", records="records").persist()
            try:
                fold(damped.where("new").drop("new", "records"), batch_id)
                # Accounts without new records keep theirs: the held row is then their last.
                return damped.groupBy("account_id").agg(
                    F.sum("records").alias("records"), F.max_by("damped_avg", "ord").alias("damped_avg")
                ).localCheckpoint()
            finally:
                damped.unpersist()

        upsert(batch, batch_id, f"{output_dir}/held", ["account_id"], merge)

    def fold(batch: DataFrame, batch_id: int) -> None:
        previous = read_latest(spark, f"{output_dir}/last", before=batch_id)
        rows = batch
        if previous is not None:
            # The previous batch's last value enters the fold as its first
            # element, at the previous batch's last position.
            seed = previous.select(
                F.lit(None).cast("long").alias("seq"), F.lit(None).cast("int").alias("copy"),
                F.lit(None).cast("long").alias("account_id"), F.lit(None).cast("double").alias("amount"),
                F.col("halving_avg").alias("damped_avg"), F.col("ord"),
            )
            rows = seed.unionByName(batch)
        halved = halving_average(rows, "damped_avg", "ord").where(F.col("seq").isNotNull())
        out = write_batch(halved.select("seq", "copy", "account_id", "amount", "damped_avg", "halving_avg", "ord"),
                          f"{output_dir}/rows", batch_id)
        last = spark.read.parquet(out).orderBy(F.col("ord").desc()).limit(1)
        if previous is not None and last.isEmpty():
            last = previous
        if not last.isEmpty():
            write_batch(last.select("ord", "halving_avg"), f"{output_dir}/last", batch_id)

    return run_batches(dup, checkpoint, apply, trigger)
