"""Running aggregates over transactions in arrival order.

* ``running_sum`` and ``running_mean``: exact prefix sums per key.
* ``damped_average``: per key ``a(n) = (a(n-1) + x(n)) / n`` with ``a(0) = 0``.
  This is *not* a mean (10, 20, 30 give 10, 15, 15).
* ``halving_average``: ``g(1) = x(1)``, ``g(n) = (g(n-1) + x(n)) / 2`` across
  a key or the whole table.
* ``duplicate_where``: emit rows matching a predicate twice.

All of them run on the skew-safe scans of :mod:`rivulet.operators.ordered`,
so neither a hot account nor the whole-table order lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Prefix, keyed_prefix

# Records per block, and the number of blocks after which nothing of a value is left in
# double precision: 24 numbers up to 1e12 have a product below 1e308, and 264! or
# 2**2560 divide any double to 0.
DAMPED_BLOCK, DAMPED_REACH = 24, 12
HALVING_BLOCK, HALVING_REACH = 512, 6


def duplicate_where(df: DataFrame, predicate: Column, copy: str = "copy") -> DataFrame:
    """Every row once with ``copy = 0``, and rows matching ``predicate`` again with ``copy = 1``."""
    n = F.when(F.coalesce(predicate, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(copy, F.explode(F.sequence(F.lit(0), n)))


def running_sum(
    df: DataFrame, key: str, value: str, seq: str, out: str = "running_total",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """The key's total of ``value`` over rows up to and including this one."""
    return keyed_prefix(df, [key], seq, [Prefix(out, "sum", F.col(value))], rows_per_bucket)


def running_mean(
    df: DataFrame, key: str, value: str, seq: str,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """True running mean and count of ``value`` per key."""
    scanned = keyed_prefix(
        df,
        [key],
        seq,
        [Prefix("__sum", "sum", F.col(value)), Prefix("running_count", "count", F.col(value))],
        rows_per_bucket,
    )
    return scanned.withColumn("running_mean", F.col("__sum") / F.col("running_count")).drop("__sum")


def _carried(parts: DataFrame, keys: Sequence[str], reach: int, fade: Column) -> DataFrame:
    """What earlier blocks add to the average at the start of each block.

    ``parts`` has a block's own contribution ``__b`` to the average at its end; ``fade`` is
    what is left of it ``__o`` blocks later, and 0 in double precision beyond ``reach``.
    """
    later = parts.withColumn("__o", F.explode(F.sequence(F.lit(1), F.lit(reach))))
    later = later.select(*keys, (F.col("__block") + F.col("__o")).alias("__block"), (F.col("__b") * fade).alias("__b"))
    return later.groupBy(*keys, "__block").agg(F.sum("__b").alias("__carry"))


def damped_average(
    df: DataFrame, key: str, value: str, seq: str, out: str = "damped_avg",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET, records: str | None = None,
) -> DataFrame:
    """Per key, ``a(n) = (a(n-1) + x(n)) / n`` after every record; a null counts as 0.

    In a block of records, ``a(n)`` times the product of the block's numbers up to ``n`` is a
    running sum.  A key's first row may stand for the ``n`` records before: its ``records``
    column then holds ``n``, which is 1 in all other rows, and its value is ``n * a(n)``.
    """
    number = Prefix("__n", "sum", F.col(records)) if records else Prefix("__n", "count", F.lit(1))
    d = keyed_prefix(df, [key], seq, [number], rows_per_bucket)
    d = d.withColumn("__block", F.expr(f"(__n - 1) div {DAMPED_BLOCK}"))
    w = Window.partitionBy(key, "__block").orderBy("__n").rowsBetween(Window.unboundedPreceding, 0)
    x, n = F.coalesce(F.col(value).cast("double"), F.lit(0.0)), F.col("__n").cast("double")
    d = d.withColumn("__p", F.product(n).over(w))
    d = d.withColumn("__s", F.sum(x * F.col("__p") / n).over(w))
    full = d.where(F.col("__n") % DAMPED_BLOCK == 0).select(key, "__block", (F.col("__s") / F.col("__p")).alias("__b"))
    numbers = F.sequence((F.col("__block") + 1) * DAMPED_BLOCK + 1, (F.col("__block") + F.col("__o")) * DAMPED_BLOCK)
    fade = F.when(F.col("__o") == 1, 1.0).otherwise(F.aggregate(numbers, F.lit(1.0), lambda left, k: left / k))
    d = d.join(_carried(full, [key], DAMPED_REACH, fade), [key, "__block"], "left")
    total = F.coalesce("__carry", F.lit(0.0)) + F.col("__s")
    return d.withColumn(out, total / F.col("__p")).drop("__n", "__block", "__p", "__s", "__carry")


def halving_average(
    df: DataFrame, value: str, seq: str, key: Sequence[str] = (), out: str = "halving_avg",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``g(1) = x(1)``, ``g(n) = (g(n-1) + x(n)) / 2`` in ``seq`` order; a null counts as 0.

    With no ``key`` the order is the whole table's.  In a block of records, ``g(n)`` times
    a power of two is a running sum, and such a factor costs no precision.
    """
    keys = list(key)
    d = keyed_prefix(df, keys, seq, [Prefix("__n", "count", F.lit(1))], rows_per_bucket)
    d = d.withColumn("__block", F.expr(f"(__n - 1) div {HALVING_BLOCK}"))
    w = Window.partitionBy(*keys, "__block").orderBy("__n").rowsBetween(Window.unboundedPreceding, 0)
    x = F.coalesce(F.col(value).cast("double"), F.lit(0.0)) * F.when(F.col("__n") == 1, 2.0).otherwise(1.0)
    d = d.withColumn("__p", F.pow(F.lit(2.0), (F.col("__n") - 1) % HALVING_BLOCK + 1))
    d = d.withColumn("__s", F.sum(x * F.col("__p") / 2).over(w))
    full = d.where(F.col("__n") % HALVING_BLOCK == 0).select(*keys, "__block", (F.col("__s") / F.col("__p")).alias("__b"))
    fade = F.pow(F.lit(2.0), -HALVING_BLOCK * (F.col("__o") - 1))
    d = d.join(_carried(full, keys, HALVING_REACH, fade), [*keys, "__block"], "left")
    total = F.coalesce("__carry", F.lit(0.0)) + F.col("__s")
    return d.withColumn(out, total / F.col("__p")).drop("__n", "__block", "__p", "__s", "__carry")


def running_average_job(
    df: DataFrame, key: str = "account_id", amount: str = "amount", seq: str = "seq",
    small: float = 1.0, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Duplicate small transactions, damp-average per account, then halve-average
    across all accounts, in ``(seq, copy)`` order; one row per emitted record."""
    dup = duplicate_where(df, F.col(amount) < F.lit(small))
    # One arrival number per emitted record: copies sort right after their original.
    dup = dup.withColumn("__ord", F.col(seq) * F.lit(2) + F.col("copy"))
    damped = damped_average(dup, key, amount, "__ord", rows_per_bucket=rows_per_bucket)
    halved = halving_average(damped, "damped_avg", "__ord", rows_per_bucket=rows_per_bucket)
    return halved.drop("__ord")
