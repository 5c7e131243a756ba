"""Histories of keyed tables: change logs, validity ranges, and totals over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Prefix, keyed_prefix


def with_previous(
    df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], name: str = "before",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``df`` with the struct ``name``: ``order`` and ``values`` of the key's row before, null for its first."""
    return keyed_prefix(df, keys, order, [Prefix(name, "max", F.struct(order, *values), inclusive=False)], rows_per_bucket)


def validity_ranges(
    df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Versions of each key: ``valid_from``, ``valid_to`` and ``values``.

    Neighbouring rows with equal ``values`` (null equals null only) are one version.  It
    holds from the ``order`` of its first row up to the next version's; the current
    version's ``valid_to`` is null.  Copies of a row change nothing.
    """
    seen = with_previous(df.select(*keys, order, *values).distinct(), keys, order, values, "before", rows_per_bucket)
    same = F.col("before").isNotNull()
    for value in values:
        same &= F.col(value).eqNullSafe(F.col("before")[value])
    starts = seen.where(~same).withColumn("back", -F.col(order))
    # Looking back along the reversed order gives the start of the next version.
    ends = keyed_prefix(starts, keys, "back", [Prefix("next", "max", F.col("back"), inclusive=False)], rows_per_bucket)
    return ends.select(*keys, F.col(order).alias("valid_from"), (-F.col("next")).alias("valid_to"), *values)


def total_changes(
    deltas: DataFrame, key: str, order: str, amount: Column, parts: Column, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each moment at which a key's total changes: ``old_total`` and ``total``.

    ``amount`` is what a row adds to the total and ``parts`` how many summands; a key
    without summands has no total (null).  Rows with equal ``order`` take effect together.
    """
    steps = deltas.groupBy(key, order).agg(F.sum(amount).alias("amount"), F.sum(parts).alias("parts"))
    sums = [Prefix("after", "sum", F.col("amount")), Prefix("held", "sum", F.col("parts"))]
    run = keyed_prefix(steps.where((F.col("amount") != 0) | (F.col("parts") != 0)), [key], order, sums, rows_per_bucket)
    before = F.when(F.col("held") != F.col("parts"), F.col("after") - F.col("amount"))
    changes = run.select(key, order, before.alias("old_total"), F.when(F.col("held") != 0, F.col("after")).alias("total"))
    return changes.where(~F.col("old_total").eqNullSafe(F.col("total")))
