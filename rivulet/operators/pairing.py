"""Two-input operators: slot pairing of connected streams and tagged merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Prefix, keyed_prefix


def pair_sum(
    df: DataFrame, key: str, amount: str, seq: str,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per key, one slot shared by all inputs: odd records fill it, even records
    are emitted with the slot's amount added and empty it.

    ``df`` is the union of the connected inputs, ordered by ``seq``.  Two
    records of the same input may pair; an unpaired last record is not emitted.
    """
    scanned = keyed_prefix(
        df,
        [key],
        seq,
        [
            Prefix("__n", "count", F.lit(1)),
            Prefix("__prev", "max", F.struct(F.col(seq).alias("s"), F.col(amount).alias("a")), inclusive=False),
        ],
        rows_per_bucket,
    )
    return (
        scanned.where(F.col("__n") % 2 == 0)
        .withColumn(amount, F.col(amount) + F.col("__prev")["a"])
        .drop("__n", "__prev")
    )


def tag_merge(left: DataFrame, right: DataFrame, left_tag: Column, right_tag: Column,
              left_source: str, right_source: str, seq: str = "seq") -> DataFrame:
    """Merge two differently typed inputs into ``(source, seq, tag)`` rows, in no set order."""
    return left.select(F.lit(left_source).alias("source"), F.col(seq).alias("seq"), left_tag.alias("tag")).unionByName(
        right.select(F.lit(right_source).alias("source"), F.col(seq).alias("seq"), right_tag.alias("tag"))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
