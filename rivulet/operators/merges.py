"""Keyed merge policies for change rows: keep last, keep first, partial update
and per-column aggregation.

All are plain ``groupBy(keys)`` aggregates.  "Last" and "first" are ``max`` /
``min`` of a struct led by the order column, which Spark combines map-side, so
a key with a third of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], seq: str, agg) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = [seq] + [c for c in rest if c != seq]
    best = agg(F.struct(*[F.col(c) for c in ordered])).alias("__row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("__row")[c].alias(c) for c in rest])


def keep_last(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The row with the largest ``seq`` per key, all columns as they are."""
    return _pick(df, keys, seq, F.max)


def keep_first(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The row with the smallest ``seq`` per key."""
    return _pick(df, keys, seq, F.min)


def partial_update(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Per key, each column keeps its last non-null value by ``seq``; ``seq``
    itself is the key's largest."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != seq]
    aggs = [F.max(seq).alias(seq)] + [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq))).alias(c) for c in rest
    ]
    return df.groupBy(*keys).agg(*aggs).select(*keys, seq, *rest)


def merge_aggregate(df: DataFrame, keys: Sequence[str], funcs: Mapping[str, Column]) -> DataFrame:
    """Per key, one aggregate expression per output column."""
    return df.groupBy(*keys).agg(*[e.alias(name) for name, e in funcs.items()])
