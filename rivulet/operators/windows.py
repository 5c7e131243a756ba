"""Event-time windows over epoch-millisecond columns.

Windows are half-open ``[start, start + size)`` with starts aligned to
multiples of the slide from epoch 0 (negative starts included).  Tumbling
windows aggregate with ``groupBy`` (map-side partial aggregation, so a hot key
is pre-combined before the shuffle); sliding windows first expand each row
into the windows that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts``."""
    return ts - F.pmod(ts, F.lit(size_ms))


def window_starts(ts: Column, size_ms: int, step_ms: int) -> Column:
    """All starts ``s`` (multiples of ``step_ms``) with ``s <= ts < s + size_ms``."""
    first = ts - F.lit(size_ms - 1)
    first = first + F.pmod(-first, F.lit(step_ms))
    return F.sequence(first, window_start(ts, step_ms), F.lit(step_ms))


def explode_windows(df: DataFrame, ts: str, size_ms: int, step_ms: int, out: str = "window_start") -> DataFrame:
    """One row per input row and sliding window that holds it."""
    return df.withColumn(out, F.explode(window_starts(F.col(ts), size_ms, step_ms)))


def window_max_row(
    df: DataFrame, key: str, amount: str, clock: str, seq: str, size_ms: int, cols: Sequence[str]
) -> DataFrame:
    """Per key and tumbling window, the whole row with the largest ``amount``;
    the smallest ``seq`` wins a tie."""
    best = F.max(
        F.struct(F.col(amount).alias("__a"), (-F.col(seq)).alias("__s"), *[F.col(c) for c in cols])
    ).alias("__best")
    ws = window_start(F.col(clock), size_ms)
    return (
        df.groupBy(F.col(key), ws.alias("window_start_ms"))
        .agg(best)
        .select(
            key,
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            *[F.col("__best")[c].alias(c) for c in cols],
        )
    )


def window_max_amount(df: DataFrame, key: str, amount: str, clock: str, seq: str, size_ms: int) -> DataFrame:
    """Per key and tumbling window, the largest positive amount and its clock
    (smallest ``seq`` among ties), else ``(0.0, 0)``."""
    pos = F.col(amount) > 0
    best = F.max(F.when(pos, F.struct(F.col(amount).alias("a"), (-F.col(seq)).alias("s"), F.col(clock).alias("t"))))
    ws = window_start(F.col(clock), size_ms)
    return (
        df.groupBy(F.col(key), ws.alias("window_start_ms"))
        .agg(best.alias("__best"))
        .select(
            key,
            "window_start_ms",
            F.coalesce(F.col("__best")["a"], F.lit(0.0)).alias("max_amount"),
            F.coalesce(F.col("__best")["t"], F.lit(0).cast("bigint")).alias("max_ts_ms"),
        )
    )


def sliding_counts(df: DataFrame, key: str, ts: str, size_ms: int, step_ms: int) -> DataFrame:
    """Per key and sliding window, the number of rows it holds."""
    return (
        explode_windows(df.select(key, ts), ts, size_ms, step_ms)
        .groupBy(key, "window_start")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
        .select(key, "window_start", "window_end", "events")
    )
