"""Streaming window jobs: per-event sliding updates with a closing row, and
the largest transaction per tumbling window.

Lateness is per window: an event enters a window only while the window's end
is after the watermark.  Spark drops a row in a stateful step when its
watermarked column is behind the watermark, so the column that step sees is
the *window end* of the row, while the watermark itself is measured on the
event time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.operators.windows import window_start, window_starts
from rivulet.streaming.state import WATERMARK_DELAY_KEY

UPDATE_SCHEMA = "key long, window_start long, trigger_seq long, ts_ms long, count long, is_final boolean"
_COLUMNS = ["key", "window_start", "trigger_seq", "ts_ms", "count", "is_final"]
_WINDOW = ["key", "window_start"]
_HELD = [*_WINDOW, "count", "newest"]

# Windows whose state is held together: those that begin in one stretch of time, dealt into
# slots by key and window.
STRETCH_MS, SLOTS = 3_600_000, 16


def _window_updates(size_ms: int):
    def step(group, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed = np.frombuffer(state.get[0] if state.exists else b"", dtype=np.int64)
        held = pd.DataFrame(packed.reshape(len(_HELD), -1).T, columns=_HELD)
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
            rows = rows[[*_WINDOW, "seq", "ts_ms"]].merge(held[[*_WINDOW, "count"]], "left", _WINDOW)
            before = rows["count"].fillna(0).astype("int64")
            rows["count"] = before + rows.groupby(_WINDOW).cumcount() + 1
            yield rows.rename(columns={"seq": "trigger_seq"}).assign(is_final=False)[_COLUMNS]
            both = pd.concat([held, rows.rename(columns={"ts_ms": "newest"})[_HELD]], ignore_index=True)
            held = both.groupby(_WINDOW, as_index=False).max()
        watermark = state.getCurrentWatermarkMs()
        closed = held["window_start"] + size_ms <= watermark
        yield held[closed].rename(columns={"newest": "ts_ms"}).assign(trigger_seq=None, is_final=True)[_COLUMNS]
        held = held[~closed]
        if held.empty:
            state.remove()
            return
        state.update((held[_HELD].to_numpy(dtype=np.int64).T.tobytes(),))
        state.setTimeoutTimestamp(int(held["window_start"].min()) + size_ms - 1)

    return step


def sliding_update_stream(
    events: DataFrame, size_ms: int = 10_000, step_ms: int = 2_000, delay: str = "1000 seconds"
) -> DataFrame:
    """Per key and sliding window: a row with the updated count for every
    entering event, and a closing row (``is_final``) once the watermark passes
    the window's end (``append`` mode).

    Many windows share one piece of state and one timer, and are counted
    together.  A hot key's windows lie in different pieces, so its events are
    spread over tasks instead of being folded by one.
    """
    delay_ms = int(pd.Timedelta(delay).total_seconds() * 1000)
    timed = (
        events.select("seq", "key", "ts_ms")
        .withColumn("__event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("__event_time", delay)
        .withColumn("window_start", F.explode(window_starts(F.col("ts_ms"), size_ms, step_ms)))
        .withColumn("__event_time", F.timestamp_millis(F.col("window_start") + F.lit(size_ms)))
        .withMetadata("__event_time", {WATERMARK_DELAY_KEY: delay_ms})
    )
    timed = timed.withColumn("stretch", window_start(F.col("window_start"), STRETCH_MS)).withColumn(
        "slot", F.pmod(F.xxhash64(*_WINDOW), F.lit(SLOTS))
    )
    return timed.groupBy("stretch", "slot").applyInPandasWithState(
        _window_updates(size_ms), UPDATE_SCHEMA, "windows binary", "append", GroupStateTimeout.EventTimeTimeout,
    )


def largest_per_window_stream(transactions: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per account and tumbling event-time window, the transaction with the
    largest amount (smallest ``seq`` on ties), emitted when the window closes
    (``append`` mode)."""
    size_ms = int(pd.Timedelta(size).total_seconds() * 1000)
    timed = transactions.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
    best = F.max(F.struct(F.col("amount").alias("__a"), (-F.col("seq")).alias("__s"),
                          *[F.col(c) for c in ["seq", "ts_ms", "amount", "loc", "feed"]])).alias("__best")
    per_window = timed.groupBy("account_id", F.window("event_time", size)).agg(best)
    return per_window.select(
        "account_id",
        F.unix_millis(F.col("window")["start"]).alias("window_start_ms"),
        (F.unix_millis(F.col("window")["start"]) + F.lit(size_ms)).alias("window_end_ms"),
        *[F.col("__best")[c].alias(c) for c in ["seq", "ts_ms", "amount", "loc", "feed"]],
    )

