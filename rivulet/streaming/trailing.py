"""The trailing count as a long-running stream with state eviction.

Per key, state keeps the timestamps of retained events.  Each arriving event
(in ``seq`` order within a micro-batch) is counted against the retained
timestamps in ``(ts - size, ts]`` plus itself.  Timestamps below
``watermark - size`` can no longer matter to on-time events and are evicted,
so a very late event sees only what is still retained.  An event-time timer
drops a key's state once everything in it is evictable.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.streaming.state import timers_only_watermark

STATE_SCHEMA = "ts array<long>"
OUTPUT_SCHEMA = "seq long, key long, ts_ms long, running_count long, window_start long"
_COLUMNS = ["seq", "key", "ts_ms", "running_count", "window_start"]


def _counter(size_ms: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame(columns=_COLUMNS)
            return
        kept = list(state.get[0]) if state.exists else []
        floor = state.getCurrentWatermarkMs() - size_ms
        kept = kept[bisect_right(kept, floor - 1):]
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        out = []
        k = int(key[0])
        for seq, ts in zip(rows["seq"].tolist(), rows["ts_ms"].tolist()):
            insort(kept, ts)
            n = bisect_right(kept, ts) - bisect_right(kept, ts - size_ms)
            out.append((seq, k, ts, n, ts - size_ms))
        if kept:
            state.update((kept,))
            state.setTimeoutTimestamp(max(kept[-1] + size_ms, state.getCurrentWatermarkMs()))
        else:
            state.remove()
        yield pd.DataFrame(out, columns=_COLUMNS)

    return step


def trailing_count_stream(events: DataFrame, size_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """Trailing counts of a streaming keyed-event DataFrame (``append`` mode).

    ``delay_ms`` is the disorder the watermark allows before eviction.
    """
    clocked = timers_only_watermark(events.select("seq", "key", "ts_ms"), "ts_ms", delay_ms)
    return clocked.groupBy("key").applyInPandasWithState(
        _counter(size_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
