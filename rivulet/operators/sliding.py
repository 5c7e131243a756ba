"""Per-event window updates, lateness, the latest-event reduce and the
trailing count over keyed events.

Per-event firing: a sliding window emits an updated result for every event
that enters it, and once more when it closes.  Lateness: an event enters a
window only if the window's end is still after the watermark, i.e. the largest
timestamp among earlier arrivals minus the allowed disorder; otherwise it is
dropped from that window alone.

Window groups ``(key, window_start)`` are bounded by time, so per-window
computations use plain window functions partitioned by both.  Scans over a
whole key use the skew-safe scans of :mod:`rivulet.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Prefix, keyed_prefix, plan_buckets
from rivulet.operators.windows import window_starts


def with_watermark_before(events: DataFrame, seq: str, ts: str, out: str = "watermark_base") -> DataFrame:
    """Add the largest ``ts`` among all earlier arrivals (any key); null for the first."""
    return keyed_prefix(events, [], seq, [Prefix(out, "max", F.col(ts), inclusive=False)])


def window_entries(
    events: DataFrame, seq: str, ts: str, size_ms: int, step_ms: int, delay_ms: int,
    initial_watermark_ms: int | None = None,
) -> DataFrame:
    """One row per event and sliding window holding it, with ``entered``:
    whether the window was still open when the event arrived.

    ``initial_watermark_ms`` is a watermark already in force before the first
    event (as when a job resumes)."""
    based = with_watermark_before(events, seq, ts, "__m")
    exploded = based.withColumn("window_start", F.explode(window_starts(F.col(ts), size_ms, step_ms)))
    watermark = F.col("__m") - F.lit(delay_ms)
    if initial_watermark_ms is not None:
        watermark = F.greatest(watermark, F.lit(initial_watermark_ms))
    entered = F.coalesce(F.col("window_start") + F.lit(size_ms) > watermark, F.lit(True))
    return exploded.withColumn("entered", entered).drop("__m")


def _with_closing_rows(rows: DataFrame, key: str, last: Column, per_event: list[Column], closing: list[Column]) -> DataFrame:
    """Each row as its per-event output, and the window's last row once more
    as the closing output; one pass, no second aggregation of the input."""
    out = F.filter(
        F.array(F.struct(*per_event), F.when(last, F.struct(*closing))), lambda r: r.isNotNull()
    )
    return rows.select(key, "window_start", F.inline(out))


def sliding_updates(entries: DataFrame, key: str, seq: str, ts: str) -> DataFrame:
    """Per-event rows (``is_final`` false, the window's count after the event)
    and one closing row per key and window (``is_final`` true, all its events
    and their largest timestamp), over the entered rows of ``entries``."""
    # Windows are computed per (key, window); shuffling on exactly that keeps
    # the work spread even when the lateness scan left everything in one task.
    entered = entries.where("entered").repartition(key, "window_start")
    w = Window.partitionBy(key, "window_start").orderBy(seq)
    whole = Window.partitionBy(key, "window_start")
    counted = entered.select(
        key,
        "window_start",
        seq,
        ts,
        F.row_number().over(w).cast("bigint").alias("__n"),
        F.count(F.lit(1)).over(whole).alias("__all"),
        F.max(ts).over(whole).alias("__newest"),
    )
    return _with_closing_rows(
        counted,
        key,
        F.col("__n") == F.col("__all"),
        [F.col(seq).alias("trigger_seq"), F.col(ts).alias("ts_ms"), F.col("__n").alias("count"),
         F.lit(False).alias("is_final")],
        [F.lit(None).cast("bigint").alias("trigger_seq"), F.col("__newest").alias("ts_ms"),
         F.col("__all").alias("count"), F.lit(True).alias("is_final")],
    )


def _advance(v: Column, j: Column) -> Column:
    # Count after j steps of  x -> (x if x != 0 else 1) + 1  from x = v.
    return v + j + F.when((v <= 0) & (v + j >= 1), F.lit(1)).otherwise(F.lit(0))


def latest_fold(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    ts: str,
    seed: str,
    payload: Sequence[str],
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """The rolling reduce that keeps the event with the greatest timestamp.

    Held state starts as the first event with its ``seed`` count.  A newer
    event (greater ``ts``) takes over with count ``c(held) + 1``; an older or
    equal one leaves the held event in place with count ``c(new) + 1``, where
    ``c(x)`` reads a zero count as 1.  Adds ``__k`` (events so far),
    ``h_*`` (the held event's ``seq``, ``ts`` and payload after this event) and
    ``h_count`` (its count).  A null seed counts as 0; the first event shows its own as it is.

    The fold has a closed form: the held event is the earliest event with the
    greatest timestamp so far, and the count is the last reset's seed advanced
    by the number of events since, so it runs as two prefix scans.
    """
    keys = list(keys)
    # Both scans cut the same keys at the same places; plan that once.
    buckets = plan_buckets(df, seq, rows_per_bucket, keys)
    if buckets is None:
        rows_per_bucket = None
    held = F.struct(
        F.col(ts).alias("t"), (-F.col(seq)).alias("ns"), F.col(seq).alias("s"), *[F.col(c).alias(c) for c in payload]
    )
    seed0 = F.coalesce(F.col(seed), F.lit(0))
    first = keyed_prefix(
        df,
        keys,
        seq,
        [
            Prefix("__k", "count", F.lit(1)),
            Prefix("__pm", "max", F.col(ts), inclusive=False),
            Prefix("__h", "max", held),
            Prefix("__first", "min", F.struct(F.col(seq).alias("s"), seed0.alias("c"))),
        ],
        rows_per_bucket,
        buckets,
    )
    reset = (F.col("__k") > 1) & (F.col(ts) <= F.col("__pm"))
    second = keyed_prefix(
        first,
        keys,
        seq,
        [Prefix("__lr", "max", F.when(reset, F.struct(F.col("__k").alias("k"), seed0.alias("c"))))],
        rows_per_bucket,
        buckets,
    )
    count = (
        F.when(F.col("__k") == 1, F.col(seed))
        .when(F.col("__lr").isNull(), _advance(F.col("__first")["c"], F.col("__k") - 1))
        .otherwise(_advance(F.col("__lr")["c"], F.lit(1) + F.col("__k") - F.col("__lr")["k"]))
    )
    return second.select(
        *df.columns,
        "__k",
        F.col("__h")["s"].alias("h_seq"),
        F.col("__h")["t"].alias("h_ts"),
        *[F.col("__h")[c].alias(f"h_{c}") for c in payload],
        count.alias("h_count"),
    )


def sliding_resetting_updates(entries: DataFrame, key: str, seq: str, ts: str, seed: str, bag: str) -> DataFrame:
    """Per-event and closing rows of the sliding windows with the resetting
    count of :func:`latest_fold`, folded per key and window over entered events.
    Counts below 1 are reported as 1."""
    entered = entries.where("entered").drop("entered").repartition(key, "window_start")
    folded = latest_fold(entered, [key, "window_start"], seq, ts, seed, [bag], rows_per_bucket=None)
    shown = F.when(F.coalesce(F.col("h_count"), F.lit(0)) > 0, F.col("h_count")).otherwise(F.lit(1))
    folded = folded.withColumn(
        "__last", F.col("__k") == F.count(F.lit(1)).over(Window.partitionBy(key, "window_start"))
    )
    held = [F.col("h_seq").alias("seq"), F.col("h_ts").alias("ts_ms"), shown.alias("count"),
            F.col(f"h_{bag}").alias("bag")]
    return _with_closing_rows(
        folded,
        key,
        F.col("__last"),
        [F.col(seq).alias("trigger_seq"), *held, F.lit(False).alias("is_final")],
        [F.lit(None).cast("bigint").alias("trigger_seq"), *held, F.lit(True).alias("is_final")],
    )


_TRAILING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("running_count", T.LongType()),
        T.StructField("window_start", T.LongType()),
    ]
)


# Rows per trailing-count group the cuts aim for.
TRAILING_GROUP_ROWS = 200_000


def earlier_below(rank: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """For each place, how many places up to it, itself included, have a ``rank`` below its ``bound``.

    Neighbouring runs of doubling length are compared: each place of a right-hand run is
    looked up in the sorted left-hand one.
    """
    total, place, span = (rank < bound).astype(np.int64), np.arange(len(rank)), int(max(rank.max(), bound.max())) + 1
    width = 1
    while width < len(rank):
        run = place // width
        left = run % 2 == 0
        ordered = np.sort(run[left] * span + rank[left])
        base = (run[~left] - 1) * span
        total[~left] += np.searchsorted(ordered, base + bound[~left]) - np.searchsorted(ordered, base)
        width *= 2
    return total


def _trailing_group(size_ms: int):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        own, ts = pdf["own"].to_numpy(dtype=bool), pdf["ts_ms"].to_numpy(dtype=np.int64)
        # Places on one line, where the times of each key lie together, far from the next key's.
        _, key = np.unique(pdf["key"].to_numpy(dtype=np.int64), return_inverse=True)
        low = ts.min() - size_ms
        place = key * (ts.max() - low + 1) + ts - low
        line = np.unique(place)
        rank = np.searchsorted(line, place)
        found = earlier_below(rank, rank + 1) - earlier_below(rank, np.searchsorted(line, place - size_ms, "right"))
        res = pdf.loc[own, ["seq", "key", "ts_ms"]].copy()
        res["running_count"] = found[own]
        res["window_start"] = res["ts_ms"] - size_ms
        return res

    return count


def trailing_count(
    events: DataFrame, key: str, seq: str, ts: str, size_ms: int, group_rows: int = TRAILING_GROUP_ROWS
) -> DataFrame:
    """For each event, the number of its key's events that arrived no later
    (``seq`` up to its own) with a timestamp in ``(ts - size_ms, ts]``.

    Time is cut into cells of ``size_ms``, and cells that follow one another are put
    together up to ``group_rows`` rows, so a stray timestamp makes no group larger.  A cell
    with more rows is dealt into slots by the key.  The range of an event reaches into the
    cell before its own at most, so each group also gets a copy of that one.  Inside a
    group, earlier arrivals are counted by merging sorted runs, without forming pairs.
    """
    base = events.where(F.col(ts).isNotNull()).select(
        F.col(key).alias("key"), F.col(seq).alias("seq"), F.col(ts).alias("ts_ms"),
        F.floor(F.col(ts) / F.lit(size_ms)).alias("cell"),
    )
    # One row for each cell that holds events: their number grows with time, not with the data.
    line = Window.orderBy("cell")
    cells = base.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select(
        "cell", "n", F.coalesce(F.sum("n").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    slots = F.ceil(F.sum("n").over(Window.partitionBy("part")) / F.lit(group_rows))
    cells = cells.withColumn("part", F.floor(F.col("before") / F.lit(group_rows))).select("cell", F.struct("part", slots.alias("slots")).alias("at"))
    after = F.lead(F.struct("cell", "at")).over(line)
    # A cell's rows go to its own group and, where that is another one, to the next cell's.
    copy = F.when((after["cell"] == F.col("cell") + 1) & (after["at"]["part"] != F.col("at.part")), F.struct(F.lit(False).alias("own"), after["at"].alias("at")))
    dealt = cells.select("cell", F.array_compact(F.array(F.struct(F.lit(True).alias("own"), "at"), copy)).alias("dealt"))
    rows = base.join(dealt, "cell").select("key", "seq", "ts_ms", F.inline("dealt"))
    slot = F.pmod(F.xxhash64("key"), F.col("at.slots"))
    return rows.groupBy(F.col("at.part"), slot).applyInPandas(_trailing_group(size_ms), _TRAILING_SCHEMA)
