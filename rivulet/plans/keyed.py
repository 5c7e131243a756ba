"""Jobs over keyed test events (``keyed_events``) and control commands
(``commands``): sliding windows with per-event updates, lateness, the
latest-event reduce, the trailing count and the tagged merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import pairing, sliding, windows
from rivulet.operators.ordered import Prefix, keyed_prefix
from rivulet.sources.tables import read_table

SIZE_MS = 10_000
STEP_MS = 2_000
DELAY_MS = 1_000_000
TRAILING_MS = 10_000


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyed_events")


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per key and 10-second window sliding by 2 seconds; nothing is late."""
    return windows.sliding_counts(_events(spark, tables_dir), "key", "ts_ms", SIZE_MS, STEP_MS)


def late_window_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event and sliding window it was dropped from because the window
    had closed (end at or before the watermark) when it arrived."""
    entries = sliding.window_entries(
        _events(spark, tables_dir).select("seq", "key", "ts_ms"), "seq", "ts_ms", SIZE_MS, STEP_MS, DELAY_MS
    )
    return entries.where(~F.col("entered")).select("seq", "key", "ts_ms", "window_start")


def sliding_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updated count per key and sliding window after every entering event,
    plus a closing row per window."""
    entries = sliding.window_entries(
        _events(spark, tables_dir).select("seq", "key", "ts_ms"), "seq", "ts_ms", SIZE_MS, STEP_MS, DELAY_MS
    )
    return sliding.sliding_updates(entries, "key", "seq", "ts_ms").select(
        "key", "window_start", "trigger_seq", "ts_ms", "count", "is_final"
    )


def sliding_updates_resetting_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sliding per-event updates with the resetting count that keeps the
    latest event and restarts on disorder."""
    entries = sliding.window_entries(
        _events(spark, tables_dir).select("seq", "key", "ts_ms", "running_count", "bag"),
        "seq", "ts_ms", SIZE_MS, STEP_MS, DELAY_MS,
    )
    return sliding.sliding_resetting_updates(entries, "key", "seq", "ts_ms", "running_count", "bag").select(
        "key", "window_start", "trigger_seq", "seq", "ts_ms", "count", "bag", "is_final"
    )


def latest_with_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the rolling reduce keeping the latest event, after every event."""
    ev = _events(spark, tables_dir).select("seq", "key", "ts_ms", "running_count", "bag")
    folded = sliding.latest_fold(ev, ["key"], "seq", "ts_ms", "running_count", ["bag"])
    return folded.select(
        F.col("seq").alias("trigger_seq"),
        "key",
        F.col("h_seq").alias("seq"),
        F.col("h_ts").alias("ts_ms"),
        F.coalesce("h_count", F.lit(0)).alias("running_count"),
        F.col("h_bag").alias("bag"),
    )


def trailing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each event, its key's already-arrived events in the trailing 10 s."""
    return sliding.trailing_count(_events(spark, tables_dir), "key", "seq", "ts_ms", TRAILING_MS)


def tag_merge_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands and keyed events merged into ``cmd: <ts>`` / ``event: <ts>`` strings."""
    commands = read_table(spark, tables_dir, "commands")
    events = _events(spark, tables_dir)
    return pairing.tag_merge(
        commands,
        events,
        F.concat(F.lit("cmd: "), F.col("ts_ms").cast("string")),
        F.concat(F.lit("event: "), F.col("ts_ms").cast("string")),
        "cmd",
        "event",
    )


def controlled_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of events per key that commands pause, resume and reset.

    The last ``pause`` or ``resume`` before an event says whether it counts, and the number
    of resets before it which count it belongs to.
    """
    words = F.transform("bag", lambda w: F.lower(F.regexp_replace(w, r"^\s+|\s+$", "")))
    switches = F.filter(words, lambda w: w.isin("pause", "resume"))
    commands = read_table(spark, tables_dir, "commands").select(
        "seq", F.lit(0).alias("side"),
        F.when(F.size(switches) > 0, F.struct("seq", (F.element_at(switches, -1) == "pause").alias("paused"))).alias("switch"),
        F.size(F.filter(words, lambda w: w == "reset")).alias("resets"),
    ).where("switch is not null or resets > 0")
    events = read_table(spark, tables_dir, "keyed_events").select("seq", F.lit(1).alias("side"), "key", "ts_ms")
    steered = keyed_prefix(
        events.unionByName(commands, allowMissingColumns=True), [], "seq",
        [Prefix("now", "max", F.col("switch")), Prefix("epoch", "sum", F.greatest(F.coalesce("resets", F.lit(0)), F.lit(0)))], tiebreak=["side"],
    )
    counted = steered.where((F.col("side") == 1) & ~F.coalesce(F.col("now.paused"), F.lit(False))).select("seq", "key", "ts_ms", "epoch")
    return keyed_prefix(counted, ["key", "epoch"], "seq", [Prefix("running_count", "count", F.lit(1))]).drop("epoch")


_WINDOWS_SQL = """
WITH e AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM keyed_events),
x AS (SELECT * EXCLUDE (window_start), unnest(range(
         ts_ms - 9999 + (((-(ts_ms - 9999)) % 2000) + 2000) % 2000,
         ts_ms - (((ts_ms % 2000) + 2000) % 2000) + 1, 2000)) AS window_start FROM e),
w AS (SELECT *, coalesce(window_start + 10000 > m - 1000000, true) AS entered FROM x)
"""

SLIDING_WINDOW_COUNTS_SQL = _WINDOWS_SQL + """
SELECT key, window_start, window_start + 10000 AS window_end, count(*) AS events FROM w GROUP BY key, window_start
"""

LATE_WINDOW_DROPS_SQL = _WINDOWS_SQL + """
SELECT seq, key, ts_ms, window_start FROM w WHERE NOT entered
"""

SLIDING_UPDATES_SQL = _WINDOWS_SQL + """
SELECT key, window_start, seq AS trigger_seq, ts_ms,
       row_number() OVER (PARTITION BY key, window_start ORDER BY seq) AS count, false AS is_final
FROM w WHERE entered
UNION ALL
SELECT key, window_start, NULL AS trigger_seq, max(ts_ms) AS ts_ms, count(*) AS count, true AS is_final
FROM w WHERE entered GROUP BY key, window_start
"""

TRAILING_COUNT_SQL = """
SELECT e.seq, e.key, e.ts_ms, count(*) AS running_count, e.ts_ms - 10000 AS window_start
FROM keyed_events e JOIN keyed_events f
  ON e.key = f.key AND f.seq <= e.seq AND f.ts_ms > e.ts_ms - 10000 AND f.ts_ms <= e.ts_ms
GROUP BY e.seq, e.key, e.ts_ms
"""

TAG_MERGE_COMMANDS_SQL = """
SELECT 'cmd' AS source, seq, 'cmd: ' || ts_ms AS tag FROM commands
UNION ALL
SELECT 'event' AS source, seq, 'event: ' || ts_ms AS tag FROM keyed_events
"""

# The latest-event reduce as a plain recursive fold, one step per event.
LATEST_WITH_COUNT_SQL = """
WITH RECURSIVE t AS (
  SELECT seq, key, ts_ms, running_count, bag, row_number() OVER (PARTITION BY key ORDER BY seq) AS n
  FROM keyed_events),
r AS (
  SELECT seq AS trigger_seq, key, n, seq, ts_ms, coalesce(running_count, 0) AS running_count, bag FROM t WHERE n = 1
  UNION ALL
  SELECT t.seq, t.key, t.n,
         CASE WHEN t.ts_ms > r.ts_ms THEN t.seq ELSE r.seq END,
         CASE WHEN t.ts_ms > r.ts_ms THEN t.ts_ms ELSE r.ts_ms END,
         CASE WHEN t.ts_ms > r.ts_ms
              THEN (CASE WHEN coalesce(r.running_count, 0) = 0 THEN 1 ELSE r.running_count END) + 1
              ELSE (CASE WHEN coalesce(t.running_count, 0) = 0 THEN 1 ELSE t.running_count END) + 1 END,
         CASE WHEN t.ts_ms > r.ts_ms THEN t.bag ELSE r.bag END
  FROM r JOIN t ON t.key = r.key AND t.n = r.n + 1)
SELECT trigger_seq, key, seq, ts_ms, running_count, bag FROM r
"""

SLIDING_UPDATES_RESETTING_COUNT_SQL = _WINDOWS_SQL.replace("WITH e AS", "WITH RECURSIVE e AS", 1) + """
, t AS (SELECT seq, key, ts_ms, running_count, bag, window_start,
               row_number() OVER (PARTITION BY key, window_start ORDER BY seq) AS n
        FROM w WHERE entered),
r AS (
  SELECT seq AS trigger_seq, key, window_start, n, seq, ts_ms, coalesce(running_count, 0) AS c, bag
  FROM t WHERE n = 1
  UNION ALL
  SELECT t.seq, t.key, t.window_start, t.n,
         CASE WHEN t.ts_ms > r.ts_ms THEN t.seq ELSE r.seq END,
         CASE WHEN t.ts_ms > r.ts_ms THEN t.ts_ms ELSE r.ts_ms END,
         CASE WHEN t.ts_ms > r.ts_ms
              THEN (CASE WHEN r.c = 0 THEN 1 ELSE r.c END) + 1
              ELSE (CASE WHEN coalesce(t.running_count, 0) = 0 THEN 1 ELSE t.running_count END) + 1 END,
         CASE WHEN t.ts_ms > r.ts_ms THEN t.bag ELSE r.bag END
  FROM r JOIN t ON t.key = r.key AND t.window_start = r.window_start AND t.n = r.n + 1),
o AS (SELECT *, CASE WHEN c > 0 THEN c ELSE 1 END AS shown,
             max(n) OVER (PARTITION BY key, window_start) AS last FROM r)
SELECT key, window_start, trigger_seq, seq, ts_ms, shown AS count, bag, false AS is_final FROM o
UNION ALL
SELECT key, window_start, NULL, seq, ts_ms, shown, bag, true FROM o WHERE n = last
"""

CONTROLLED_EVENT_COUNTS_SQL = r"""
WITH w AS (SELECT seq, i, lower(regexp_replace(bag[i], '^\s+|\s+$', '', 'g')) AS word FROM (SELECT seq, bag, unnest(range(1, len(bag) + 1)) AS i FROM commands)),
e AS (SELECT seq, key, ts_ms,
        coalesce((SELECT arg_max(word, w.seq * 1000 + i) FROM w WHERE w.seq <= e.seq AND word IN ('pause', 'resume')), 'resume') AS state,
        (SELECT count(*) FROM w WHERE w.seq <= e.seq AND word = 'reset') AS epoch FROM keyed_events e)
SELECT seq, key, ts_ms, row_number() OVER (PARTITION BY key, epoch ORDER BY seq) AS running_count FROM e WHERE state = 'resume'
"""

EVENTS_AROUND_COMMANDS_SQL = """
SELECT seq, ts_ms, bag,
       (SELECT count(*) FROM keyed_events e WHERE e.ts_ms > c.ts_ms - 600000 AND e.ts_ms <= c.ts_ms) AS events_before,
       (SELECT count(*) FROM keyed_events e WHERE e.ts_ms > c.ts_ms AND e.ts_ms <= c.ts_ms + 600000) AS events_after
FROM commands c
"""
