"""The sensor roll-up over a partitioned message log (``sensor_messages``).

A message is one ``(partition, offset)``; re-delivered copies count once.
Payloads are JSON measurements; invalid ones are set aside and counted.
Valid measurements are totalled per location and 1-second event-time window,
then rolled up into areas named by the location's first character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.payloads import decode_measurement, decoded_rows
from rivulet.operators.ordered import Prefix, keyed_prefix
from rivulet.operators.windows import window_start
from rivulet.session import spread
from rivulet.sources.tables import read_table

WINDOW_MS = 1_000
TOLERANCE_MS = 250
LAG_SAMPLES = 10_000
OUTAGE_MS = 3_600_000


def decode_payloads(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: decoded measurements, and the invalid messages with
    their partition, offset and raw payload for quarantine."""
    good = decoded_rows(messages, "payload", ["partition", "offset", "ts_ms"])
    decoded = messages.withColumn("__m", decode_measurement(F.col("payload")))
    bad = decoded.where(~F.col("__m")["valid"]).select("partition", "offset", "ts_ms", "payload")
    return good, bad


def location_totals(measurements: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Count and sum of ``value`` per location and tumbling event-time window."""
    ws = window_start(F.col("ts_ms"), size_ms)
    return (
        measurements.groupBy(ws.alias("window_start"), F.col("location"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("total"))
        .select(
            "window_start",
            (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
            "location",
            "events",
            "total",
        )
    )


def area_totals(location_windows: DataFrame) -> DataFrame:
    """Roll location totals up by area (first code point of the location,
    ``''`` for an empty one), listing the area's distinct locations sorted."""
    area = F.substring(F.col("location"), 1, 1)
    return (
        location_windows.groupBy("window_start", "window_end", area.alias("area"))
        .agg(
            F.sort_array(F.collect_set("location")).alias("locations"),
            F.sum("events").alias("events"),
            F.sum("total").alias("total"),
        )
        .select("window_start", "window_end", "area", "locations", "events", "total")
    )


def _measurements(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """``fields`` of the valid measurements, one for each message.

    Copies are removed after decoding, by message and hash of the payload, so the
    payloads themselves are not exchanged.
    """
    log = spread(read_table(spark, tables_dir, "sensor_messages")).withColumn("__hash", F.xxhash64("payload"))
    message = ["partition", "offset", "ts_ms", "__hash"]
    good = decoded_rows(log, "payload", message)
    return good.select(*dict.fromkeys([*message, *fields])).distinct().select(*fields)


def decode_sensor_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decoded measurements, one per distinct message."""
    return _measurements(spark, tables_dir, "partition", "offset", "ts_ms", "sensor_id", "value", "location", "info")


def invalid_payload_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages whose payload fails to decode, next to those that decode."""
    valid = decode_measurement(F.col("payload"))["valid"].alias("valid")
    log = read_table(spark, tables_dir, "sensor_messages").select("partition", "offset", F.xxhash64("payload").alias("hash"), valid)
    return log.distinct().agg(
        F.count_if(~F.col("valid")).alias("invalid_messages"),
        F.count_if("valid").alias("valid_messages"),
    )


def location_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and 1-second window, the number and sum of measurements."""
    return location_totals(_measurements(spark, tables_dir, "ts_ms", "location", "value"))


def area_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and 1-second window, the rolled-up location totals."""
    return area_totals(location_window_totals(spark, tables_dir))


def sensor_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole sensor job in batch: decode, location totals, area roll-up."""
    return area_totals(location_window_totals(spark, tables_dir))


def late_sensor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages that arrive after their window closed on their own
    partition: the window ends at or before the partition's newest earlier
    record time minus the 250 ms tolerance.  Invalid messages still move the
    partition's clock.  A copy of a late message sees the same newest time, so only
    the few late rows need their copies removed."""
    log = read_table(spark, tables_dir, "sensor_messages").select("partition", "offset", "ts_ms", "payload")
    scanned = keyed_prefix(
        log, ["partition"], "offset", [Prefix("__m", "max", F.col("ts_ms"), inclusive=False)]
    )
    late = scanned.where(
        window_start(F.col("ts_ms"), WINDOW_MS) + F.lit(WINDOW_MS) <= F.col("__m") - F.lit(TOLERANCE_MS)
    )
    return decoded_rows(late, "payload", ["partition", "offset", "ts_ms", "__m"]).select(
        "partition", "offset", "ts_ms", "location", (F.col("__m") - F.col("ts_ms")).alias("lag_ms")
    ).distinct()


def sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how much it measured, when it was first and last heard, and its longest silence.

    Rows are first summed per sensor and location, and silences found along each sensor's
    distinct times, so a sensor with most of the data is spread over many tasks.
    """
    heard = _measurements(spark, tables_dir, "sensor_id", "ts_ms", "location", "value")
    amounts = (
        heard.groupBy("sensor_id", "location").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
        .groupBy("sensor_id").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("locations"), (F.sum("total") / F.sum("n")).alias("mean_value"))
    )
    times = _silences(heard).groupBy("sensor_id").agg(
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.coalesce(F.max(F.col("ts_ms") - F.col("before_ms")), F.lit(0)).alias("longest_gap_ms"),
    )
    return amounts.join(times, "sensor_id")


def _silences(heard: DataFrame) -> DataFrame:
    """Each sensor's distinct times, with the one before (``before_ms``, null for the first)."""
    times = heard.select("sensor_id", "ts_ms").distinct()
    return keyed_prefix(times, ["sensor_id"], "ts_ms", [Prefix("before_ms", "max", F.col("ts_ms"), inclusive=False)])


def sensor_outages(spark: SparkSession, tables_dir: str, limit_ms: int = OUTAGE_MS) -> DataFrame:
    """Times at which a sensor was silent for more than an hour, still silent ones included.

    The clock stops at the newest message of the whole log, valid or not.  No such silence
    fits into a stretch of ``limit_ms``, so a sensor's first and last time in each stretch
    tell them all.  Copies change neither, and payloads are parsed once.
    """
    log = read_table(spark, tables_dir, "sensor_messages")
    heard = decoded_rows(spread(log), "payload", ["ts_ms"])
    stretches = heard.groupBy("sensor_id", window_start(F.col("ts_ms"), max(1, limit_ms)).alias("stretch")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("silent_from_ms")
    )
    back = F.lead("first_ms").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    silent = F.coalesce(F.col("back_ms"), log.agg(F.max("ts_ms")).scalar()) - F.col("silent_from_ms")
    silences = stretches.withColumn("back_ms", back).withColumn("silent_ms", silent)
    return silences.select("sensor_id", "silent_from_ms", "back_ms", "silent_ms").where(F.col("silent_ms") > limit_ms)


def window_emit_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the delay between a window's end and the moment its result is
    emitted, over the last 10,000 windows.

    A window is emitted by the first message that is later than its end by the tolerance;
    the log's own clock says when that was.  Windows that no message has closed yet have no
    delay.  :func:`rivulet.streaming.sensors.record_emit_lag` keeps the same figures on the
    real clock while the job runs.
    """
    ends = location_window_totals(spark, tables_dir).select("window_end").distinct()
    times = read_table(spark, tables_dir, "sensor_messages").select(F.col("ts_ms").alias("t")).distinct()
    line = times.withColumn("at", F.col("t") - TOLERANCE_MS).unionByName(ends.withColumn("at", F.col("window_end")), allowMissingColumns=True)
    # Seen from the end of time, the last message met is the first one at or after a window's end.
    back = line.withColumn("back", -F.col("at"))
    emitted = keyed_prefix(back, [], "back", [Prefix("emitted", "min", F.col("t"))], tiebreak=["window_end"]).where("window_end is not null and emitted is not null")
    recent = emitted.select("window_end", (F.col("emitted") - F.col("window_end")).alias("lag")).orderBy(F.col("window_end").desc()).limit(LAG_SAMPLES)
    return recent.agg(
        F.count(F.lit(1)).alias("windows"), F.min("lag").alias("min_lag_ms"),
        *[F.percentile("lag", q / 100).alias(f"p{q}_lag_ms") for q in (50, 90, 99)], F.max("lag").alias("max_lag_ms"),
    )


_VALID_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", ts_ms, payload FROM sensor_messages),
t AS (SELECT *, try(decode(payload)) AS s FROM m),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS js FROM t),
v AS (SELECT *,
  coalesce(json_type(js) = 'OBJECT'
    AND json_type(js, '$.sensorId') IN ('BIGINT', 'UBIGINT')
    AND try_cast(json_extract(js, '$.sensorId') AS INTEGER) IS NOT NULL
    AND json_type(js, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(js, '$.location') = 'VARCHAR'
    AND json_type(js, '$.measurementInformation') = 'VARCHAR', false) AS valid
  FROM j)
"""

DECODE_SENSOR_PAYLOADS_SQL = _VALID_SQL + """
SELECT "partition", "offset", ts_ms, CAST(json_extract(js, '$.sensorId') AS INTEGER) AS sensor_id,
       CAST(json_extract(js, '$.value') AS DOUBLE) AS value, json_extract_string(js, '$.location') AS location,
       json_extract_string(js, '$.measurementInformation') AS info
FROM v WHERE valid
"""

INVALID_PAYLOAD_COUNT_SQL = _VALID_SQL + """
SELECT count(*) FILTER (WHERE NOT valid) AS invalid_messages, count(*) FILTER (WHERE valid) AS valid_messages FROM v
"""

LOCATION_WINDOW_TOTALS_SQL = _VALID_SQL + """
, d AS (SELECT ts_ms - (((ts_ms % 1000) + 1000) % 1000) AS ws, json_extract_string(js, '$.location') AS location,
        CAST(json_extract(js, '$.value') AS DOUBLE) AS value FROM v WHERE valid)
SELECT ws AS window_start, ws + 1000 AS window_end, location, count(*) AS events, sum(value) AS total
FROM d GROUP BY ws, location
"""

AREA_WINDOW_TOTALS_SQL = _VALID_SQL + """
, d AS (SELECT ts_ms - (((ts_ms % 1000) + 1000) % 1000) AS ws, json_extract_string(js, '$.location') AS location,
        CAST(json_extract(js, '$.value') AS DOUBLE) AS value FROM v WHERE valid)
SELECT ws AS window_start, ws + 1000 AS window_end, substring(location, 1, 1) AS area,
       list_sort(list_distinct(list(location))) AS locations, count(*) AS events, sum(value) AS total
FROM d GROUP BY ws, substring(location, 1, 1)
"""

LATE_SENSOR_RECORDS_SQL = _VALID_SQL + """
, p AS (SELECT *, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM v)
SELECT "partition", "offset", ts_ms, json_extract_string(js, '$.location') AS location, mx - ts_ms AS lag_ms
FROM p WHERE valid AND ts_ms - (((ts_ms % 1000) + 1000) % 1000) + 1000 <= mx - 250
"""

SENSOR_HEALTH_SQL = _VALID_SQL + """
, d AS (SELECT CAST(json_extract(js, '$.sensorId') AS INTEGER) AS sensor_id, ts_ms, json_extract_string(js, '$.location') AS location,
        CAST(json_extract(js, '$.value') AS DOUBLE) AS value FROM v WHERE valid),
g AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS gap FROM d)
SELECT sensor_id, count(*) AS messages, count(DISTINCT location) AS locations, avg(value) AS mean_value,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, coalesce(max(gap), 0) AS longest_gap_ms
FROM g GROUP BY sensor_id
"""

SENSOR_OUTAGES_SQL = _VALID_SQL + """
, d AS (SELECT CAST(json_extract(js, '$.sensorId') AS INTEGER) AS sensor_id, ts_ms FROM v WHERE valid),
g AS (SELECT *, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS back_ms FROM d),
s AS (SELECT *, coalesce(back_ms, (SELECT max(ts_ms) FROM sensor_messages)) - ts_ms AS silent_ms FROM g)
SELECT sensor_id, ts_ms AS silent_from_ms, back_ms, silent_ms FROM s WHERE silent_ms > 3600000
"""
