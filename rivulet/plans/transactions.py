"""Jobs over the card-transaction stream (``transactions`` table).

Each job is a function of ``(spark, tables_dir)`` that returns the result as a
DataFrame.  Arrival order is the ``seq`` column; ``ts_ms`` is the clock.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import averages, fraud, pairing, windows
from rivulet.operators.ordered import Prefix, keyed_prefix
from rivulet.sources.tables import read_table

SMALL = 1.0
LARGE = 500.0
ONE_MINUTE_MS = 60_000
WINDOW_MS = 5_000


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert when an amount below 1.0 is immediately followed on the same
    account, within one minute of clock, by an amount above 500.0."""
    tx = read_table(spark, tables_dir, "transactions")
    alerts = fraud.detect_fraud(tx, small=SMALL, large=LARGE, within=ONE_MINUTE_MS)
    return alerts.select("seq", "account_id", "ts_ms", "amount", "prev_seq")


def daily_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's transactions per UTC day; however often one was delivered, it counts once.

    Deliveries of a transaction differ in ``seq`` alone.
    """
    tx = read_table(spark, tables_dir, "transactions")
    once = tx.groupBy("account_id", "ts_ms", "amount", "loc", "feed").agg(F.count(F.lit(1)).alias("deliveries"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int"))
    return once.groupBy("account_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total"), F.sum(F.col("deliveries") - 1).alias("redeliveries")
    )


FRAUD_ALERTS_SQL = """
WITH t AS (
  SELECT seq, account_id, ts_ms, amount,
         lag(amount) OVER (PARTITION BY account_id ORDER BY seq) AS pa,
         lag(ts_ms) OVER (PARTITION BY account_id ORDER BY seq) AS pt,
         lag(seq) OVER (PARTITION BY account_id ORDER BY seq) AS ps
  FROM transactions)
SELECT seq, account_id, ts_ms, amount, ps AS prev_seq FROM t
WHERE pa < 1.0 AND amount > 500.0 AND ts_ms - pt < 60000
"""


def arrival_clock(tx: DataFrame) -> DataFrame:
    """``tx`` with ``proc_ms``, the clock of its arrival: the newest time seen so far.

    A stored table read in one go has no processing times of its own; this clock goes as
    the clock on the wall did while the rows came in.
    """
    return keyed_prefix(tx, [], "seq", [Prefix("proc_ms", "max", F.col("ts_ms"))])


def fraud_alerts_wall_clock(spark: SparkSession, tables_dir: str, clock: Callable[[DataFrame], DataFrame] = arrival_clock) -> DataFrame:
    """The fraud rule with the one-minute limit on the clock at which transactions are processed.

    ``clock`` adds that time as ``proc_ms``.  A live stream uses the real clock
    (:func:`rivulet.streaming.jobs.run_wall_clock_job`).
    """
    tx = clock(read_table(spark, tables_dir, "transactions"))
    alerts = fraud.detect_fraud(tx, clock="proc_ms", small=SMALL, large=LARGE, within=ONE_MINUTE_MS)
    return alerts.select("seq", "account_id", "ts_ms", "amount", "prev_seq", "proc_ms")


def fraud_state_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector state after all transactions, computed straight from the rows."""
    return fraud.fraud_state(read_table(spark, tables_dir, "transactions"), within=ONE_MINUTE_MS)


FRAUD_DETECTOR_STATE_SQL = """
WITH last_row AS (
  SELECT account_id, amount, ts_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn FROM transactions) WHERE rn = 1),
small AS (
  SELECT account_id, seq, ts_ms, amount, loc FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn
    FROM transactions WHERE amount < 1.0) WHERE rn = 1),
newest AS (SELECT max(ts_ms) AS m FROM transactions)
SELECT s.account_id,
       (r.amount < 1.0 AND n.m < r.ts_ms + 60000) AS flag,
       CASE WHEN r.amount < 1.0 AND n.m < r.ts_ms + 60000 THEN r.ts_ms + 60000 END AS timer_ms,
       s.seq AS last_small_seq, s.ts_ms AS last_small_ts_ms, s.amount AS last_small_amount, s.loc AS last_small_loc
FROM small s JOIN last_row r USING (account_id) CROSS JOIN newest n
"""


def duplicate_small_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction once (copy 0), and those below 1.0 again (copy 1)."""
    tx = read_table(spark, tables_dir, "transactions")
    out = averages.duplicate_where(tx, F.col("amount") < F.lit(SMALL))
    return out.select("seq", F.col("copy").cast("int"), "account_id", "ts_ms", "amount", "loc", "feed")


DUPLICATE_SMALL_TRANSACTIONS_SQL = """
SELECT seq, 0 AS copy, account_id, ts_ms, amount, loc, feed FROM transactions
UNION ALL
SELECT seq, 1 AS copy, account_id, ts_ms, amount, loc, feed FROM transactions WHERE amount < 1.0
"""


def damped_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, ``a(n) = (a(n-1) + x(n)) / n`` after every transaction."""
    tx = read_table(spark, tables_dir, "transactions").select("seq", "account_id", "amount")
    return averages.damped_average(tx, "account_id", "amount", "seq").select("seq", "account_id", "amount", "damped_avg")


DAMPED_AVERAGE_SQL = """
WITH RECURSIVE t AS (
  SELECT seq, account_id, amount, row_number() OVER (PARTITION BY account_id ORDER BY seq) AS n FROM transactions),
r AS (
  SELECT seq, account_id, amount, n, amount AS a FROM t WHERE n = 1
  UNION ALL
  SELECT t.seq, t.account_id, t.amount, t.n, (r.a + t.amount) / t.n
  FROM r JOIN t ON t.account_id = r.account_id AND t.n = r.n + 1)
SELECT seq, account_id, amount, a AS damped_avg FROM r
"""


def halving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across all transactions in arrival order, ``g(n) = (g(n-1) + x(n)) / 2``."""
    tx = read_table(spark, tables_dir, "transactions").select("seq", "account_id", "amount")
    return averages.halving_average(tx, "amount", "seq").select("seq", "account_id", "amount", "halving_avg")


HALVING_AVERAGE_SQL = """
WITH RECURSIVE t AS (
  SELECT seq, account_id, amount, row_number() OVER (ORDER BY seq) AS n FROM transactions),
r AS (
  SELECT seq, account_id, amount, n, amount AS g FROM t WHERE n = 1
  UNION ALL
  SELECT t.seq, t.account_id, t.amount, t.n, (r.g + t.amount) / 2
  FROM r JOIN t ON t.n = r.n + 1)
SELECT seq, account_id, amount, g AS halving_avg FROM r
"""


def running_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate small transactions, damp-average per account, then
    halve-average across all accounts; one row per emitted record."""
    tx = read_table(spark, tables_dir, "transactions").select("seq", "account_id", "amount")
    out = averages.running_average_job(tx, small=SMALL)
    return out.select("seq", F.col("copy").cast("int"), "account_id", "amount", "damped_avg", "halving_avg")


RUNNING_AVERAGE_JOB_SQL = """
WITH RECURSIVE e AS (
  SELECT seq, 0 AS copy, account_id, amount FROM transactions
  UNION ALL
  SELECT seq, 1 AS copy, account_id, amount FROM transactions WHERE amount < 1.0),
t AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq, copy) AS n,
         row_number() OVER (ORDER BY seq, copy) AS m FROM e),
d AS (
  SELECT seq, copy, account_id, amount, n, m, amount AS a FROM t WHERE n = 1
  UNION ALL
  SELECT t.seq, t.copy, t.account_id, t.amount, t.n, t.m, (d.a + t.amount) / t.n
  FROM d JOIN t ON t.account_id = d.account_id AND t.n = d.n + 1),
h AS (
  SELECT seq, copy, account_id, amount, a, m, a AS g FROM d WHERE m = 1
  UNION ALL
  SELECT d.seq, d.copy, d.account_id, d.amount, d.a, d.m, (h.g + d.a) / 2
  FROM h JOIN d ON d.m = h.m + 1)
SELECT seq, copy, account_id, amount, a AS damped_avg, g AS halving_avg FROM h
"""


def running_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the true mean and count of amounts so far."""
    tx = read_table(spark, tables_dir, "transactions").select("seq", "account_id", "amount")
    return averages.running_mean(tx, "account_id", "amount", "seq").select(
        "seq", "account_id", "amount", "running_count", "running_mean"
    )


RUNNING_MEAN_SQL = """
SELECT seq, account_id, amount,
       count(*) OVER w AS running_count, avg(amount) OVER w AS running_mean
FROM transactions
WINDOW w AS (PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the running total of amounts after every transaction."""
    tx = read_table(spark, tables_dir, "transactions").select("seq", "account_id", "amount")
    return averages.running_sum(tx, "account_id", "amount", "seq").select("seq", "account_id", "running_total")


RUNNING_AMOUNT_SQL = """
SELECT seq, account_id,
       sum(amount) OVER (PARTITION BY account_id ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM transactions
"""


def largest_transaction_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and 5-second tumbling window of ``ts_ms``, the whole
    transaction with the largest amount (smallest seq on ties)."""
    tx = read_table(spark, tables_dir, "transactions")
    return windows.window_max_row(
        tx, "account_id", "amount", "ts_ms", "seq", WINDOW_MS, ["seq", "ts_ms", "amount", "loc", "feed"]
    )


LARGEST_TRANSACTION_PER_WINDOW_SQL = """
SELECT account_id, ws AS window_start_ms, ws + 5000 AS window_end_ms, seq, ts_ms, amount, loc, feed FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, ws ORDER BY amount DESC, seq) AS rn
  FROM (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws FROM transactions))
WHERE rn = 1
"""


def largest_transaction_wall_clock(spark: SparkSession, tables_dir: str, clock: Callable[[DataFrame], DataFrame] = arrival_clock) -> DataFrame:
    """Largest transaction per account in 5-second windows of the clock at which they are processed."""
    tx = clock(read_table(spark, tables_dir, "transactions"))
    return windows.window_max_row(
        tx, "account_id", "amount", "proc_ms", "seq", WINDOW_MS, ["seq", "ts_ms", "amount", "loc", "feed"]
    )


def largest_amount_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and 5-second window, the largest positive amount and its
    timestamp, else ``(0.0, 0)``."""
    tx = read_table(spark, tables_dir, "transactions")
    return windows.window_max_amount(tx, "account_id", "amount", "ts_ms", "seq", WINDOW_MS)


LARGEST_AMOUNT_PER_WINDOW_SQL = """
SELECT account_id, ws AS window_start_ms,
       coalesce(max(amount) FILTER (WHERE amount > 0), 0.0) AS max_amount,
       coalesce(arg_max(ts_ms, (amount, -seq)) FILTER (WHERE amount > 0), 0) AS max_ts_ms
FROM (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws FROM transactions)
GROUP BY account_id, ws
"""


def connected_pair_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds ``a`` and ``b`` share one slot per account; every second record is
    emitted with the slot's amount added."""
    tx = read_table(spark, tables_dir, "transactions")
    feed_a = tx.where(F.col("feed") == "a")
    feed_b = tx.where(F.col("feed") == "b")
    connected = pairing.union_all(feed_a, feed_b)
    return pairing.pair_sum(connected, "account_id", "amount", "seq").select(
        "seq", "account_id", "ts_ms", "amount", "loc", "feed"
    )


CONNECTED_PAIR_SUM_SQL = """
SELECT seq, account_id, ts_ms, amount + pa AS amount, loc, feed FROM (
  SELECT *, row_number() OVER w AS n, lag(amount) OVER w AS pa
  FROM transactions WHERE feed IN ('a', 'b')
  WINDOW w AS (PARTITION BY account_id ORDER BY seq))
WHERE n % 2 = 0
"""

DAILY_ACCOUNT_TOTALS_SQL = """
WITH t AS (SELECT account_id, ts_ms, amount, loc, feed, count(*) AS n FROM transactions GROUP BY ALL)
SELECT account_id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS transactions, sum(amount) AS total, CAST(sum(n - 1) AS BIGINT) AS redeliveries
FROM t GROUP BY account_id, CAST(epoch_ms(ts_ms) AS DATE)
"""
