"""Small-then-large fraud rule on keyed transactions (batch form).

An account raises an alert when a transaction above ``large`` immediately
follows, in arrival order, one below ``small`` and the clock difference is below
``within``.  Any transaction in between clears the pattern.  The streaming form
with per-account state lives in :mod:`rivulet.streaming.fraud`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Prefix, keyed_prefix


def _clock_gap_below(clock: Column, prev_clock: Column, within) -> Column:
    if within is None:
        return F.lit(True)
    if isinstance(within, str):
        return (clock - prev_clock) < F.expr(f"INTERVAL {within}")
    return (clock - prev_clock) < F.lit(within)


def detect_fraud(
    df: DataFrame,
    key: str = "account_id",
    amount: str = "amount",
    clock: str = "ts_ms",
    seq: str = "seq",
    small: float = 1.0,
    large: float = 500.0,
    within=60000,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Alerting rows of ``df`` plus ``prev_seq``, the small transaction's seq.

    ``within`` is in the clock's units when numeric, an interval string such as
    ``"6 hours"`` for timestamp clocks, or ``None`` for no time limit.  Rows with
    a null key are ignored; a row with a null amount or clock never alerts but
    still counts as the preceding transaction.  ``tiebreak`` orders rows that
    share a ``seq``.
    """
    keyed = df.where(F.col(key).isNotNull())
    prev = Prefix(
        "__prev", "max",
        F.struct(F.col(seq).alias("s"), *[F.col(t).alias(f"t{i}") for i, t in enumerate(tiebreak)],
                 F.col(amount).alias("a"), F.col(clock).alias("c")),
        inclusive=False,
    )
    scanned = keyed_prefix(keyed, [key], seq, [prev], rows_per_bucket, tiebreak=tiebreak)
    p = F.col("__prev")
    alert = (
        (p["a"] < F.lit(small))
        & (F.col(amount) > F.lit(large))
        & _clock_gap_below(F.col(clock), p["c"], within)
    )
    return scanned.where(alert).withColumn("prev_seq", p["s"]).drop("__prev")


def fraud_state(
    df: DataFrame,
    key: str = "account_id",
    amount: str = "amount",
    clock: str = "ts_ms",
    seq: str = "seq",
    small: float = 1.0,
    within: int = 60000,
) -> DataFrame:
    """Detector state after all of ``df``, computed directly from the rows.

    One row per account with a transaction below ``small``: the pending flag
    and its timer (the flag stays set only while no transaction anywhere has
    reached the timer) and the last small transaction.  This is the batch
    statement of what the streaming detector keeps in its state store.
    """
    is_small = F.col(amount) < F.lit(small)
    per_key = df.groupBy(key).agg(
        F.max(F.when(is_small, F.struct(F.col(seq).alias("seq"), F.col(clock).alias("ts"), F.col(amount).alias("amount"), F.col("loc").alias("loc")))).alias("small"),
        F.max(F.struct(F.col(seq).alias("seq"), F.col(clock).alias("ts"), F.col(amount).alias("amount"))).alias("last"),
    ).where(F.col("small").isNotNull())
    newest = df.agg(F.max(clock)).scalar()
    timer = F.col("last")["ts"] + F.lit(within)
    flag = (F.col("last")["amount"] < F.lit(small)) & (newest < timer)
    return per_key.select(
        F.col(key).alias(key),
        flag.alias("flag"),
        F.when(flag, timer).alias("timer_ms"),
        F.col("small")["seq"].alias("last_small_seq"),
        F.col("small")["ts"].alias("last_small_ts_ms"),
        F.col("small")["amount"].alias("last_small_amount"),
        F.col("small")["loc"].alias("last_small_loc"),
    )
