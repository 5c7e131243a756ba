"""Counting one table's rows in time ranges around another's, without pairing rows.

The rows up to a moment are counted once, along one line of time.  A range's count is
the difference of two such counts, so its cost does not depend on how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Prefix, keyed_prefix


def counts_around(
    rows: DataFrame, key: str, ts: str, counted: DataFrame, reach_ms: int, n: str | None = None,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``rows`` with ``before`` and ``after``: how many of ``counted`` lie in ``(t - reach, t]`` and ``(t, t + reach]``.

    ``key`` is unique in ``rows``, and ``ts`` is the time in both tables.  Column ``n`` of
    ``counted``, if given, says how many rows each of its rows stands for.
    """
    times = counted.groupBy(F.col(ts).alias("t")).agg((F.sum(n) if n else F.count(F.lit(1))).alias("n"))
    places = F.array(*[F.struct(F.lit(k).alias("side"), (F.col(ts) + k * reach_ms).alias("t")) for k in (-1, 0, 1)])
    asked = rows.select(F.col(key).alias("key"), F.inline(places))
    line = times.withColumn("side", F.lit(None).cast("int")).unionByName(asked, allowMissingColumns=True)
    # Counted rows come first (a null side), so a moment sees those of its own time.
    upto = keyed_prefix(line, [], "t", [Prefix("upto", "sum", F.coalesce("n", F.lit(0)))], rows_per_bucket, tiebreak=["side"])
    at = lambda side: F.max(F.when(F.col("side") == side, F.col("upto")))
    sums = upto.where(F.col("side").isNotNull()).groupBy("key").agg(
        (at(0) - at(-1)).alias("before"), (at(1) - at(0)).alias("after")
    )
    return rows.join(sums.withColumnRenamed("key", key), key)
