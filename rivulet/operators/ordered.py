"""Skew-safe scans in arrival order.

Many stream jobs fold each key's records in arrival order (``seq``): running
totals, "previous record" rules, recurrences.  The obvious batch form,
``Window.partitionBy(key).orderBy(seq)``, sends every row of a key to one task,
so a key holding a third of the data becomes a third of the job in a single
task.  These helpers find the keys with more rows than half a bucket
(``rows_per_bucket``), split only those keys' rows into ranges of the order
column ("buckets"), compute within each (key, bucket) with ordinary window
functions, and carry in what the key's earlier buckets contribute.  The carry
comes from a small per-(hot key, bucket) table, so a hot key is spread over as
many tasks as it has buckets while ordinary keys keep the plain window.

Carries are combined with associative aggregates only (sum, max, min); a
"row with the greatest X" is a ``max`` over ``struct(X, payload...)``, since
structs compare field by field.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the order column per bucket when the caller does not say.  With a
# third of all rows on one key, that key still puts at most this many rows
# into one task.
DEFAULT_ROWS_PER_BUCKET = 1 << 22

_BUCKET = "__bucket"
_HOT = "__hot"

_WITHIN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_COMBINE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` of ``expr`` over the key's rows so far."""

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


@dataclass(frozen=True)
class Buckets:
    """How a key's rows are cut into ranges of the order column:
    ``(order - low) div width`` for hot keys, a single range for the rest.

    ``hot`` lists the keys with more than half a bucket of rows (``None`` for a
    scan without keys, where the whole table is cut).  At most
    ``2 * rows / rows_per_bucket`` keys can qualify, which bounds its size.
    """

    low: int
    width: int
    count: int
    hot: DataFrame | None = None

    def column(self, order: str) -> Column:
        return F.expr(f"({order} - {self.low}) div {self.width}")

    def attach(self, df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
        """``df`` with the bucket column and ``__hot`` (whether its key is cut)."""
        if self.hot is None:
            return df.withColumn(_BUCKET, self.column(order)).withColumn(_HOT, F.lit(True))
        # The hot-key table holds at most 2 * rows / rows_per_bucket keys.
        flagged = df.join(F.broadcast(self.hot.withColumn(_HOT, F.lit(True))), list(keys), "left")
        flagged = flagged.withColumn(_HOT, F.coalesce(F.col(_HOT), F.lit(False)))
        return flagged.withColumn(_BUCKET, F.when(F.col(_HOT), self.column(order)).otherwise(F.lit(0).cast("bigint")))


def plan_buckets(
    df: DataFrame, order: str, rows_per_bucket: int | None, keys: Sequence[str] = ()
) -> Buckets | None:
    """Choose bucket bounds from the order column's range and row count, and
    find the keys that need cutting.

    One aggregate pass over the order column, plus, when there are keys, one
    count per key (map-side combined) to find the hot ones.  Returns ``None``
    when no key holds more than half a bucket of rows.
    """
    if rows_per_bucket is None:
        return None
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(order).alias("n")).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if not n or n <= rows_per_bucket // 2:
        return None
    count = -(-n // rows_per_bucket)
    width = max(1, (hi - lo) // count + 1)
    if not keys:
        return Buckets(int(lo), int(width), int(count))
    counted = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > F.lit(rows_per_bucket // 2))
        .select(*keys)
    )
    # At most 2 * n / rows_per_bucket keys qualify, so the list is small; taking
    # it once keeps later plans from recounting every key.
    hot_keys = counted.collect()
    if not hot_keys:
        return None
    hot = df.sparkSession.createDataFrame(hot_keys, counted.schema)
    return Buckets(int(lo), int(width), int(count), hot)


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def _within(spec: Prefix, keys: Sequence[str], order: str, tiebreak: Sequence[str] = ()) -> Column:
    frame_end = 0 if spec.inclusive else -1
    w = Window.partitionBy(*keys).orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, frame_end)
    return _WITHIN[spec.kind](spec.expr).over(w)


def keyed_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    specs: Sequence[Prefix],
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add one column per spec: its aggregate over the key's rows up to this one.

    ``keys`` may be empty for one scan over the whole table.  Rows are ordered
    by ``order`` and then by the ``tiebreak`` columns; ties that remain make
    "so far" depend on the order Spark meets them in.  An exclusive spec
    (``inclusive=False``) sees only strictly earlier rows.
    """
    keys = list(keys)
    if buckets is None:
        buckets = plan_buckets(df, order, rows_per_bucket, keys)
    if buckets is None:
        out = df
        for s in specs:
            col = _within(s, keys, order, tiebreak)
            if s.kind in ("sum", "count"):
                col = F.coalesce(col, F.lit(0))
            out = out.withColumn(s.name, col)
        return out

    part = keys + [_BUCKET]
    d = buckets.attach(df, keys, order)
    # Only cut keys have earlier buckets to carry from.
    totals = d.where(F.col(_HOT)).groupBy(*part).agg(
        *[_WITHIN[s.kind](s.expr).alias(f"__t_{s.name}") for s in specs]
    )
    w_carry = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part, *[_COMBINE[s.kind](F.col(f"__t_{s.name}")).over(w_carry).alias(f"__c_{s.name}") for s in specs]
    )
    d = d.join(carry, part, "left")
    for s in specs:
        d = d.withColumn(s.name, _combine(s.kind, F.col(f"__c_{s.name}"), _within(s, part, order, tiebreak)))
    return d.drop(_BUCKET, _HOT, *[f"__c_{s.name}" for s in specs])


def keyed_history(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    depth: int,
    name: str,
    count_name: str,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``name``: the key's last ``depth`` values up to and including this
    row, oldest first, and ``count_name``: how many rows the key has so far.

    Recurrences whose old terms fade (damped or exponential averages) fold this
    bounded history instead of the whole past.
    """
    keys = list(keys)
    buckets = plan_buckets(df, order, rows_per_bucket, keys)
    d = df.withColumn("__v", value)
    if buckets is None:
        w = Window.partitionBy(*keys).orderBy(order)
        return (
            d.withColumn(name, F.collect_list("__v").over(w.rowsBetween(-(depth - 1), 0)))
            .withColumn(count_name, F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("__v")
        )

    part = keys + [_BUCKET]
    d = buckets.attach(d, keys, order)
    w_part = Window.partitionBy(*part).orderBy(order)
    # Per bucket of a cut key: its row count and its last `depth` values.
    cut = d.where(F.col(_HOT))
    ranked = cut.select(
        *part,
        order,
        "__v",
        F.row_number().over(Window.partitionBy(*part).orderBy(F.col(order).desc())).alias("__rd"),
    ).where(F.col("__rd") <= depth)
    tails = ranked.groupBy(*part).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(order, "__v"))), lambda s: s["__v"]).alias("__tail")
    )
    sizes = cut.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    # The last `depth` rows before a bucket lie in at most this many earlier
    # buckets; with full buckets it is one, which keeps each carried list short.
    smallest = sizes.agg(F.min("__n")).first()[0] or 1
    reach = max(1, min(depth, -(-depth // smallest)))
    w_carry = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = (
        tails.join(sizes, part)
        .select(
            *part,
            F.coalesce(
                F.sum("__n").over(w_carry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("__cn"),
            F.flatten(F.collect_list("__tail").over(w_carry.rowsBetween(-reach, -1))).alias("__ct"),
        )
        .withColumn("__ct", F.slice("__ct", F.greatest(F.size("__ct") - depth + 1, F.lit(1)), depth))
    )
    d = d.join(carry, part, "left")
    recent = F.collect_list("__v").over(w_part.rowsBetween(-(depth - 1), 0))
    merged = F.concat(F.coalesce(F.col("__ct"), F.array().cast("array<double>")), recent)
    return (
        d.withColumn(name, F.slice(merged, F.greatest(F.size(merged) - depth + 1, F.lit(1)), depth))
        .withColumn(
            count_name,
            F.coalesce(F.col("__cn"), F.lit(0))
            + F.count(F.lit(1)).over(w_part.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .drop("__v", "__cn", "__ct", _BUCKET, _HOT)
    )
