"""Distributed generation of test tables.

Rows are numbered by ``spark.range`` (bounded) or the ``rate`` source
(paced, for streams); every generated value is a pure function of the row
number, the seed and the field name (``xxhash64``), so any task can produce
any slice and reruns give the same table.

Field specs:

* ``("name", "sequence", start)``: ``start + row number``.
* ``("name", "between", low, high)``: integer in ``[low, high]``.
* ``("name", "uniform", low, high)``: double in ``[low, high)``.
* ``("name", "choice", [values...])``: one of the values.
* ``("name", "struct", [field specs...])``: a nested row.

Any spec may carry ``null_rate=`` as a trailing keyword dict, e.g.
``("a", "struct", [...], {"null_rate": 0.5})``; for a struct the whole row is
null at that rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = 1 << 53


def _unit(row: Column, seed: int, name: str) -> Column:
    """A deterministic double in [0, 1) for (row, seed, name)."""
    return F.pmod(F.xxhash64(row, F.lit(seed), F.lit(name)), F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def _value(row: Column, seed: int, spec: tuple, prefix: str = "") -> Column:
    name, kind, *args = spec
    opts = args.pop() if args and isinstance(args[-1], dict) else {}
    key = prefix + name
    if kind == "sequence":
        value = F.lit(args[0]).cast("bigint") + row
    elif kind == "between":
        low, high = args
        value = (F.lit(low) + F.floor(_unit(row, seed, key) * F.lit(high - low + 1))).cast("bigint")
    elif kind == "uniform":
        low, high = args
        value = F.lit(float(low)) + _unit(row, seed, key) * F.lit(float(high - low))
    elif kind == "choice":
        values = args[0]
        index = (F.floor(_unit(row, seed, key) * F.lit(len(values))) + 1).cast("int")
        value = F.element_at(F.array(*[F.lit(v) for v in values]), index)
    elif kind == "struct":
        value = F.struct(*[_value(row, seed, sub, key + ".").alias(sub[0]) for sub in args[0]])
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    rate = opts.get("null_rate")
    if rate:
        value = F.when(_unit(row, seed, key + "#null") >= F.lit(float(rate)), value)
    return value.alias(name)


def generate(spark: SparkSession, rows: int, fields: Sequence[tuple], seed: int = 0,
             partitions: int | None = None) -> DataFrame:
    """A bounded table of ``rows`` generated rows."""
    ids = spark.range(0, rows, numPartitions=partitions)
    return ids.select(*[_value(F.col("id"), seed, spec) for spec in fields])


def generate_stream(spark: SparkSession, rows_per_second: int, fields: Sequence[tuple], seed: int = 0) -> DataFrame:
    """An unbounded stream paced at ``rows_per_second`` generated rows."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return ticks.select(*[_value(F.col("value"), seed, spec) for spec in fields])
