"""Projections, filters and joins with SQL null semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def odd_squares(df: DataFrame, col: str) -> DataFrame:
    """Keep ``x % 2 == 1`` (the remainder takes the sign of ``x``, so negative
    odd numbers drop out) and square it as a bigint."""
    x = F.col(col).cast("bigint")
    return df.select(x.alias("x")).where(F.col("x") % 2 == 1).withColumn("square", F.col("x") * F.col("x"))


def null_fallback(df: DataFrame, path: str, fallback: str) -> DataFrame:
    """A nullable struct field, falling back to ``fallback`` where the struct
    or the field is null; computed through both ``COALESCE`` and ``IFNULL``."""
    field = F.col(path)
    return df.select(
        F.col(fallback),
        F.coalesce(field.cast("bigint"), F.col(fallback).cast("bigint")).alias("c1"),
        F.ifnull(field.cast("bigint"), F.col(fallback).cast("bigint")).alias("c2"),
        field.alias(path.split(".")[-1]),
    )


def left_fill(left: DataFrame, right: DataFrame, on: str, struct: str, field: str) -> DataFrame:
    """Left rows whose struct or field is null, left-joined to ``right`` on
    ``on``; the field is filled from the matched row."""
    path = f"{struct}.{field}"
    holes = left.where(F.col(struct).isNull() | F.col(path).isNull()).select(
        F.col(on), F.col(path).alias("__left")
    )
    lookup = right.select(F.col(on), F.col(path).alias("__right"))
    joined = holes.join(lookup, on, "left")
    return joined.select(
        F.col(on),
        F.coalesce(F.col("__left"), F.col("__right")).alias("c1"),
        F.ifnull(F.col("__left"), F.col("__right")).alias("c2"),
    )


def format_rows(df: DataFrame, cols: list[str], sep: str = " | ") -> DataFrame:
    """Columns joined by position into one display string; nulls print as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Plain inner equi-join; every fact row meets every dimension row of its key.

    No broadcast hint: adaptive execution broadcasts the dimension only when
    its measured size is under the broadcast threshold, and splits skewed
    partitions of a sort-merge join otherwise.
    """
    return facts.join(dim, F.col(fact_key) == F.col(dim_key), "inner")

