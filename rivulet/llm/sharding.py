"""Dealing rows into shards of a limited size by extendible hashing.

A shard holds the rows whose hash begins with its bits.  A shard over the limit is
split on the next bit and all others stay whole, so shards differ in their number
of bits but not much in size, and a row's shard does not depend on the order or the
partitions of the input.  The sizes of all prefixes in question come from one sum
over pre-aggregated cells, not from a pass over the rows for each bit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import new_run_dir

#: Bits of the hash.  The key decides the first ones; rows that share a key differ in the others by their text.
BITS, KEY_BITS = 62, 40
#: Bits tried at once beyond those that evenly filled shards need: at most 512 cells for each limit's worth of bytes.
STEP = 8


def assign_shards(df: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (of the text), ``shard`` (its bits, as text), ``shard_rows`` and ``shard_bytes``.

    ``shard_bytes`` is at most ``limit`` unless the shard is one longer row, or rows that
    are equal in key and text, which no hash can part.  A null text has 0 bytes; null
    keys hash like any value.  Columns of these names in ``df`` are replaced.  With few
    bytes all rows get the one shard without bits, whose name is empty.
    """
    low = BITS - KEY_BITS
    rows = df.drop("shard", "shard_rows", "shard_bytes").withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    rows = rows.withColumn(
        "_hash",
        F.shiftleft(F.pmod(F.xxhash64(F.lit("key"), key), F.lit(1 << KEY_BITS)), low)
        + F.pmod(F.xxhash64(F.lit("row"), key, text), F.lit(1 << low)),
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    path = new_run_dir(df.sparkSession, "shards")
    placed, least, deepest = [], 0, min(BITS, (total // limit).bit_length() + STEP)
    while True:
        cell = F.shiftright("_hash", BITS - deepest)
        sums = f"{path}/sums-{least}"
        _sizes(rows.select(cell.alias("_cell"), "n_bytes"), least, deepest).write.parquet(sums)
        _directory(df.sparkSession.read.parquet(sums), least, deepest, limit).write.parquet(f"{path}/{least}")
        directory = df.sparkSession.read.parquet(f"{path}/{least}")
        found = rows.withColumn("_cell", cell).join(directory, "_cell")
        placed.append(found.where("shard is not null"))
        if directory.where("shard is null").isEmpty():
            break
        rows = found.where("shard is null").select(rows.columns)
        least, deepest = deepest + 1, min(BITS, deepest + STEP)
    return reduce(DataFrame.unionByName, placed).drop("_hash", "_cell")


def _sizes(rows: DataFrame, least: int, deepest: int) -> DataFrame:
    """Bytes and rows of every prefix with ``least`` to ``deepest`` bits."""
    cells = rows.groupBy("_cell").agg(F.sum("n_bytes").alias("_bytes"), F.count("*").alias("_rows"))
    levels = cells.withColumn("_depth", F.explode(F.sequence(F.lit(least), F.lit(deepest))))
    levels = levels.withColumn("_prefix", F.expr(f"shiftright(_cell, {deepest} - _depth)"))
    return levels.groupBy("_depth", "_prefix").agg(F.sum("_bytes").alias("shard_bytes"), F.sum("_rows").alias("shard_rows"))


def _directory(sums: DataFrame, least: int, deepest: int, limit: int) -> DataFrame:
    """The shard of every cell (a prefix of ``deepest`` bits), or null where the cell itself must be split.

    A shard is a prefix that fits the limit while the one before its last bit does not.
    """
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("_depth") == BITS)
    split = sums.where(~fits).select((F.col("_depth") + 1).alias("_depth"), F.col("_prefix").alias("_parent"))
    children = sums.where(fits).withColumn("_parent", F.shiftright("_prefix", 1))
    shards = children.where(F.col("_depth") == least).unionByName(children.where(F.col("_depth") > least).join(split, ["_depth", "_parent"], "left_semi"))
    bits = F.when(F.col("_depth") == 0, "").otherwise(F.expr("lpad(bin(_prefix), _depth, '0')"))
    width = F.expr(f"shiftleft(1L, {deepest} - _depth)")
    cells = F.explode(F.sequence(F.col("_prefix") * width, (F.col("_prefix") + 1) * width - 1))
    over = sums.where(~fits & (F.col("_depth") == deepest))
    return shards.select(cells.alias("_cell"), bits.alias("shard"), "shard_rows", "shard_bytes").unionByName(
        over.select(F.col("_prefix").alias("_cell"), F.lit(None).cast("string").alias("shard"), "shard_rows", "shard_bytes")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column below the new folder ``path``, one folder for each shard."""
    df.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)
