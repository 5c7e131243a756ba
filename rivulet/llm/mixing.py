"""Mixing the sources of a corpus to target weights, in shards that all hold the same mix.

Each source is a line of words, its documents one after another, cut into blocks of
equal length.  Its target becomes a quota of blocks; beyond one round through the source
blocks are taken again.  A splitting tree deals the quotas among output shards: each node
halves its shards and draws, from the multivariate hypergeometric distribution, how many
blocks of every source go to the left.  So every shard gets an exact number of blocks that
is a random sample of the whole mix, and the quotas are used up exactly.

Which blocks these are follows from a pseudorandom permutation of each source's blocks,
a formula that any task can compute for any block.  No block is listed, sorted or sent for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.textarrays import mix as scrambled
from rivulet.llm.textarrays import spread
from rivulet.session import new_run_dir

#: Words in a block; doubled until the mix has at most MOST_BLOCKS, which numpy's draws allow.
BLOCK_WORDS = 256
MOST_BLOCKS = 1 << 29
#: Numbers in the table of quotas (a source and a shard each), which is sent to all tasks.
MOST_QUOTAS = 1 << 20
#: Documents of a source whose places are summed up in one task.
GROUP_ROWS = 1 << 12

PIECES = T.ArrayType(
    T.StructType([
        T.StructField("shard", T.IntegerType()),
        T.StructField("place", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ])
)


class Plan(NamedTuple):
    """Per source: words in a block, blocks, blocks to take, words of the last block taken, and the quotas' bounds by shard."""

    block: np.ndarray
    blocks: np.ndarray
    quota: np.ndarray
    last: np.ndarray
    bounds: np.ndarray


def targets(sizes: Sequence[int], weights: Sequence[float], limit: float) -> np.ndarray:
    """Share the sum of ``sizes`` by ``weights``; no share exceeds ``limit`` times its size, and what is over is shared again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    found, free = limit * sizes, np.ones(len(sizes), bool)
    while free.any():
        share = (sizes.sum() - found[~free].sum()) * weights / weights[free].sum()
        over = free & (share > limit * sizes)
        if not over.any():
            found[free] = share[free]
            break
        free &= ~over
    return found


def _deal(quota: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source every shard gets: one row for each shard."""
    dealt, total = np.zeros((shards, len(quota)), np.int64), int(quota.sum())
    nodes = [(0, shards, quota)]
    while nodes:
        low, high, held = nodes.pop()
        if high - low == 1:
            dealt[low] = held
            continue
        middle = (low + high) // 2
        left = total * middle // shards - total * low // shards
        drawn = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, left, method="marginals")
        nodes += [(low, middle, drawn), (middle, high, held - drawn)]
    return dealt


def plan(sizes: Sequence[int], wanted: Sequence[float], shards: int, seed: int) -> Plan:
    """Blocks and quotas of sources with ``sizes`` words, of which ``wanted`` are taken."""
    sizes, words = np.asarray(sizes, np.int64), np.rint(wanted).astype(np.int64)
    longest = BLOCK_WORDS
    while int((words // longest).sum()) + len(words) > MOST_BLOCKS:
        longest *= 2
    block = np.maximum(1, -(-sizes // np.maximum(1, -(-sizes // longest))))
    quota = -(-words // block)
    shards = max(1, min(shards, MOST_QUOTAS // max(1, len(sizes))))
    bounds = np.vstack([np.zeros((1, len(sizes)), np.int64), np.cumsum(_deal(quota, shards, seed), axis=0)])
    return Plan(block, -(-sizes // block), quota, words - (quota - 1) * block, bounds.T.copy())


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each ``index`` below ``count`` goes in a pseudorandom permutation chosen by ``key``.

    A Feistel network permutes the numbers of twice as many bits; one that leaves the range goes round again.
    """
    bits = np.ceil(np.log2(np.maximum(count, 2)) / 2).astype(np.uint64)
    mask, out, key = (np.uint64(1) << bits) - np.uint64(1), index.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        b, m, k = bits[todo], mask[todo], key[todo]
        left, right = out[todo] >> b, out[todo] & m
        for step in range(4):
            left, right = right, left ^ (scrambled(right + scrambled(k + np.uint64(step))) & m)
        out[todo] = (left << b) | right
        todo = todo[out[todo] >= count[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _pieces(made: Plan, source: np.ndarray, start: np.ndarray, size: np.ndarray, seed: int) -> pa.Array:
    """The pieces taken of each document; ``start`` is its place in the line of its source."""
    rounds = np.where(size > 0, -(-made.quota // np.maximum(made.blocks, 1))[source], 0)
    doc, turn = np.repeat(np.arange(len(size)), rounds), spread(np.zeros(len(size), np.int64), rounds)
    length = made.block[source[doc]]
    first, last = start[doc] // length, (start[doc] + size[doc] - 1) // length
    at = np.repeat(np.arange(len(doc)), last - first + 1)
    block, doc, turn, length = spread(first, last - first + 1), doc[at], turn[at], length[at]
    of = source[doc]
    place = turn * made.blocks[of] + permuted(block, made.blocks[of], scrambled((of + (turn << 32) + seed).astype(np.uint64)))
    begin = np.maximum(start[doc], block * length)
    end = np.minimum(start[doc] + size[doc], block * length + np.where(place == made.quota[of] - 1, made.last[of], length))
    taken = np.flatnonzero((place < made.quota[of]) & (begin < end))
    doc, of, place = doc[taken], of[taken], place[taken]
    shard = np.zeros(len(taken), np.int32)
    for s in np.unique(of):
        shard[of == s] = np.searchsorted(made.bounds[s], place[of == s], "right") - 1
    mixed = scrambled(scrambled((of + seed).astype(np.uint64)) + place.astype(np.uint64)).view(np.int64)
    fields = [shard, mixed, begin[taken] - start[doc], end[taken] - start[doc]]
    rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["shard", "place", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(size) + 1)).astype(np.int32)), rows)


def mix_sources(
    df: DataFrame, weigh: Callable[[list], Sequence[float]], limit: float = 3.0, shards: int = 64, seed: int = 0,
    key: str = "doc_id", source: str = "source", size: str = "size",
) -> DataFrame:
    """Add to every row what the mix takes of it:

    - ``source_size`` and ``target``: words in the row's source, and words to take of them;
    - ``pieces``: what is taken, each piece with its ``shard``, its ``place`` there (pieces
      in ascending order are shuffled) and its ``start`` and ``end`` in words of the text.

    ``size`` is a row's number of words (null or less than 0: none).  ``weigh`` gives the
    weights of the sources from their names, which it gets in code-point order, null last.
    The mix has as many words as ``df``.  No source, and no row, gives more than ``limit``
    times its words; a source that would gets that much, and the others share the rest.

    The same rows give the same mix on any cluster.  Repeated rows are taken alike or in
    turn; rows without words get no pieces, and an empty table stays empty.  Columns of
    ``df`` with the added names are replaced.  The driver sees one row for each source, and
    tasks a number for each source and shard, at most a million: with very many sources
    there are fewer shards.
    """
    df = df.drop("source_size", "target", "pieces")
    kept = df.columns
    words = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    rows = df.select(F.struct(*kept).alias("row"), F.col(source).cast("string").alias("source"), F.col(key).alias("key"), words.alias("size"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    names, sizes = [r["source"] for r in totals], [r["size"] for r in totals]
    wanted = targets(sizes, weigh(names), limit)
    made = plan(sizes, wanted, shards, seed)

    # Rows lie in a source's line by a hash of their key; groups of them are summed first.
    groups = max(1, -(-max((r["rows"] for r in totals), default=1) // GROUP_ROWS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key", "size", F.lit(seed)), F.lit(groups)))
    before = lambda order: Window.partitionBy(*order[0]).orderBy(*order[1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("total"))
    bases = sums.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("total").over(before((["source"], ["part"]))), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("size").over(before((["source", "part"], ["key", "size"]))), F.lit(0))
    placed = rows.withColumn("start", within).join(bases, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    placed = placed.select("row", "source", "size", (F.col("start") + F.col("base")).alias("start"))

    sent = df.sparkSession.sparkContext.broadcast((pa.array(names, pa.string()), np.array(sizes, np.int64), wanted, made))
    added = [T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()), T.StructField("pieces", PIECES)]
    schema = T.StructType([placed.schema["row"], *added])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes, wanted, made = sent.value
        for batch in batches:
            of = pc.index_in(batch.column("source"), names).to_numpy(zero_copy_only=False).astype(np.int64)
            pieces = _pieces(made, of, batch.column("start").to_numpy(), batch.column("size").to_numpy(), seed)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes[of]), pa.array(wanted[of]), pieces], schema.names)

    return placed.mapInArrow(take, schema).select("row.*", "source_size", "target", "pieces")


def write_shards(mixed: DataFrame, path: str, text: str = "text") -> None:
    """Write the taken pieces of the texts to the new folder ``path``, one subfolder for each shard, shuffled within it.

    A piece is the text from its first word up to the word after its last, so white space is kept.
    """
    word = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
    pieces = mixed.withColumn("piece", F.explode("pieces"))
    run = F.slice(F.regexp_extract_all(text, F.lit(word), F.lit(0)), F.col("piece.start") + 1, F.col("piece.end") - F.col("piece.start"))
    rows = pieces.withColumn(text, F.array_join(run, "")).select(F.col("piece.shard").alias("shard"), F.col("piece.place").alias("place"), F.col("piece.start").alias("start"), *(c for c in mixed.columns if c not in ("pieces", "shard", "place", "start")))
    rows.repartition("shard").sortWithinPartitions("shard", "place", "start").write.partitionBy("shard").parquet(path)
