"""Packing documents into training sequences of a fixed number of tokens.

Documents are encoded and, if longer than a sequence, cut.  The pieces are then
placed: best fit, longest first, gives a packing that a local search improves.  It
moves a piece, exchanges one piece for one, or two for one, between sequences with
room, each time so that the sum of squared fills grows, until sequences run empty.

Pieces are dealt into groups by a hash, so a group holds pieces of all lengths and
of all sources, and is packed by one task.  Its few sequences with much room left
are dissolved and packed again together with those of the other groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.textarrays import blocks, texts_of
from rivulet.llm.tokenizing import encoder
from rivulet.session import new_run_dir

GROUP = 10_000
#: Share of a sequence left free from which its pieces are packed again across groups.
LOOSE = 0.02


def cut_documents(df: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text", forget: bool = False) -> DataFrame:
    """One row per piece of each document: ``key``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).

    ``end_id`` closes every document.  Only documents of more than ``capacity`` ids are
    cut; then the first piece may be shorter and all others are full.  A null text is
    an empty one: a piece that holds ``end_id`` alone.  Repeated rows each give pieces.
    With ``forget``, workers drop what their tokenizer has learned after each task, which
    leaves memory to the stages that follow in the same session.
    """
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_block = encoder(tokenizer).encode
        for batch in blocks(batches, "_text"):
            ids, offsets = encode_block(texts_of(batch.column("_text")), end_id)
            total = np.diff(offsets)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = total - capacity * (pieces - 1)
            start = np.where(number == 0, 0, short[row] + capacity * (number - 1))
            length = np.where(number == 0, short[row], capacity)
            ends = np.append(0, np.cumsum(length)).astype(np.int32) * 4
            binary = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            columns = [batch.column("_key").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), binary]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
        if forget:
            encoder.cache_clear()

    return df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(encode, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces by sequence: each piece, longest first, goes where it leaves the least room."""
    room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a sequence has room for exactly r more tokens
    bins: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            to = room[left].pop()
            if not room[left]:
                rooms &= ~(1 << left)
        else:
            left, to = capacity, len(bins)
            bins.append([])
        bins[to].append(i)
        if left > size:
            room[left - size].append(to)
            rooms |= 1 << (left - size)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search: empty the least-filled sequences into the room that the others have."""
    piece = np.array([i for b in bins for i in b], np.int64)
    size = lengths[piece]
    place = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    fill = np.bincount(place, size, len(bins)).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    for source in np.argsort(fill, kind="stable").tolist():
        if np.count_nonzero(fill) <= least:
            break
        while fill[source] and _improve(source, place, size, fill, capacity):
            pass
    found: dict[int, list[int]] = defaultdict(list)
    for i, b in zip(piece.tolist(), place.tolist()):
        found[b].append(i)
    return [*found.values()]


def _improve(source: int, place: np.ndarray, size: np.ndarray, fill: np.ndarray, capacity: int) -> bool:
    """One exchange out of ``source`` that makes a fuller sequence fuller still."""
    own = np.flatnonzero(place == source)
    own = own[np.argsort(-size[own], kind="stable")]
    room = capacity - fill
    room[source] = 0
    room[fill < fill[source]] = 0
    room[fill == 0] = 0
    others = np.flatnonzero(room[place] > 0)
    if not len(others):
        return False
    pairs = [(i,) for i in own.tolist()] + [(i, j) for a, i in enumerate(own[:32].tolist()) for j in own[a + 1 : 32].tolist()]
    for out in pairs:
        moved = int(size[list(out)].sum())
        if len(out) == 1 and room.max() >= moved:
            to, back = int(np.where(room >= moved, room, capacity + 1).argmin()), None
        else:
            gain = moved - size[others]
            fits = np.where((gain > 0) & (gain <= room[place[others]]), gain, 0)
            if not fits.max():
                continue
            back = int(others[fits.argmax()])
            to = int(place[back])
        for i in out:
            place[i] = to
        gained = moved
        if back is not None:
            place[back] = source
            gained -= int(size[back])
        fill[to] += gained
        fill[source] -= gained
        return True
    return False


def pack(pieces: DataFrame, capacity: int, length: str = "length", group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, without gaps) to every row.

    A row is a piece of at most ``capacity`` tokens.  All columns are kept, so leave out
    the ids and join them by key where the sequences are built.  A null length counts as
    0 and takes no room; a longer piece than ``capacity`` is an error.
    """
    spark = pieces.sparkSession
    path = new_run_dir(spark, "pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    slim = rows.select("_row", F.coalesce(length, F.lit(0)).cast("long").alias("_length"))
    first = _packed(slim, "first", capacity, group)
    kept = first.where(~F.col("_loose"))
    again = _packed(first.where("_loose").select("_row", "_length"), "second", capacity, group)
    placed = kept.unionByName(again).select("_row", "sequence_id", "offset")
    return rows.join(placed, "_row").drop("_row")


def _packed(slim: DataFrame, step: str, capacity: int, group: int) -> DataFrame:
    """Pack groups of about ``group`` rows; written, so that each piece has one place."""
    spark = slim.sparkSession
    groups = -(-slim.count() // group) or 1
    base = 0 if step == "first" else 1 << 62

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["_length"].to_numpy()
        if len(lengths) and lengths.max() > capacity:
            raise ValueError(f"a piece has {lengths.max()} tokens; a sequence holds {capacity}")
        order = np.lexsort((rows["_row"].to_numpy(), lengths))
        lengths = lengths[order]
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        at = np.fromiter((i for b in bins for i in b), np.int64, len(lengths))
        counts = np.fromiter(map(len, bins), np.int64, len(bins))
        ends = np.cumsum(lengths[at])
        firsts = np.cumsum(counts) - counts
        before = (ends - lengths[at])[firsts]
        fill = np.add.reduceat(lengths[at], firsts)
        return pd.DataFrame({
            "_row": rows["_row"].to_numpy()[order][at],
            "_length": lengths[at],
            "sequence_id": base + (int(key[0]) << 24) + np.repeat(np.arange(len(bins)), counts),
            "offset": ends - lengths[at] - np.repeat(before, counts),
            "_loose": np.repeat(fill < (1 - LOOSE) * capacity, counts),
        })

    path = new_run_dir(spark, f"packed-{step}")
    dealt = slim.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    dealt.groupBy("_group").applyInPandas(place, "_row long, _length long, sequence_id long, offset long, _loose boolean").write.parquet(path)
    return spark.read.parquet(path)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids``: the ids of its pieces in order.  ``pieces`` has ``sequence_id``, ``offset`` and ``ids``.

    A group is one sequence, whose size is bounded by the capacity it was packed for.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
