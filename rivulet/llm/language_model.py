"""Scoring texts with a hierarchical Pitman-Yor model of word pairs, words and letters.

Each word has a Chinese restaurant of the words that follow it.  A new table there draws its
word from the one restaurant that all contexts share, and a new table in that one spells it
letter by letter, each letter from the restaurant of the two before it.  So a pair seen often
is likely, a rare pair of usual words less so, and a word never seen gets the chance that its
spelling deserves.  Seatings are sampled by Gibbs, each level given the others, and averaged.

Texts are read once and stored in blocks: the distinct words of about 8 MB of text, and each
text as numbers of these.  The pairs and words of a block travel as packed arrays of hashes, one
for each range of hashes, to the tasks that count them; the counts come back in the same order.
Each block samples the tables of its own pairs.  A draw depends on nothing but the pair and its
counts, so all blocks that hold a pair agree on it.  The tables then go to the shared
restaurant in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.textarrays import LOWER, WHITE, blocks, mix, span_hashes, spread, texts_of, words_of
from rivulet.session import new_run_dir

BLOCK = 8 << 20
#: Discount and strength of every restaurant.
DISCOUNT, STRENGTH = 0.6, 5.0
#: Letters (bytes) of context, and the restaurants that they can have: at most 16.8 million counts of letters at any size.
CONTEXT, RESTAURANTS = 2, 1 << 16
#: Samples dropped at first, and those averaged.
BURN_IN, SAMPLES = 3, 4
#: Dishes whose tables are sampled together.
TOGETHER = 1 << 12
END = 0x20
#: Stands for the hash of a text's end, after those of all words.
LAST = np.uint64((1 << 64) - 1)
#: Bytes of a hash that tell it from others of its range.
KEY_BYTES = 5

Uniform = Callable[[np.ndarray, int], np.ndarray]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, compressed: first their lowest bytes, then the next ones."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _numbers(planes: bytes, count: int) -> np.ndarray:
    plain = np.frombuffer(pa.decompress(planes, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count)
    return np.ascontiguousarray(plain.T).view("<u4").ravel().astype(np.int64)


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: ids, marks and lengths, tokens as numbers of the block's words, and these with their training counts.

    The empty word stands for the end of a text.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in blocks(batches, "_text", BLOCK):
        texts = texts_of(batch.column("_text"))
        words = words_of(texts, ~WHITE)
        hashes = span_hashes(texts.data, words.start, words.end)
        unique, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        count = np.diff(words.first)
        held = batch.column("held_out").to_numpy(zero_copy_only=False)
        trained = np.bincount(inverse[np.repeat(~held, count)], minlength=len(unique))
        size = words.end[at] - words.start[at]
        letters = LOWER[texts.data[spread(words.start[at], size)]]
        ends = np.append(0, np.cumsum(size)).astype(np.int32)
        spelled = pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        spelled = pa.concat_arrays([spelled, pa.array([b""], pa.binary())])
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([number]),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")),
                one(held, pa.bool_()),
                one(count, pa.int64()),
                pa.array([_planes(inverse)], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(spelled)], pa.int32()), spelled),
                one(np.append(trained, int((~held).sum())), pa.int64()),
                pa.array([np.append(unique, LAST).tobytes()], pa.binary()),
            ],
            ["block", "ids", "held", "counts", "tokens", "words", "trained", "hashes"],
        )
        number += 1


def _contexts(letters: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """For each letter, its restaurant by number of letters before it in the word, from 0 on."""
    place = np.arange(len(letters)) - np.repeat(start, np.diff(np.append(start, len(letters))))
    found, key = [np.zeros(len(letters), np.int64)], np.zeros(len(letters), np.uint64)
    for back in range(1, CONTEXT + 1):
        before = np.zeros(len(letters), np.uint64)
        before[back:] = letters[:-back]
        key = key * np.uint64(256) + np.where(place >= back, before, np.uint64(END))
        found.append(key.astype(np.int64))
    return found


def _spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, each closed by a space, and where each word begins."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    letters = (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8))[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    return np.insert(letters, offsets[1:], END), offsets[:-1] + np.arange(len(column))


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each letter follows each context in the training words of each block."""
    for batch in batches:
        for k in range(batch.num_rows):
            letters, start = _spelled(batch.column("words")[k].values.filter(pa.array(_list(batch, "trained", k) > 0)))
            cells, count = np.unique(_contexts(letters, start)[-1] * 256 + letters, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(count)], ["cell", "n"])


def drawn(random: np.random.Generator) -> Uniform:
    return lambda active, step: random.random(len(active))


def sample_tables(customers: np.ndarray, weight: np.ndarray, uniform: Uniform) -> np.ndarray:
    """Tables at which the customers of each dish sit, if each opens one with a chance of
    ``weight`` against the customers seated before, less a discount per table.

    The first 64 are seated one by one, further ones in stretches that grow by half.
    ``uniform`` gives a number from 0 to 1 for each of the dishes with these indices, at this step.
    """
    tables = (customers > 0).astype(np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        stretch = 1 if seated < 64 else seated // 2
        arriving = np.minimum(customers[active] - seated, stretch)
        new = weight[active] / (weight[active] + seated + (arriving - 1) / 2 - DISCOUNT * tables[active])
        tables[active] += np.minimum(new * arriving + uniform(active, seated), arriving).astype(np.int64)
        seated += stretch
        active = active[customers[active] > seated]
    return tables


class Spelling(NamedTuple):
    """Chances of each letter after contexts, and the row of each context (0 for those never seen)."""

    row: np.ndarray
    chances: np.ndarray

    def log_chance(self, column: pa.Array) -> np.ndarray:
        """The natural logarithm of the chance that the letters give each word."""
        letters, start = _spelled(column)
        if not len(start):
            return np.zeros(0)
        return np.add.reduceat(np.log(self.chances[self.row[_contexts(letters, start)[-1]], letters].astype(np.float64)), start)


def fit_letters(cells: np.ndarray, counts: np.ndarray, seed: int = 3) -> Spelling:
    """The averaged chance of each letter in each restaurant of the longest contexts.

    A cell is a context and the letter after it, in 8 bits each, the nearest letter first.
    """
    uniform, letter = drawn(np.random.default_rng(seed)), cells & 255
    # Restaurants are numbered by the contexts that occur.
    known, rooms = zip(*(np.unique(cells >> 8 * (CONTEXT - k + 1) if k else cells * 0, return_inverse=True) for k in range(CONTEXT + 1)))
    sizes = [max(1, len(room)) for room in known]
    chances = [np.full((size, 256), 1 / 256, np.float32) for size in sizes]
    opened = [np.zeros(size) for size in sizes]
    total = np.zeros((1 + len(known[-1]), 256), np.float32)
    for sweep in range(BURN_IN + SAMPLES):
        customers, seatings = counts, []
        for k in range(CONTEXT, -1, -1):
            keys, first, inverse = np.unique(rooms[k] * 256 + letter, return_index=True, return_inverse=True)
            sums = np.bincount(inverse, customers, len(keys)).astype(np.int64)
            parent = chances[k - 1][rooms[k - 1][first], letter[first]] if k else 1 / 256
            tables = sample_tables(sums, (STRENGTH + DISCOUNT * opened[k][keys >> 8]) * parent, uniform)
            seatings.append((k, keys, sums, tables))
            # a cell stands for its key's tables once, where the key first occurs
            customers = np.zeros(len(letter), np.int64)
            customers[first] = tables
        for k, keys, sums, tables in reversed(seatings):
            room = keys >> 8
            guests = np.bincount(room, sums, sizes[k])
            opened[k] = np.bincount(room, tables, sizes[k])
            back = (STRENGTH + DISCOUNT * opened[k]) / (STRENGTH + guests)
            parents = np.zeros(sizes[k], np.int64)
            parents[rooms[k]] = rooms[k - 1] if k else 0
            upper = chances[k - 1][parents] if k else np.full((1, 256), 1 / 256, np.float32)
            np.multiply(back[:, None].astype(np.float32), upper, out=chances[k])
            chances[k][room, keys & 255] += (sums - DISCOUNT * tables) / (STRENGTH + guests[room])
        if sweep >= BURN_IN:  # a context never seen has the chances of the empty one
            total[0] += chances[0][0] / SAMPLES
            total[1:] += chances[-1][: len(known[-1])] / SAMPLES
    row = np.zeros(RESTAURANTS, np.int32)
    row[known[-1]] = 1 + np.arange(len(known[-1]))
    return Spelling(row, total)


class Pairs(NamedTuple):
    """The distinct pairs of a block in the order of their hashes: the numbers of both words.  ``word`` and ``at`` are the word and the pair at each place of the texts, ends included."""

    key: np.ndarray
    context: np.ndarray
    follower: np.ndarray
    word: np.ndarray
    at: np.ndarray


def _list(batch: pa.RecordBatch, name: str, k: int) -> np.ndarray:
    return batch.column(name)[k].values.to_numpy(zero_copy_only=False)


def _array(batch: pa.RecordBatch, name: str, k: int, kind: type) -> np.ndarray:
    return np.frombuffer(batch.column(name)[k].as_buffer(), kind)


def _pairs(batch: pa.RecordBatch, k: int) -> Pairs:
    counts, hashes = _list(batch, "counts", k), _array(batch, "hashes", k, np.uint64)
    tokens = _numbers(batch.column("tokens")[k].as_py(), int(counts.sum()))
    word = np.insert(tokens, np.cumsum(counts), len(hashes) - 1)
    pairs, at = np.unique(np.append(len(hashes) - 1, word[:-1]) * len(hashes) + word, return_inverse=True)
    context, follower = np.divmod(pairs, len(hashes))
    key = mix(mix(hashes[context] + np.uint64(2)) + hashes[follower])
    order = np.argsort(key)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Pairs(key[order], context[order], follower[order], word, place[at])


def _short(values: np.ndarray) -> tuple[bytes, bytes]:
    """Numbers in one byte each, and those from 255 on in eight more."""
    low = np.minimum(values, 255).astype(np.uint8)
    return low.tobytes(), values[low == 255].astype(np.int64).tobytes()


def _long(low: bytes, high: bytes) -> np.ndarray:
    values = np.frombuffer(low, np.uint8).astype(np.int64)
    values[values == 255] = np.frombuffer(high, np.int64)
    return values


def _ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, list[tuple[int, int]], list[bytes]]:
    """Ascending hashes by range: the ranges that occur, their slices, and the bytes that tell hashes apart in there."""
    of = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    cuts = np.append(np.flatnonzero(np.append(True, of[1:] != of[:-1])), len(of)).tolist()
    short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    slices = list(zip(cuts, cuts[1:]))
    return of[cuts[:-1]], slices, [short[a:b].tobytes() for a, b in slices]


class Range(NamedTuple):
    """The hashes that several blocks sent for one range: an order that brings equal ones together, where each begins in it, how often each was sent, and where each block's part ends."""

    key: np.ndarray
    order: np.ndarray
    first: np.ndarray
    times: np.ndarray
    slices: list[tuple[int, int]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.order], self.first)

    def back(self, values: np.ndarray) -> np.ndarray:
        """A value for each hash, in the order in which the blocks sent them."""
        found = np.empty(len(self.order), values.dtype)
        found[self.order] = np.repeat(values, self.times)
        return found


def _range(column: pa.ChunkedArray) -> Range:
    parts = column.to_pylist()
    ends = np.cumsum([0, *(len(x) // KEY_BYTES for x in parts)]).tolist()
    keys = np.zeros((ends[-1], 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, KEY_BYTES)
    keys = keys.view(np.uint64).ravel()
    order = np.argsort(keys, kind="stable")
    ascending = keys[order]
    first = np.flatnonzero(np.append(True, ascending[1:] != ascending[:-1]))
    return Range(ascending[first], order, first, np.diff(np.append(first, len(keys))), list(zip(ends, ends[1:])))


def _count(texts: DataFrame, ranges: int) -> DataFrame:
    """For each block and range of hashes: twice the training count of each of its pairs, plus 1 in one of the blocks that hold the pair.

    Ranges from ``ranges`` on tell the same of words.  ``total`` and ``known`` add up to all training counts and to the number of hashes that have one.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                pairs = _pairs(batch, k)
                trained = np.repeat(~_list(batch, "held", k), _list(batch, "counts", k) + 1)
                sent = [(pairs.key, np.bincount(pairs.at[trained], minlength=len(pairs.key)), 0), (_array(batch, "hashes", k, np.uint64), _list(batch, "trained", k), ranges)]
                for keys, count, offset in sent:
                    of, slices, short = _ranges(keys, ranges)
                    low, high = zip(*(_short(count[a:b]) for a, b in slices))
                    columns = [pa.array(c, pa.binary()) for c in (short, low, high)]
                    yield pa.RecordBatch.from_arrays([pa.array(of + np.int32(offset)), pa.repeat(batch.column("block")[k], len(of)), *columns], ["range", "block", "keys", "low", "high"])

    def merged(table: pa.Table) -> pa.Table:
        found = _range(table.column("keys"))
        total = found.sums(_long(*(b"".join(table.column(c).to_pylist()) for c in ("low", "high"))))
        codes = found.back(2 * total)
        codes[found.order[found.first]] += 1
        low, high = zip(*(_short(codes[a:b]) for a, b in found.slices))
        once = lambda value: pa.array([int(value), *[0] * (len(table) - 1)])
        return pa.table([table.column("block"), table.column("range"), pa.array(low, pa.binary()), pa.array(high, pa.binary()), once(total.sum()), once((total > 0).sum())], ["block", "range", "low", "high", "total", "known"])

    rows = texts.select("block", "held", "counts", "tokens", "hashes", "trained").mapInArrow(packed, "range int, block long, keys binary, low binary, high binary")
    return rows.groupBy("range").applyInArrow(merged, "block long, range int, low binary, high binary, total long, known long")


class Seating(NamedTuple):
    """The pairs of a block, their counts, whether they are this block's to report, their mean number of tables, and the counts of its words."""

    pairs: Pairs
    count: np.ndarray
    own: np.ndarray
    tables: np.ndarray
    seen: np.ndarray


def _mean_tables(customers: np.ndarray, weight: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Tables as by :func:`sample_tables`, averaged over samples; the hash and the step decide each draw.

    Dishes are taken by falling number of customers, a few thousand at a time: those still
    being seated are then a slice, and all samples of it fit into a core's cache.
    """
    total = np.where(customers > 0, float(SAMPLES), 0.0)
    shared = np.flatnonzero(customers > 1)
    shared = shared[np.argsort(-customers[shared])]
    for start in range(0, len(shared), TOGETHER):
        at = shared[start : start + TOGETHER]
        sizes, weights, keys = customers[at], weight[at], key[at] + np.arange(SAMPLES, dtype=np.uint64)[:, None]
        falling, tables, active, seated = -sizes, np.ones((SAMPLES, len(at))), len(at), 1
        while active:
            stretch = 1 if seated < 64 else seated // 2
            arriving = np.minimum(sizes[:active] - seated, stretch) if stretch > 1 else 1
            now = tables[:, :active]
            new = weights[:active] / (weights[:active] + seated + (arriving - 1) / 2 - DISCOUNT * now)
            draws = (mix(keys[:, :active] + np.uint64(seated * SAMPLES)) >> np.uint64(11)).view(np.int64) / 2.0**53
            now += np.floor(np.minimum(new * arriving + draws, arriving))
            seated += stretch
            active = int(np.searchsorted(falling, -seated))
        total[at] = tables.sum(0)
    return total / SAMPLES


def _seated(batch: pa.RecordBatch, k: int, n: int, v: int) -> Seating:
    """Seat the followers of each word.  Contexts begin with tables by a usual power of their size, and the shared restaurant with smoothed counts."""
    pairs, parts = _pairs(batch, k), batch.column("seen")[k].values
    codes = _long(*(b"".join(parts.field(c).to_pylist()) for c in ("low", "high")))
    found, seen = codes[: len(pairs.key)], codes[len(pairs.key) :] >> 1
    weight = (STRENGTH + DISCOUNT * seen[pairs.context] ** 0.75) * (seen[pairs.follower] + 0.1) / (n + 0.1 * (v + 1))
    return Seating(pairs, found >> 1, found & 1 > 0, _mean_tables(found >> 1, weight, pairs.key), seen)


def _serve(blocks: DataFrame, ranges: int, n: int, v: int) -> DataFrame:
    """Seat the shared restaurant, whose customers are the tables of all others.

    For each block and range: what each of its words has there by itself, and the tables in its
    own restaurant.  ``customers`` and ``shared`` add up to all customers and tables.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                seating, hashes = _seated(batch, k, n, v), _array(batch, "hashes", k, np.uint64)
                sums = [np.bincount(x[seating.own], seating.tables[seating.own], len(hashes)).astype(np.float32) for x in (seating.pairs.context, seating.pairs.follower)]
                of, slices, short = _ranges(hashes, ranges)
                columns = [pa.array([x[a:b].tobytes() for a, b in slices], pa.binary()) for x in (*sums, _array(batch, "spelled", k, np.float32))]
                yield pa.RecordBatch.from_arrays([pa.array(of), pa.repeat(batch.column("block")[k], len(of)), pa.array(short, pa.binary()), *columns], ["range", "block", "keys", "tables", "served", "spelled"])

    def merged(table: pa.Table) -> pa.Table:
        found = _range(table.column("keys"))
        tables, served, spelled = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.float32).astype(np.float64) for c in ("tables", "served", "spelled"))
        customers = found.sums(served)
        weight = (STRENGTH + DISCOUNT * v) * np.exp(spelled[found.order[found.first]])
        shared = np.minimum(_mean_tables(np.ceil(customers).astype(np.int64), weight, found.key), customers)
        values = [found.back(x.astype(np.float32)) for x in (customers - DISCOUNT * shared, found.sums(tables))]
        columns = [pa.array([x[a:b].tobytes() for a, b in found.slices], pa.binary()) for x in values]
        once = lambda value: pa.array([float(value), *[0.0] * (len(table) - 1)])
        return pa.table([table.column("block"), table.column("range"), *columns, once(customers.sum()), once(shared.sum())], ["block", "range", "itself", "tables", "customers", "shared"])

    rows = blocks.mapInArrow(packed, "range int, block long, keys binary, tables binary, served binary, spelled binary")
    return rows.groupBy("range").applyInArrow(merged, "block long, range int, itself binary, tables binary, customers double, shared double")


def score_texts(df: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those seen in
    training), ``train_tokens``, and two logarithms to base 10 of the text's
    probability: ``base_score`` (single words, smoothed by 0.1) and ``score`` (the model).
    ``perplexity`` is that of ``score`` per token.  A null or empty text is an end alone;
    repeated rows are scored and learned from as often as they occur.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "language-model")
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("_text"))
    stored = f"block long, ids array<{kind}>, held array<boolean>, counts array<long>, tokens binary, words array<binary>, trained array<long>, hashes binary"
    rows.mapInArrow(_stored, stored).write.option("compression", "zstd").parquet(f"{path}/blocks")
    texts = spark.read.parquet(f"{path}/blocks")
    ranges = max(1, texts.count())
    _count(texts, ranges).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    n, v = (x or 0 for x in counts.where(F.col("range") >= ranges).agg(F.sum("total"), F.sum("known")).first())
    cells = texts.select("words", "trained").mapInArrow(_letter_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    letters = spark.sparkContext.broadcast(fit_letters(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.int64)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = [np.maximum(letters.value.log_chance(words.values), -690).astype(np.float32).tobytes() for words in batch.column("words")]
            yield batch.drop_columns(["words"]).append_column("spelled", pa.array(spelled, pa.binary()))

    plain = f"block long, ids array<{kind}>, held array<boolean>, counts array<long>, tokens binary, hashes binary"
    gathered = lambda parts, *columns: parts.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", *columns))).alias("parts"))
    spelled = texts.select("block", "ids", "held", "counts", "tokens", "hashes", "words").mapInArrow(spell, f"{plain}, spelled binary")
    informed = spelled.join(gathered(counts, "low", "high").withColumnRenamed("parts", "seen"), "block")
    _serve(informed.drop("ids", "held"), ranges, n, v).write.parquet(f"{path}/served")
    served = spark.read.parquet(f"{path}/served")
    customers, shared = (x or 0.0 for x in served.agg(F.sum("customers"), F.sum("shared")).first())

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (pairs, count, _, tables, seen), parts = _seated(batch, k, n, v), batch.column("parts")[k].values
                itself, opened = (np.frombuffer(b"".join(parts.field(c).to_pylist()), np.float32).astype(np.float64) for c in ("itself", "tables"))
                chance = (itself + (STRENGTH + DISCOUNT * shared) * np.exp(_array(batch, "spelled", k, np.float32).astype(np.float64))) / (STRENGTH + customers)
                back = (STRENGTH + DISCOUNT * opened[pairs.context]) * chance[pairs.follower]
                score = np.log10((count - DISCOUNT * tables + back) / (STRENGTH + seen[pairs.context]))
                base = np.log10((seen + 0.1) / (n + 0.1 * (v + 1)))
                size = _list(batch, "counts", k) + 1
                sums = [np.add.reduceat(x, np.cumsum(size) - size) for x in ((seen > 0).astype(np.int64)[pairs.word], base[pairs.word], score[pairs.at])]
                columns = [batch.column("ids")[k].values, batch.column("held")[k].values, pa.array(size), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    result = informed.join(gathered(served, "itself", "tables"), "block").mapInArrow(scores, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return result.select(F.col("id").alias(key), "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score", perplexity)
