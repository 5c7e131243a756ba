"""Frequent phrases of two or three words and how strongly their words attract each other.

Counting follows Toivonen's sampling method.  A phrase can only be frequent if all its
parts are, so a sample of the texts proposes words and pairs that may be frequent.  One
pass over all texts then counts exactly these and their negative border: every word,
every pair of proposed words, and every triple of proposed pairs.  Where a word or pair
of the border turns out to be frequent, the sample had missed it; another pass counts
the phrases that become possible through it.  Triples have no longer phrases to offer, so
three passes close the search at most, and the result is exact whatever the sample held.

The proposals travel as one bitmap of a fixed size.  A bit set by chance only makes a
pass count a phrase in vain; a larger corpus fills the bitmap but never the memory.
Words and phrases are told apart by 64-bit hashes.  Tasks exchange their counts as packed
arrays, one for each range of hashes, which takes a fraction of the time and space of a
row for each phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.textarrays import LOWER, blocks, mix, span_hashes, spread, texts_of, words_of
from rivulet.session import new_run_dir

#: Characters that end a piece of text, and those that part words within one.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORDLIKE = ~BREAKS
WORDLIKE[[0x20, 0x09]] = False

#: Proposals are kept in this many bits (16 MiB), in pieces as Spark's bitmap functions make them.
BITS = 1 << 27
PIECE_BITS = 1 << 15
#: Different phrases that a task counts before it hands them on.
HELD = 1 << 19
#: Ranges of hashes for each part of the input; all counts of one range meet in one task.
RANGES = 8
#: Parts into which a language's phrases are dealt before its best are compared.
RANK_PARTS = 64

PACKED = "range int, a binary, b binary, c binary, n binary"
COUNTS = "phrase long, a long, b long, c long, n long"


class Counts(NamedTuple):
    """Phrases as the hashes of up to three words (0 beyond their length), and their counts."""

    a: np.ndarray
    b: np.ndarray
    c: np.ndarray
    n: np.ndarray


NO_WORD = np.zeros(1, np.uint64)


def _phrase(a: np.ndarray, b: np.ndarray = NO_WORD, c: np.ndarray = NO_WORD) -> np.ndarray:
    """One hash for a phrase."""
    return mix(mix(a + np.uint64(1)) * np.uint64(3) + mix(b + np.uint64(2)) * np.uint64(5) + c)


def _summed(parts: list[Counts]) -> tuple[np.ndarray, Counts]:
    """Equal phrases of all parts put together, in the order of their hashes."""
    a, b, c, n = (np.concatenate(x) for x in zip(*parts))
    phrase = _phrase(a, b, c)
    order = np.argsort(phrase)
    phrase = phrase[order]
    first = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1])) if len(phrase) else order
    one = order[first]
    return phrase[first], Counts(a[one], b[one], c[one], np.add.reduceat(n[order], first) if len(first) else n)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap of the given phrases: at most 4,096 rows of 4 KiB reach the driver."""
    at = phrases.select((F.col("phrase").bitwiseAND(F.lit(BITS - 1)) + 1).alias("at"))
    pieces = at.groupBy(F.bitmap_bucket_number("at").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for piece, part in pieces.toLocalIterator():
        begin = (piece - 1) * PIECE_BITS // 8
        bits[begin : begin + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _holds(bits: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    at = (phrase & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


class Block(NamedTuple):
    """Words of some texts: their hashes within the language, whether the next word belongs to
    the same piece of text, their rows, and their places."""

    key: np.ndarray
    joined: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def _block(batch: pa.RecordBatch) -> Block:
    texts, langs = texts_of(batch.column("text")), texts_of(batch.column("lang"))
    words = words_of(texts, WORDLIKE)
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    salt = mix(span_hashes(langs.data, langs.offsets[:-1], langs.offsets[1:], lower=False))
    key = mix(span_hashes(texts.data, words.start, words.end) + salt[row])
    piece = np.cumsum(BREAKS[texts.data], dtype=np.int32)[words.start]
    joined = np.append((piece[1:] == piece[:-1]) & (row[1:] == row[:-1]), False)[: len(key)]
    return Block(key, joined, row, words.start, words.end, texts.data)


def _counted(block: Block, bits: np.ndarray | None, before: np.ndarray | None) -> Iterator[Counts]:
    """Words, pairs and triples of a block that a pass has to count."""

    def possible(parts: np.ndarray) -> np.ndarray:
        """Whether a part and the next one are proposed, and were not both before."""
        held = np.ones(len(parts), bool) if bits is None else _holds(bits, parts)
        both = held & np.append(held[1:], False)
        if before is not None:
            held = _holds(before, parts)
            both &= ~(held & np.append(held[1:], False))
        return both

    def counts(at: np.ndarray, length: int) -> Counts:
        keys = [block.key[at + k] if k < length else np.zeros(len(at), np.uint64) for k in range(3)]
        return _summed([Counts(*keys, np.ones(len(at), np.int64))])[1]

    if before is None:
        yield counts(np.arange(len(block.key)), 1)
    yield counts(np.flatnonzero(block.joined & possible(_phrase(block.key))), 2)
    if bits is not None:
        after = np.append(block.joined[1:], False)
        yield counts(np.flatnonzero(block.joined & after & possible(_phrase(block.key, np.append(block.key[1:], np.uint64(0))))), 3)


def _count(docs: DataFrame, minimum: int, bits: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Phrases with ``minimum`` occurrences or more in ``docs`` (``lang`` and ``text``).

    Without ``bits``, words and pairs are counted.  With them, words, and the pairs and
    triples whose parts are in ``bits``; with ``before``, only those pairs and triples whose
    parts were not all in there.
    """
    sent = docs.sparkSession.sparkContext.broadcast((bits, before))
    ranges = RANGES * docs.rdd.getNumPartitions()

    def packed(held: list[Counts]) -> Iterator[pa.RecordBatch]:
        phrase, counts = _summed(held)
        of = ((phrase >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
        cuts = np.append(np.flatnonzero(np.append(True, of[1:] != of[:-1])), len(of))
        for low in range(0, len(cuts) - 1, 64):
            parts = list(zip(cuts[low : low + 64], cuts[low + 1 : low + 65]))
            columns = [pa.array([column[i:j].tobytes() for i, j in parts], pa.binary()) for column in counts]
            yield pa.RecordBatch.from_arrays([pa.array(of[[i for i, _ in parts]]), *columns], ["range", *"abcn"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in blocks(batches, "text"):
            for found in _counted(_block(batch), *sent.value):
                held.append(found)
                size += len(found.n)
            if size >= HELD:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    def merge(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in "abcn"]
        phrase, counts = _summed([Counts(*columns[:3], columns[3].view(np.int64))])
        often = counts.n >= minimum
        return pa.table([pa.array(x[often].view(np.int64)) for x in (phrase, *counts)], ["phrase", *"abcn"])

    return docs.mapInArrow(count, PACKED).groupBy("range").applyInArrow(merge, COUNTS)


def count_phrases(docs: DataFrame, minimum: int, sampled: float) -> DataFrame:
    """Exact counts of the words, pairs and triples that occur ``minimum`` times or more in a language.

    ``docs`` has ``lang`` and ``text``.  Phrases are proposed from four fifths of the count
    that is expected in a sample with the share ``sampled``.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    enough = max(1, int(0.8 * sampled * minimum))
    bits, before, number = _bitmap(_count(docs.sample(sampled, seed=1), enough)), None, 0
    while True:
        _count(docs, minimum, bits, before).write.parquet(f"{path}/pass={number}")
        # Every frequent word or pair that the bitmap lacks is a failure of the border.
        grown = bits | _bitmap(spark.read.parquet(f"{path}/pass={number}").where("c = 0"))
        if (grown == bits).all():
            return spark.read.parquet(*(f"{path}/pass={k}" for k in range(number + 1)))
        bits, before, number = grown, bits, number + 1


def _name_words(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The text and language of the words in ``bits``, once for each task, and rows without
    a word that count a language's words."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for batch in blocks(batches, "text"):
            block = _block(batch)
            key, one = np.unique(block.key, return_index=True)
            new = _holds(sent.value, _phrase(key)) & ~np.isin(key, done)
            key, one = key[new], one[new]
            done = np.union1d(done, key)
            size = block.end[one] - block.start[one]
            data = LOWER[block.data[spread(block.start[one], size)]]
            word = pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(np.append(0, np.cumsum(size))), pa.py_buffer(data)).cast(pa.string())
            lang, row = batch.column("lang"), np.arange(batch.num_rows)
            columns = [
                pa.concat_arrays([lang.take(pa.array(block.row[one])), lang]),
                pa.concat_arrays([word, pa.nulls(len(row), pa.string())]),
                pa.array(np.append(key, np.zeros(len(row), np.uint64)).view(np.int64)),
                pa.array(np.append(np.zeros(len(one), np.int64), np.bincount(block.row, minlength=len(row)))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "n"])

    return docs.mapInArrow(name, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _score(a: Column, l: Column, r: Column) -> Column:
    """floor(1,000,000 a a / (l r)), in decimals of 38 digits: exact for counts below 10 ** 15."""
    exact = lambda x: x.cast("decimal(15,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact(a) * exact(a)), exact(l) * exact(r))


def _cut(k: int, l: Column, r: Column) -> Column:
    return F.struct(_score(F.col("a_n"), l, r).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))


def find_collocations(df: DataFrame, minimum: int = 10, covered: int = 50, sampled: float = 0.25, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of two or three words with at least ``minimum`` occurrences in a language, scored.

    Texts are lower-cased (A-Z), cut at punctuation marks and line ends, and the pieces
    into words at blanks.  A phrase with ``a`` occurrences is cut after its first word or
    its second into parts with ``l`` and ``r`` occurrences; its ``score`` is the least
    floor(1,000,000 a a / (l r)) of its cuts (of equal ones, the first counts).  A phrase is
    left out if it lies within a longer one that has ``covered`` percent of its occurrences.
    ``n`` is the number of words in the language.

    A null text is empty, a null language ``und``; repeated rows count again, and other
    columns are not looked at.  An empty table has no phrases.
    """
    docs = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts, path = count_phrases(docs, minimum, sampled), new_run_dir(df.sparkSession, "words")
    words = counts.where("b = 0")
    _name_words(docs, _bitmap(words)).write.parquet(path)
    names = df.sparkSession.read.parquet(path)
    totals = names.where("word is null").select("lang", "n")
    frequent = words.select("a", "n").join(names.where("word is not null").select(F.col("key").alias("a"), "lang", "word"), "a")
    pairs = counts.where("b != 0 and c = 0").select("a", "b", "n")
    triples = counts.where("c != 0").select("a", "b", "c", F.col("n").alias("a_n"))

    def with_word(phrases: DataFrame, key: str) -> DataFrame:
        named = frequent.select(F.col("a").alias(key), F.col("word").alias(f"{key}_word"), F.col("n").alias(f"{key}_count"), *(["lang"] if key == "a" else []))
        return phrases.join(named, key)

    around = triples.select("a", "b", "a_n").union(triples.select("b", "c", "a_n"))
    longest = around.groupBy("a", "b").agg(F.max("a_n").alias("longer"))
    free = pairs.withColumnRenamed("n", "a_n").join(longest, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a_n"), F.lit(True)))
    two = with_word(with_word(free, "a"), "b").select(
        "lang", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), "a_n", _cut(1, F.col("a_count"), F.col("b_count")).alias("cut")
    )
    three = triples.join(pairs.withColumnRenamed("n", "ab"), ["a", "b"]).join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("bc")), ["b", "c"])
    three = with_word(with_word(with_word(three, "a"), "b"), "c").select(
        "lang", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), "a_n",
        F.least(_cut(1, F.col("a_count"), F.col("bc")), _cut(2, F.col("ab"), F.col("c_count"))).alias("cut"),
    )
    return two.unionByName(three).join(totals, "lang").select("lang", "phrase", F.col("a_n").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def best_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, then count, then text, with their ``rank``.

    Each of 64 parts of a language offers its own best first, so no task sorts a whole language.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    offered = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    return offered.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
