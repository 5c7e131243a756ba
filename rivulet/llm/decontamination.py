"""Finding passages of benchmark items in documents, by Wu-Manber search over words.

A pattern is a window of consecutive item words, lower-cased.  A table holds, for each
pair of words, how far the search may jump on when a window ends in that pair; most
pairs occur in no pattern, so most positions of a text are never looked at.  Where
the jump is 0, patterns with the same last pair are compared, word by word and then
byte by byte.  All rows of a block are searched side by side.

Items are searched in blocks of limited size, one after another over the same rows,
so no table sent to the tasks grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rivulet.llm.textarrays import BASE, LOWER, WORDLIKE, Texts, Words, blocks, mix, span_hashes, spread, texts_of, words_of

#: Characters of item texts searched at once.
ITEM_BLOCK = 4 << 20
#: Positions of a text that one search cursor covers.
LANE = 128
#: Occurrences whose bytes are compared at once.
COMPARED = 1 << 16
ADDED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])


class Patterns(NamedTuple):
    """Distinct windows of one length in the order of the hash of their last words, the items that
    hold each (from ``first`` on in ``item``), and the jump table."""

    length: int
    width: int
    last: np.ndarray
    start: np.ndarray
    first: np.ndarray
    item: np.ndarray
    jumps: np.ndarray


def _tail(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A hash of the one or two words that end at each place."""
    return mix(hashes[at]) if width == 1 else mix(hashes[at - 1] * np.uint64(BASE) + hashes[at])


class Searcher:
    """Finds every window of ``length`` consecutive words of the items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        self.ids = np.array([i for i, _ in items], object)
        self.texts = texts_of(pa.array([t for _, t in items], pa.large_string()))
        self.words = words_of(self.texts, WORDLIKE)
        self.hashes = span_hashes(self.texts.data, self.words.start, self.words.end)
        count = np.diff(self.words.first)
        short = [self._patterns(n, (count == n).astype(np.int64)) for n in np.unique(count[(count > 0) & (count < length)]).tolist()]
        self.patterns = short + [self._patterns(length, np.maximum(count - length + 1, 0))] * bool((count >= length).any())

    def _patterns(self, length: int, windows: np.ndarray) -> Patterns:
        start, item = spread(self.words.first[:-1], windows), np.repeat(np.arange(len(windows)), windows)
        width = min(2, length)
        whole = np.zeros(len(start), np.uint64)
        for k in range(length):
            whole = whole * np.uint64(BASE) + self.hashes[start + k]
        _, one, same = np.unique(whole, return_index=True, return_inverse=True)
        held = np.unique(same * len(windows) + item)
        last = _tail(self.hashes, start[one] + length - 1, width)
        jumps = np.full(1 << max(12, 3 + len(self.hashes).bit_length()), length - width + 1, np.uint8)
        for k in range(width - 1, length):  # nearer to the end, so never a longer jump than one set before
            jumps[(_tail(self.hashes, start + k, width) & np.uint64(len(jumps) - 1)).astype(np.int64)] = length - 1 - k
        order = np.argsort(last, kind="stable")
        window, item = np.divmod(held, len(windows))
        first = np.searchsorted(window, np.arange(len(one) + 1))
        count = np.diff(first)[order]
        item = item[spread(first[:-1][order], count)]
        return Patterns(length, width, last[order], start[one][order], np.append(0, np.cumsum(count)), item, jumps)

    def search(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and number of words of every occurrence, and the pairs of row and item they
        make, each once, as ``row * items + item``."""
        hashes = span_hashes(texts.data, words.start, words.end)
        found, pairs = [(np.zeros(0, np.int64),) * 2], [np.zeros(0, np.int64)]
        for p in self.patterns:
            first, pattern = self._occurrences(p, texts, words, hashes)
            found.append((first, np.full(len(first), p.length)))
            row = np.searchsorted(words.first, first, "right") - 1
            row, pattern = np.divmod(np.unique(row * len(p.start) + pattern), max(1, len(p.start)))
            holders = p.first[pattern + 1] - p.first[pattern]
            pairs.append(np.repeat(row, holders) * len(self.ids) + p.item[spread(p.first[pattern], holders)])
        return *(np.concatenate(x) for x in zip(*found)), np.unique(np.concatenate(pairs))

    def _occurrences(self, p: Patterns, texts: Texts, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence."""
        places = np.maximum(np.diff(words.first) - p.length + 1, 0)  # where a window may end, in each row
        lanes = -(-places // LANE)
        lane = np.arange(int(lanes.sum())) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(words.first[:-1] + p.length - 1, lanes) + LANE * lane
        stop = np.minimum(at + LANE, np.repeat(words.first[1:], lanes))
        ends, tails = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while len(at):
            tail = _tail(hashes, at, p.width)
            jump = p.jumps[(tail & np.uint64(len(p.jumps) - 1)).astype(np.int64)]
            ends.append(at[jump == 0])
            tails.append(tail[jump == 0])
            at = at + np.maximum(jump, 1)
            at, stop = at[at < stop], stop[at < stop]
        end, tail = np.concatenate(ends), np.concatenate(tails)
        low = np.searchsorted(p.last, tail)
        alike = np.searchsorted(p.last, tail, "right") - low
        first, pattern = np.repeat(end - p.length + 1, alike), spread(low, alike)
        for k in range(p.length):
            same = hashes[first + k] == self.hashes[p.start[pattern] + k]
            first, pattern = first[same], pattern[same]
        same = np.ones(len(first), bool)
        for k in range(0, len(first), COMPARED):
            part = slice(k, k + COMPARED)
            same[part] = self._equal(texts, words, spread(first[part], np.full(len(first[part]), p.length)), spread(p.start[pattern[part]], np.full(len(first[part]), p.length))).reshape(-1, p.length).all(1)
        return first[same], pattern[same]

    def _equal(self, texts: Texts, words: Words, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether words of the texts equal words of the items, byte by byte and without regard to ASCII case."""
        size = words.end[one] - words.start[one]
        equal = size == self.words.end[other] - self.words.start[other]
        size = np.where(equal, size, 0)
        differ = LOWER[texts.data[spread(words.start[one], size)]] != LOWER[self.texts.data[spread(self.words.start[other], size)]]
        sums = np.append(0, np.cumsum(differ))
        ends = np.cumsum(size)
        return equal & (sums[ends] == sums[ends - size])


def find_passages(df: DataFrame, items: DataFrame, length: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to every row what it shares with the items:

    - ``n_words``, and ``n_hit``: how many of them lie in an occurrence of a window;
    - ``hits``: these words' runs, as ``start`` and ``end`` (exclusive) in code points;
    - ``item_ids``: the ids, as text, of items with an occurring window, sorted.

    Words are runs of ASCII letters, digits and non-ASCII characters, without regard to
    ASCII case.  A null text has no words; a null or wordless item is found nowhere, and
    an item without an id marks words but is not listed.  Repeated rows are treated
    alike, and columns of ``df`` with the added names are replaced.
    """
    df = df.drop(*ADDED.fieldNames())
    groups, size = [[]], 0
    for row in items.select(item_id, item_text).toLocalIterator():
        if size > ITEM_BLOCK:
            groups.append([])
            size = 0
        groups[-1].append((None if row[0] is None else str(row[0]), row[1]))
        size += len(row[1] or "")
    for k, group in enumerate(groups):
        df = _searched(df, group, length, text, k == 0, k == len(groups) - 1)
    return df


def _searched(df: DataFrame, items: list, length: int, text: str, opens: bool, closes: bool) -> DataFrame:
    """One pass with one block of items.  Between passes ``_marks`` keeps a bit for each word."""
    kept = [c for c in df.columns if c not in ("_marks", "_items")]
    middle = [T.StructField("_marks", T.BinaryType()), T.StructField("_items", T.ArrayType(T.StringType()))]
    schema = T.StructType([df.schema[c] for c in kept] + (ADDED.fields if closes else middle))
    sent = df.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(sent.value, length)
        for batch in blocks(batches, text):
            texts = texts_of(batch.column(text))
            words = words_of(texts, WORDLIKE)
            n = len(words.start)
            first, count, pairs = searcher.search(texts, words)
            marked = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(first + count, minlength=n + 1))[:n] > 0
            found = [set() for _ in range(batch.num_rows)]
            for r, i in zip((pairs // max(1, len(items))).tolist(), searcher.ids[pairs % max(1, len(items))]):
                if i is not None:
                    found[r].add(i)
            if not opens:
                for r, (bits, ids) in enumerate(zip(batch.column("_marks").to_pylist(), batch.column("_items").to_pylist())):
                    a, b = words.first[r], words.first[r + 1]
                    marked[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).view(bool)
                    found[r].update(ids)
            ids = pa.array([sorted(x) for x in found], pa.list_(pa.string()))
            if closes:
                added = [pa.array(np.diff(words.first)), *_spans(texts, words, marked), ids]
            else:
                added = [pa.array([np.packbits(marked[a:b]).tobytes() for a, b in zip(words.first, words.first[1:])], pa.binary()), ids]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + added, schema.names)

    return df.mapInArrow(search, schema)


def _spans(texts: Texts, words: Words, marked: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Marked words per row, and their runs in code points."""
    sums = np.append(0, np.cumsum(marked))
    opens, closes = marked.copy(), marked.copy()
    opens[1:] &= ~marked[:-1]
    closes[:-1] &= ~marked[1:]
    rows = words.first[:-1][np.diff(words.first) > 0]
    opens[rows] = marked[rows]
    lasts = words.first[1:][np.diff(words.first) > 0] - 1
    closes[lasts] = marked[lasts]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
    row = np.searchsorted(words.first, begin, "right") - 1
    points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80)) if len(begin) else np.zeros(1, np.int64)
    zero = points[texts.offsets[row]] if len(begin) else np.zeros(0, np.int64)
    spans = pa.StructArray.from_arrays([pa.array(points[words.start[begin]] - zero if len(begin) else zero), pa.array(points[words.end[end]] - zero if len(begin) else zero)], ["start", "end"])
    offsets = np.searchsorted(begin, words.first).astype(np.int32)
    return pa.array(np.diff(sums[words.first])), pa.ListArray.from_arrays(pa.array(offsets), spans)
