"""The best documents for each of many queries, by words, with the best-position algorithm.

Every word of a query has an impact list: the documents that hold it, those it counts
most for first.  The lists of a query are read from their tops side by side.  A document
met in one list is looked up in all others at once (a direct access), which completes its
score and marks its places there as seen.  Each list's best position is the end of its
unbroken run of seen places, often far beyond the last place that was read.  A document
not met yet can stand only after all best positions, so the impacts found there bound
its score, and reading stops once that bound is strictly below the last score kept.
Documents with equal scores are therefore never missed.

Tasks hold blocks of documents with their lists and carry the best scores found so far
from block to block, so later blocks stop earlier.  Word statistics cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.textarrays import WORDLIKE, blocks, span_hashes, spread, texts_of, words_of
from rivulet.session import new_run_dir

#: Characters of query texts searched at once; more are searched block after block.
QUERY_BLOCK = 4 << 20
#: Entries of impact lists that a task holds at once.
LIST_BLOCK = 1 << 21
#: Places read from each list before the first bound; the number doubles from then on.
FIRST_READ = 16
#: Stands for a missing document id, which ranks last among equal scores.
NO_ID = (1 << 63) - 1

FOUND = "query int, doc_id long, score long"


class Queries(NamedTuple):
    """Hashes of all words of the queries, ascending, and for each query the numbers of its words and their counts."""

    words: np.ndarray
    first: np.ndarray
    word: np.ndarray
    times: np.ndarray


def _queries(texts: list[str | None]) -> Queries:
    data = texts_of(pa.array(texts, pa.large_string()))
    words = words_of(data, WORDLIKE)
    known, number = np.unique(span_hashes(data.data, words.start, words.end), return_inverse=True)
    query = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs, times = np.unique(query * max(1, len(known)) + number, return_counts=True)
    query, word = np.divmod(pairs, max(1, len(known)))
    return Queries(known, np.searchsorted(query, np.arange(len(texts) + 1)), word, times)


def _forward_index(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document its number of words, and which of the ``known`` words it holds how often."""
    sent = docs.sparkSession.sparkContext.broadcast(known)
    schema = "doc_id long, n long, words array<int>, times array<int>"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in blocks(batches, "text"):
            texts = texts_of(batch.column("text"))
            words = words_of(texts, WORDLIKE)
            hashes = span_hashes(texts.data, words.start, words.end)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            listed = np.flatnonzero(known[at] == hashes)
            row = np.searchsorted(words.first, listed, "right") - 1
            pairs, times = np.unique(row * len(known) + at[listed], return_counts=True)
            row, word = np.divmod(pairs, len(known))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (word, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first)), *lists], ["doc_id", "n", "words", "times"])

    return docs.mapInArrow(index, schema)


class ImpactLists:
    """The impact lists of one block of documents, and its documents with their places in them."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, word: np.ndarray, impact: np.ndarray, words: int):
        self.ids, self.first, self.word, self.impact = ids, first, word, impact
        order = np.lexsort((-impact, word))
        self.listed = np.repeat(np.arange(len(ids)), np.diff(first))[order]
        self.sorted_impact = impact[order]
        self.begin = np.searchsorted(word[order], np.arange(words + 1))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def best(self, words: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, most: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge this block's documents into the ``most`` best ``scores`` and ``ids``, highest first.

        ``words`` are the query's, with their ``weights``; ``weight_of`` has a weight for every word, 0 for others.
        """
        begin, end = self.begin[words], self.begin[words + 1]
        seen, met = np.zeros(len(self.place), bool), np.zeros(len(self.ids), bool)
        position, read, step = begin.copy(), begin.copy(), FIRST_READ
        while True:
            open_lists = position < end
            bound = int((weights[open_lists] * self.sorted_impact[position[open_lists]]).sum())
            if bound == 0 or (len(scores) == most and bound < scores[-1]):
                return scores, ids
            docs = np.unique(self.listed[spread(read, np.minimum(end - read, step))])
            docs = docs[~met[docs]]
            met[docs] = True
            held = self.first[docs + 1] - self.first[docs]
            entries = spread(self.first[docs], held)
            seen[self.place[entries]] = True
            sums = np.append(0, np.cumsum(weight_of[self.word[entries]] * self.impact[entries]))
            until = np.cumsum(held)
            total = sums[until] - sums[until - held]
            scores, ids = np.append(scores, total[total > 0]), np.append(ids, self.ids[docs[total > 0]])
            order = np.lexsort((ids, -scores))[:most]
            scores, ids = scores[order], ids[order]
            read, step = np.minimum(read + step, end), 2 * step
            for k in np.flatnonzero(open_lists):
                run = seen[position[k] : end[k]]
                gap = int(run.argmin())
                position[k] += len(run) if run[gap] else gap


def _search(index: DataFrame, queries: Queries, weight: np.ndarray, n_docs: int, n_words: int, most: int) -> DataFrame:
    """Each task's best documents for each query."""
    sent, limit = index.sparkSession.sparkContext.broadcast((queries, weight)), LIST_BLOCK

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = sent.value
        count = len(queries.first) - 1
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * count
        weight_of = np.zeros(len(weight), np.int64)
        for block in _joined(batches, limit):
            n = block.column("n").to_numpy()
            words, times = block.column("words"), block.column("times")
            first = words.offsets.to_numpy().astype(np.int64)
            first, word, tf = first - first[0], words.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            length = 75 + (25 * n * n_docs) // n_words
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, np.diff(first)))
            lists = ImpactLists(block.column("doc_id").to_numpy(), first, word, impact, len(weight))
            for q in range(count):
                part = slice(queries.first[q], queries.first[q + 1])
                asked = queries.word[part]
                weights = weight[asked] * queries.times[part]
                weight_of[asked] = weights
                best[q] = lists.best(asked, weights, weight_of, most, *best[q])
                weight_of[asked] = 0
        number = np.repeat(np.arange(count, dtype=np.int32), [len(s) for s, _ in best])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best)) if count else (np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return index.mapInArrow(search, FOUND)


def _joined(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Documents of an index in blocks of about ``limit`` list entries."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("words").flatten())
        if size >= limit:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[str | None]]]:
    ids, texts, size = [], [], 0
    for key, text in queries.toLocalIterator():
        ids.append(key)
        texts.append(text)
        size += len(text or "")
        if size >= QUERY_BLOCK:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def search(docs: DataFrame, queries: DataFrame, most: int = 20, key: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Each query's ``most`` best documents: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, without regard to
    ASCII case.  With N documents that have words, L words in all of them, n words in a
    document and ``df`` documents that hold a word, a word weighs
    floor(1000 ln((2N + 2) / (2df + 1))), and with tf occurrences counts
    1,000,000,000 tf div (1000 tf + 12 m) times that, where m = 75 + 25 n N div L.  A score
    sums this over the query's words, repeats included; only scores above 0 are listed.

    ``key`` is an integer.  Of equal scores the smaller key comes first, a null one last.
    Repeated rows of ``docs`` are documents of their own.  A query is a distinct pair of id
    and text; one without words, or with a null text, finds nothing.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "search")
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    named = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("id", asked.schema["id"].dataType)])
    ranked = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    blocks_done = 0
    for number, (ids, texts) in enumerate(_query_blocks(asked)):
        block = _queries(texts)
        index = f"{path}/index-{number}"
        # A word no query can ask for keeps the tables from being empty.
        known = block.words if len(block.words) else np.zeros(1, np.uint64)
        _forward_index(docs, known).write.parquet(index)
        rows = spark.read.parquet(index)
        n_docs, n_words = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(known), np.int64)
        for word, count in rows.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
            holders[word] = count
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        found = _search(rows, block, weight, n_docs, max(1, n_words), most)
        best = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(ids)), named)
        best.join(names, "query").select(
            F.col("id").alias(query_id), "rank", F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias(key), "score"
        ).write.parquet(f"{path}/found/block={number}")
        blocks_done = number + 1
    return spark.read.parquet(*(f"{path}/found/block={k}" for k in range(blocks_done)))
