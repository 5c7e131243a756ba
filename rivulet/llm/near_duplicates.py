"""Near-duplicate documents by an exact similarity join.

A document is the set of its word shingles.  All sets are sorted in one order, rare
shingles first.  The first shingle that two similar sets share stands near the front of
both, or too few would be left for the rest, so only the fronts are indexed and no similar
pair is missed.  Texts made from one template differ in their fronts, and rarely meet.

Copies of one text do share their fronts.  They are first compared with the most ordinary
document of each shingle, which has the fewest rare ones and so is closest to the text that
all were made from.  Then all pairs that confirmed links leave apart are compared.

Equal sets are joined first, and only one of them is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.textarrays import WHITE, blocks, mix, runs, span_hashes, spread, texts_of, words_of
from rivulet.session import new_run_dir

SHINGLE = 5
#: Shingles are counted by their first 20 bits.  The counts only set the order, on which no result depends.
COUNTED = 20
#: Bits that are the parities of a set's shingles: two sets differ by at least as many shingles as bits.
PARITIES = 1024
#: Documents of one shingle compared in one group; more are dealt into parts, and each two parts are a group.
PART = 1024
#: Ids of 8 bytes that a task may hold at once to read only the texts that it needs; more are joined by a shuffle.
SENT = 2_000_000


def shingle_sets(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending, and the offsets of rows.  A text with
    fewer words is one shingle, one without words has none."""
    words = words_of(texts, ~WHITE)
    hashes = span_hashes(texts.data, words.start, words.end)
    count = np.diff(words.first)
    shingles = runs(hashes, size)
    row = np.repeat(np.arange(len(count)), np.maximum(count - size + 1, 0))
    at = np.arange(len(row)) - np.repeat(np.cumsum(np.maximum(count - size + 1, 0)) - np.maximum(count - size + 1, 0), np.maximum(count - size + 1, 0))
    values = shingles[words.first[:-1][row] + at] if len(row) else np.zeros(0, np.uint64)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [mix(np.array([hash(tuple(hashes[words.first[r] : words.first[r + 1]].tolist())) & (1 << 64) - 1], np.uint64))[0] for r in short.tolist()]
    row, values = np.append(row, short), np.append(values, np.array(whole, np.uint64))
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The size and digest of each set, and after the last one a row with the counts of all shingles."""
    names, counts = ["id", "n_shingles", "digest", "counts"], np.zeros(1 << COUNTED, np.uint32)
    for batch in blocks(batches, "_text"):
        values, offsets = shingle_sets(texts_of(batch.column("_text")), size)
        filled = np.flatnonzero(np.diff(offsets))
        sums = np.zeros((batch.num_rows, 2), np.uint64)
        if len(filled):
            sums[filled, 0] = np.add.reduceat(values, offsets[filled])
            sums[filled, 1] = np.add.reduceat(mix(values), offsets[filled])
            counts += np.bincount((values >> np.uint64(64 - COUNTED)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), pa.array([x.tobytes() for x in sums], pa.binary()), pa.nulls(batch.num_rows, pa.binary())], names)
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())], names)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNTED, np.uint64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint64 if len(counts.as_buffer()) == total.nbytes else np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def _ranks(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each count are, on a scale of logarithms in 16 bits."""
    parts = counts.mapInArrow(_summed, "counts binary").repartition(4).mapInArrow(_summed, "counts binary").collect()
    total = sum((np.frombuffer(row["counts"], np.uint64) for row in parts), np.zeros(1 << COUNTED, np.uint64))
    return (np.log2(total + 1.0) * 1000).astype(np.uint16)


def _parities(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    found = []
    for a in range(0, len(offsets) - 1, 1024):
        ends = offsets[a : a + 1025]
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        bit = (values[ends[0] : ends[-1]] & np.uint64(PARITIES - 1)).astype(np.int64)
        odd = np.bincount(row * PARITIES + bit, minlength=(len(ends) - 1) * PARITIES) & 1
        found += [x.tobytes() for x in np.packbits(odd.astype(np.uint8).reshape(-1, PARITIES), axis=1)]
    return found


def _fronts(batches: Iterator[pa.RecordBatch], ranks: np.ndarray, percent: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, in order, of which a similar set that is no larger has at least one."""
    for batch in blocks(batches, "_text"):
        values, offsets = shingle_sets(texts_of(batch.column("_text")), size)
        count = np.diff(offsets)
        rank = ranks[values >> np.uint64(64 - COUNTED)]
        tokens = rank.astype(np.uint64) << np.uint64(48) | values & np.uint64((1 << 48) - 1)
        tokens = tokens[np.lexsort((tokens, np.repeat(np.arange(len(count)), count)))]
        front = np.where(count > 0, count - -(-percent * count // 100) + 1, 0).clip(max=count)
        sums = np.append(0, np.cumsum(rank, dtype=np.int64))
        usual = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(count, 1)
        shingles = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(front)), pa.int32()), pa.array(tokens[spread(offsets[:-1], front)].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(count), pa.array(usual), shingles, pa.array(_parities(values, offsets), pa.binary())], ["id", "size", "usual", "shingles", "parities"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each run with one ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("group").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column("group")[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _apart(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of each group that belong to different components and may be similar."""
    for table in _groups(batches):
        ids, sizes, left, component = (table.column(c).to_numpy() for c in ("id", "size", "left", "component"))
        if (component == component[0]).all():
            continue
        parities = np.frombuffer(b"".join(table.column("parities").to_pylist()), np.uint64).reshape(len(ids), -1)
        # of a similar pair, the smaller set has this much left
        for k in np.flatnonzero((100 + percent) * left >= 2 * percent * sizes).tolist():
            both = sizes + sizes[k]
            near = np.flatnonzero((component != component[k]) & (sizes >= sizes[k]) & ((100 + percent) * np.minimum(left, left[k]) >= percent * both))
            differ = np.bitwise_count(parities[near] ^ parities[k]).sum(1, dtype=np.int64)
            near = near[(100 + percent) * differ <= (100 - percent) * both[near]]
            if len(near):
                yield _pairs(ids[near], np.full(len(near), ids[k]))


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _links(rows: DataFrame, fronts: DataFrame, percent: int, size: int) -> DataFrame:
    """Confirmed pairs ``a`` < ``b`` of ids that connect all similar documents."""
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "links")
    entries = fronts.select("id", "size", "usual", F.posexplode("shingles").alias("place", "shingle")).select("shingle", "id", "size", "usual", (F.col("size") - F.col("place")).alias("left"))
    smaller = (100 + percent) * F.col("left") >= 2 * percent * F.col("size")
    center = F.max(F.when(smaller, F.struct("usual", "id", "size", "left"))).alias("center")
    shared = entries.groupBy("shingle").agg(F.count("*").alias("n"), center).where("n > 1 and center is not null")
    entries.join(shared, "shingle").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    least = (100 + percent) * F.least("left", "center.left") >= percent * (F.col("size") + F.col("center.size"))
    first = shared.where(least & (F.col("id") != F.col("center.id"))).select(F.least("id", "center.id").alias("a"), F.greatest("id", "center.id").alias("b")).distinct()
    first.write.parquet(f"{path}/pairs-0")
    _confirmed(rows, spark.read.parquet(f"{path}/pairs-0"), percent, size).write.parquet(f"{path}/links/part=0")
    joined = components(spark.read.parquet(f"{path}/links/part=0"))

    known = shared.drop("center").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    known.write.parquet(f"{path}/known")
    known = spark.read.parquet(f"{path}/known")
    mixed = known.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("shingle")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = known.join(mixed, "shingle", "left_semi").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "id", "size", "usual", "left", "component")
    dealt = dealt.join(fronts.select("id", "size", "usual", "parities"), ["id", "size", "usual"]).repartition("group").sortWithinPartitions("group")
    dealt.mapInArrow(lambda x: _apart(x, percent), "a long, b long").distinct().join(spark.read.parquet(f"{path}/pairs-0"), ["a", "b"], "left_anti").write.parquet(f"{path}/pairs-1")
    _confirmed(rows, spark.read.parquet(f"{path}/pairs-1"), percent, size).write.parquet(f"{path}/links/part=1")
    return spark.read.parquet(f"{path}/links").select("a", "b")


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Ids to select texts by: sent to every task if at most :data:`SENT`, so that texts need no shuffle."""
    return F.broadcast(ids) if ids.count() <= SENT else ids


def _confirmed(df: DataFrame, pairs: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    path = new_run_dir(df.sparkSession, "sets")
    pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().write.parquet(f"{path}-ids")
    involved = sent_if_few(df.sparkSession.read.parquet(f"{path}-ids"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "_text"):
            values, offsets = shingle_sets(texts_of(batch.column("_text")), size)
            short = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, 2:])  # 48 bits tell the shingles of two texts apart
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([short[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())], ["id", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for k, (one, other) in enumerate(zip(batch.column("one"), batch.column("other"))):
                one, other = (np.frombuffer(x.as_buffer(), "V6") for x in (one, other))
                both = _common(one, other)
                keep[k] = 100 * both >= percent * (len(one) + len(other) - both)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep)), batch.column("b").filter(pa.array(keep))], ["a", "b"])

    df.join(involved, "id", "left_semi").mapInArrow(sets, "id long, shingles binary").write.parquet(path)
    full = df.sparkSession.read.parquet(path)
    joined = pairs.join(full.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b").join(full.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
    return joined.select("a", "b", "one", "other").mapInArrow(similar, "a long, b long")


def _common(one: np.ndarray, other: np.ndarray) -> int:
    wide = []
    for x in (one, other):
        full = np.zeros((len(x), 8), np.uint8)
        full[:, 2:] = x.view(np.uint8).reshape(-1, 6)
        wide.append(full.view(np.uint64).ravel())
    return len(np.intersect1d(*wide, assume_unique=False))


def find_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85, size: int = SHINGLE) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the smallest key that links lead to.

    ``key`` is an integer column.  Documents are linked if their sets of ``size``-word
    shingles (case of ASCII letters ignored) share ``percent`` of their union.  Fewer
    words are one shingle; a text without words, or null, has no links.  Rows with the same key
    are one document in the result's components; a row without a key has no component.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "signatures")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text"))
    rows.mapInArrow(lambda x: _signatures(x, size), "id long, n_shingles long, digest binary, counts binary").write.parquet(path)
    signatures = spark.read.parquet(path)
    ranks = spark.sparkContext.broadcast(_ranks(signatures.where("counts is not null").select("counts")))
    signatures = signatures.where("counts is null")
    known = signatures.where("n_shingles > 0 and id is not null")
    known.groupBy("digest").agg(F.min("id").alias("id")).write.parquet(f"{path}-classes")
    classes = spark.read.parquet(f"{path}-classes")
    fronts = rows.mapInArrow(lambda x: _fronts(x, ranks.value, percent, size), "id long, size long, usual double, shingles array<long>, parities binary")
    fronts.join(sent_if_few(classes.select("id")), "id", "left_semi").dropDuplicates(["id", "parities", "shingles"]).write.parquet(f"{path}-fronts")
    links = _links(rows, spark.read.parquet(f"{path}-fronts"), percent, size)
    found = components(links).select(F.col("id").alias("first"), "component")
    owned = classes.select("digest", F.col("id").alias("first")).join(found, "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    result = signatures.select("id", "n_shingles", "digest").join(owned, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"))
