"""The training-data jobs over the shared tables, each a thin query on its operator.

Every function takes ``(spark, tables)``; ``tables`` is a folder with one Parquet
file or folder per table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontamination, language_model, lexical_search, licenses, mixing, near_duplicates, packing, page_text, personal_data, phrases, quality_rules, sharding, token_files
from rivulet.llm.license_texts import KNOWN
from rivulet.llm.tokenizing import tokenizer_json
from rivulet.session import new_run_dir

#: The id that closes every document in token files and sequences.
END_ID = 0
SEQUENCE_TOKENS = 2048
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, by extendible hashing with at most 64 MiB of text in a shard."""
    found = sharding.assign_shards(_table(spark, tables, "documents"), SHARD_BYTES)
    return found.select("doc_id", "n_bytes", "shard", "shard_rows", "shard_bytes")


def packed(docs: DataFrame, tokenizer: str, forget: bool = False) -> DataFrame:
    """Cut and place documents; ``ids_crc32`` is the checksum of each piece's ids."""
    pieces = packing.cut_documents(docs, tokenizer, END_ID, SEQUENCE_TOKENS, forget=forget)
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(slim, SEQUENCE_TOKENS).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packed(_table(spark, tables, "documents"), tokenizer_json())


def token_file_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into token files, read these back and give each document's place, length and checksum."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, tables, "documents"), path, tokenizer_json(), END_ID)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets, values = ids.offsets.to_numpy(), memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False)).astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return rows.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document lies in passages of ten words that it shares with benchmark items."""
    found = decontamination.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), 10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def too_poor() -> Column:
    """The fixed rules: under 50 words, or more than half of them in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measure every document and keep those that pass the fixed rules and the risk-controlled ones."""
    path = new_run_dir(spark, "measures")
    quality_rules.measured(_table(spark, tables, "documents")).drop("text").write.parquet(path)
    found = quality_rules.apply_rules(spark.read.parquet(path), _table(spark, tables, "labels"))
    failed = too_poor()
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.size("rejected_by") == 0)).alias("kept"),
        "rejected_by",
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that each document is or names, found by canonical digests."""
    known = licenses.digests(spark.createDataFrame(KNOWN, "license string, text string"))
    return licenses.scan(_table(spark, tables, "documents"), F.broadcast(known))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the four basic kinds, and the spans of all."""
    found = personal_data.find_personal_data(_table(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "personal")
    basic = ("email", "ip", "card", "phone")
    of = lambda *kinds: F.filter("personal", lambda span: span["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(joined(of(*basic)), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent; the first of each group is kept."""
    found = near_duplicates.find_near_duplicates(_table(spark, tables, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_text(_table(spark, tables, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a language model that learns from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_texts(_table(spark, tables, "documents"), held_out)


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that attract each other most."""
    found = phrases.find_collocations(_table(spark, tables, "documents"), minimum=10, covered=50)
    return phrases.best_phrases(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    path = new_run_dir(spark, "sizes")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    _table(spark, tables, "documents").select("doc_id", "source", size.alias("size")).write.parquet(path)
    mixed = mixing.mix_sources(spark.read.parquet(path), lambda names: [1 + k % 3 for k in range(len(names))])
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda words, piece: words + piece["end"] - piece["start"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return lexical_search.search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), 20)
