"""Token ids of a corpus as Parquet files that can be read selectively.

A row is one text: its id, the asked metadata columns, the number of its token ids
and the ids as a list column.  Rows lie in ascending order of the id, so row-group
and page statistics narrow a read to the ranges it asks for, and a read of metadata
touches no page of ids.  Ids are dictionary-encoded (a vocabulary fits a dictionary
page); the ascending numbers are delta-encoded.

A null text is an empty one.  Equal ids follow one another in the order of their
texts, a null id comes first, and an empty table gives an empty folder that reads
back without rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.textarrays import blocks, texts_of
from rivulet.llm.tokenizing import encoder

#: How the files are laid out: row groups of 64 MiB, pages of 256 KiB or 2,000 rows
#: (each with an entry in the page index), a dictionary for the ids alone.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(2 << 20),
    "compression": "zstd",
}


def write_token_files(
    df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", metadata: Sequence[str] = ()
) -> None:
    """Encode ``text`` of every row and write the ids, each row's closed by ``end_id``, to the new folder ``path``.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  Columns not named
    are left out, so their names can't clash with those of the files.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"), *metadata)
    fields = [T.StructField(key, df.schema[key].dataType), *(df.schema[c] for c in metadata)]
    fields += [
        T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    ]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_block, part, at = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in blocks(batches, "_text"):
            ids, offsets = encode_block(texts_of(batch.column("_text")), end_id)
            columns = [batch.column("_key"), *(batch.column(c) for c in metadata)]
            columns += [
                pa.array(np.full(batch.num_rows, part, np.int32)),
                pa.array(at + offsets[:-1]),
                pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))),
            ]
            at += int(offsets[-1])
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    ordered = rows.repartitionByRange("_key").sortWithinPartitions("_key", "_text")
    ordered.mapInArrow(encode, T.StructType(fields)).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the folder, with ``start``: the number of ids in all rows before.

    Only the row counts of the files are summed for it.  They are broadcast: one row
    of 12 bytes for each written file, whatever the texts hold.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    before = F.sum("_total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("_base"))
    return rows.join(F.broadcast(bases), "part").withColumn("start", F.col("_base") + F.col("part_start")).drop("part", "part_start", "_base")
