"""Tables with a key that micro-batches keep up to date, on plain Parquet.

Rows lie in buckets by a hash of their key.  A micro-batch reads and rewrites only the
buckets that hold its keys; a manifest of one line for each bucket says where the rows
of every bucket lie after this batch.  The next batch starts from its predecessor's
manifest alone, so its work does not grow with the number of batches, and a batch that
is repeated after a restart starts from the same rows again and counts nothing twice.
Nothing is overwritten or deleted, so readers of an older version are not disturbed.

A table belongs to one stream, which is named in the manifest; another one is refused.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sinks.batches import few_rows

#: Buckets of a new table.  One of them is what a batch with a single key rewrites.  Spark lists
#: up to 32 folders at once and starts a job with a task for each where there are more.
BUCKETS = 32

_BUCKET = "__bucket"
_MANIFEST = "bucket int, path string, schema string, stream string, attempt string"


class Version(NamedTuple):
    """Where each bucket's rows lie (``None``: it has none), and their columns."""

    paths: list[str | None]
    schema: T.StructType
    stream: str | None

    def read(self, spark: SparkSession, buckets: Sequence[int] | None = None) -> DataFrame:
        chosen = [self.paths[b] for b in (range(len(self.paths)) if buckets is None else buckets)]
        found = [path for path in chosen if path]
        return spark.read.schema(self.schema).parquet(*found) if found else spark.createDataFrame([], self.schema)


def _version(spark: SparkSession, root: str, batch_id: int) -> Version | None:
    """The table after the given batch; any complete attempt at the batch is as good as another."""
    try:
        lines = spark.read.schema(_MANIFEST).json(f"{root}/versions/batch={batch_id}").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = max(line["attempt"] for line in lines)
    lines = sorted((line for line in lines if line["attempt"] == last), key=lambda line: line["bucket"])
    schema = T.StructType.fromJson(json.loads(lines[0]["schema"]))
    return Version([line["path"] for line in lines], schema, lines[0]["stream"])


def upsert(
    delta: DataFrame,
    batch_id: int,
    root: str,
    keys: Sequence[str],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    initial: DataFrame | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Bring the table below ``root`` up to date with ``delta`` and return the rows of the buckets it touched.

    ``merge(stored, delta)`` gives the new rows of these buckets.  ``stored`` holds all their
    rows so far, those of ``initial`` in the first batch, or is ``None`` if there are none.
    ``delta`` is read more than once; keep it if it is costly.
    """
    spark = delta.sparkSession
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    before, same = _version(spark, root, batch_id - 1), _version(spark, root, batch_id)
    if any(v and v.stream != stream for v in (before, same)):
        raise ValueError(f"{root} is the table of another stream; use a new folder or that stream's checkpoint")
    if batch_id and not before:
        raise FileNotFoundError(f"{root} has no version of batch {batch_id - 1} to go on from")
    count = len(before.paths) if before else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    if before:
        touched = [r[0] for r in delta.select(bucket).distinct().collect()]
        stored = before.read(spark, touched)
    else:
        touched, stored = list(range(count)), initial
    rows = merge(stored, delta)
    path, attempt = f"{root}/data/batch={batch_id}", uuid.uuid4().hex
    rows.withColumn(_BUCKET, bucket).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/{attempt}")
    written = spark.read.schema(T.StructType([*rows.schema, T.StructField(_BUCKET, T.IntegerType())])).parquet(f"{path}/{attempt}")
    filled = {r[0] for r in written.select(_BUCKET).distinct().collect()}
    paths = list(before.paths) if before else [None] * count
    for b in touched:
        paths[b] = f"{path}/{attempt}/{_BUCKET}={b}" if b in filled else None
    schema = rows.schema.json()
    lines = [{"bucket": b, "path": p, "schema": schema, "stream": stream, "attempt": attempt} for b, p in enumerate(paths)]
    # One file, so the version appears as a whole or not at all.
    few_rows(spark, lines, _MANIFEST).write.mode("append").json(f"{root}/versions/batch={batch_id}")
    return written.drop(_BUCKET)


def read_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The table after the last batch."""
    last = spark.read.schema(f"{_MANIFEST}, batch int").json(f"{root}/versions").agg(F.max("batch")).first()[0]
    return _version(spark, root, last).read(spark)
