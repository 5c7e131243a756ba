"""From raw documents to packed training sequences, in five written stages.

Each stage takes ``(spark, docs, tables)`` and returns the documents that it keeps, with
the columns they came with; the last one returns the places of their pieces in
sequences.  A stage's result is written to the shared folder before the next begins, so
a lost executor costs one stage at most, and every stage sees only what is left.

Columns beyond ``doc_id``, ``text`` and ``lang`` are carried along under any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontamination, near_duplicates, packing, personal_data, quality_rules, queries
from rivulet.llm.tokenizing import tokenizer_json
from rivulet.session import new_run_dir


def _carried(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns beside the whole row, which no column that an operator adds can touch."""
    return docs.select(F.struct(*docs.columns).alias("_row"), *used)


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or fail a rule set on labelled documents."""
    path = new_run_dir(spark, "measured")
    quality_rules.measured(_carried(docs, "doc_id", "lang", "text")).drop("text").write.parquet(path)
    judged = quality_rules.apply_rules(spark.read.parquet(path), spark.read.parquet(f"{tables}/labels.parquet"))
    return judged.where(~queries.too_poor() & (F.size("rejected_by") == 0)).select("_row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (80 percent in common), and one row for each id."""
    path = new_run_dir(spark, "copies")
    near_duplicates.find_near_duplicates(docs, percent=80).write.parquet(path)
    found = spark.read.parquet(path)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    kept = docs.join(near_duplicates.sent_if_few(copies), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once.select(docs.columns)).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    return decontamination.find_passages(_carried(docs, "text"), items).where("n_hit = 0").select("_row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    found = personal_data.find_personal_data(_carried(docs, "text"))
    text = personal_data.redacted(F.col("text"), F.col("personal"))
    changed = found.select("_row", text.alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return changed.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and place them in sequences of 2,048 tokens."""
    return queries.packed(docs, tokenizer_json(), forget=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark passages", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, path = spark.read.parquet(f"{tables}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
