"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import new_run_dir


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every vertex of ``edges`` (long columns ``a`` and ``b``).

    Each step merges every vertex into its smallest neighbour and keeps the edges
    between what is left, so a star or a clique is gone after one step.  Steps are
    written to the shared folder: a lost executor costs one step, not all.
    """
    spark = edges.sparkSession
    path = new_run_dir(spark, "components")
    edges.select("a", "b").where("a != b").write.parquet(f"{path}/edges-0")
    edges = spark.read.parquet(f"{path}/edges-0")
    both = edges.union(edges.select("b", "a"))
    both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id").write.parquet(f"{path}/labels-0")
    labels = parents = spark.read.parquet(f"{path}/labels-0")
    step = 0
    while True:
        step += 1
        a = parents.select(F.col("id").alias("a"), F.col("component").alias("_a"))
        b = parents.select(F.col("id").alias("b"), F.col("component").alias("_b"))
        edges = edges.join(a, "a").join(b, "b").where("_a != _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()
        edges.write.parquet(f"{path}/edges-{step}")
        edges = spark.read.parquet(f"{path}/edges-{step}")
        if edges.isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id").write.parquet(f"{path}/parents-{step}")
        parents = spark.read.parquet(f"{path}/parents-{step}")
        moved = parents.select(F.col("id").alias("component"), F.col("component").alias("_new"))
        labels.join(moved, "component", "left").select("id", F.coalesce("_new", "component").alias("component")).write.parquet(f"{path}/labels-{step}")
        labels = spark.read.parquet(f"{path}/labels-{step}")
    # a vertex may have merged into one that merged later in the same step
    return _resolved(labels, path)


def _resolved(labels: DataFrame, path: str) -> DataFrame:
    """Follow labels until each is its own."""
    spark, step = labels.sparkSession, 0
    while True:
        following = labels.select(F.col("id").alias("component"), F.col("component").alias("_next"))
        jumped = labels.join(following, "component").select("id", F.col("_next").alias("component"), (F.col("_next") != F.col("component")).alias("_moved"))
        jumped.write.parquet(f"{path}/jumped-{step}")
        jumped = spark.read.parquet(f"{path}/jumped-{step}")
        labels = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return labels
        step += 1
