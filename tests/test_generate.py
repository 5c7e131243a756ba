"""Generated tables: bounds, choices, null rates and repeatability."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.sources.generate import generate

FIELDS = [
    ("id", "sequence", 100),
    ("qty", "between", 1, 6),
    ("price", "uniform", 1.0, 5.0),
    ("country", "choice", ["Germany", "France", "Poland"], {"null_rate": 0.25}),
    ("a", "struct", [("np", "between", 20, 30, {"null_rate": 0.2})], {"null_rate": 0.5}),
]


def test_generated_table_bounds_and_rates(spark):
    df = generate(spark, 4000, FIELDS, seed=1, partitions=4)
    stats = df.agg(
        F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
        F.min("qty").alias("qmin"), F.max("qty").alias("qmax"),
        F.min("price").alias("pmin"), F.max("price").alias("pmax"),
        F.avg(F.col("country").isNull().cast("int")).alias("cnull"),
        F.avg(F.col("a").isNull().cast("int")).alias("anull"),
        F.min("a.np").alias("npmin"), F.max("a.np").alias("npmax"),
    ).first()
    assert (stats["n"], stats["lo"], stats["hi"]) == (4000, 100, 4099)
    assert (stats["qmin"], stats["qmax"]) == (1, 6)
    assert 1.0 <= stats["pmin"] and stats["pmax"] < 5.0
    assert 0.2 < stats["cnull"] < 0.3 and 0.45 < stats["anull"] < 0.55
    assert (stats["npmin"], stats["npmax"]) == (20, 30)
    assert {r[0] for r in df.select("country").distinct().collect()} == {None, "Germany", "France", "Poland"}


def test_generation_repeats_with_the_seed(spark):
    a = generate(spark, 500, FIELDS, seed=7, partitions=3).collect()
    b = generate(spark, 500, FIELDS, seed=7, partitions=5).collect()
    c = generate(spark, 500, FIELDS, seed=8, partitions=3).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    assert sorted(map(str, a)) != sorted(map(str, c))
