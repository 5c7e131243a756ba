"""Tokenizer and name filter against plain Python versions of the rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import path_admitted, tokens
from rivulet.plans import text
from rivulet.sources.tables import read_table

SEP = re.compile(r"[^A-Za-z0-9_]+")


def split_like_lines(line: str) -> list[str]:
    """Lower-case, split on separator runs; a leading empty token stays,
    trailing empty tokens go, and an input without any separator is itself."""
    low = line.lower()
    if not SEP.search(low):
        return [low]
    parts = SEP.split(low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def admitted(path: str) -> bool:
    return all(c != "" and not c.startswith((".", "_", "GRP")) for c in path.split("/"))


# Made-up lines for the test: separators, Unicode case rules, ligatures, CJK.
CASES = ["a,b--", "--a", "", "--", "İstanbul CAFÉ", "ﬁne ǅemal", "日本語 text", "x\ty", "ΣΑΣ word", "a  b"]


@pytest.mark.parametrize("line", CASES)
def test_tokens_examples(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(tokens(F.col("line"))).first()[0]
    assert got == split_like_lines(line)


def test_examples_from_the_rules(spark):
    rows = spark.createDataFrame([("a,b--",), ("--a",), ("café",), ("İ",)], "line string")
    got = [r[0] for r in rows.select(tokens(F.col("line"))).collect()]
    assert got == [["a", "b"], ["", "a"], ["caf"], ["i"]]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_tokenize_lines_matches_python(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = {(r[0], r[1], r[2]): r[3] for r in text.tokenize_lines(spark, folder).collect()}
    expected = {}
    for r in read_table(spark, folder, "text_lines").collect():
        for i, tok in enumerate(split_like_lines(r["line"]), start=1):
            expected[(r["file_path"], r["line_no"], i)] = tok
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_name_filter_matches_python(spark, data_root, which):
    df = read_table(spark, f"{data_root}/{which}", "text_lines").select("file_path").distinct()
    got = {r[0]: r[1] for r in df.select("file_path", path_admitted(F.col("file_path"))).collect()}
    assert got == {p: admitted(p) for p in got}


def test_word_updates_chunks(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 1)], "word string, count long")
    got = sorted(map(tuple, text.running_counts(counts, chunk=2).collect()))
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1)]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_words_are_the_non_empty_tokens(spark, data_root, which):
    from rivulet.functions.text import words

    lines = read_table(spark, f"{data_root}/{which}", "text_lines").select("line")
    pairs = lines.select(words(F.col("line")).alias("w"), tokens(F.col("line")).alias("t")).collect()
    assert all(list(r["w"]) == [t for t in r["t"] if t] for r in pairs)
