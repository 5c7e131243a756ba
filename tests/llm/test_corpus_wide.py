"""Phrase mining, source mixing and lexical search against plain versions, on the odd tables and on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import decontamination, lexical_search, mixing, personal_data, phrases, queries

SMALL = [
    (1, None, None), (2, "", "en"), (3, " \t\n ", "en"), (4, "One", "de"), (5, "x" * 30_000, None),
    *((10 + k, "New York, new york. big apple pie\nbig apple pie; " * 3, "en" if k % 2 else None) for k in range(6)),
    (10, "New York, new york. big apple pie\nbig apple pie; " * 3, None),
    (30, "a a a a " * 500, "de"), (31, "ßtraße ÜBER\x0bÜBER straße " * 12, "de"),
]


@pytest.fixture(scope="module")
def small(spark):
    """Extra columns have the names that the operators add."""
    rows = [(i, t, lang, "?", -1, -1, -1) for i, t, lang in SMALL]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n long, target long, rank int")


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_phrases(rows, minimum: int, most: int) -> list[tuple]:
    """Count every phrase in a dictionary."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= minimum}
        scored = []
        for p, a in often.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items() if len(p) == 2):
                continue
            score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.mark.parametrize("sampled", [0.0, 0.25, 1.0])
def test_phrases_are_exact_whatever_the_sample_proposes(spark, small, sampled):
    found = phrases.best_phrases(phrases.find_collocations(small, sampled=sampled), 5)
    got = sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == plain_phrases([(lang, t) for _, t, lang in SMALL], 10, 5) and len(got) > 5


def test_phrases_of_the_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("length(text) < 20000 or text is null")
    found = phrases.best_phrases(phrases.find_collocations(docs, minimum=25), 40)
    got = sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == plain_phrases(docs.select("lang", "text").collect(), 25, 40)


def test_scores_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_021, 5_000_000_077
    got = spark.range(1).select(phrases._score(F.lit(a), F.lit(left), F.lit(right))).first()[0]
    assert got == 10**6 * a * a // (left * right)


def test_no_texts_no_phrases(small):
    assert phrases.best_phrases(phrases.find_collocations(small.where("false")), 5).isEmpty()
    assert phrases.find_collocations(small.where("doc_id < 5")).isEmpty()


def test_targets_stop_at_the_limit_and_use_everything_up():
    chosen = random.Random(3)
    for _ in range(200):
        sizes = [chosen.choice([0, 1, 10, 1000, 100_000]) * chosen.randint(1, 9) for _ in range(chosen.randint(1, 9))]
        weights = [1 + k % 3 for k in range(len(sizes))]
        found = mixing.targets(sizes, weights, 3.0)
        assert (found <= 3 * np.array(sizes) + 1e-6).all() and math.isclose(found.sum(), sum(sizes), abs_tol=1e-6)
        free = [t / w for t, w, s in zip(found, weights, sizes) if t < 3 * s - 1e-6]
        assert not free or max(free) - min(free) < 1e-6 * (1 + max(free))
        assert all(t / w <= max(free, default=math.inf) + 1e-6 for t, w in zip(found, weights))


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000, 4097])
def test_blocks_are_permuted(count):
    index = np.arange(count)
    moved = mixing.permuted(index, np.full(count, count), np.full(count, 5))
    assert sorted(moved) == list(range(count)) and (count < 64 or (moved != index).mean() > 0.9)


def test_quotas_are_dealt_exactly():
    quota = np.array([1000, 37, 0, 5000])
    dealt = mixing._deal(quota, 7, seed=1)
    assert (dealt.sum(0) == quota).all() and dealt.min() >= 0 and np.ptp(dealt.sum(1)) <= 1
    assert np.allclose(np.mean([mixing._deal(quota, 2, seed=k)[0] for k in range(400)], axis=0), quota / 2, atol=3)


def test_mix_takes_near_the_target_of_each_source(spark, tmp_path):
    chosen = random.Random(5)
    rows = [(k, chosen.choice(["a", "b", "b", "b", None]), chosen.choice([0, 3, 40, 700, 20_000]), "kept") for k in range(400)]
    rows += [(500, "tiny", 90, "kept"), (501, "empty", 0, "kept"), (502, "a", None, "kept"), (503, "a", -5, "kept"), (None, "b", 10, "kept"), (1, "b", 10, "again"), (1, "b", 10, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, pieces string")
    weigh = lambda names: [1 + k % 3 for k in range(len(names))]
    one, other = mixing.mix_sources(docs, weigh), mixing.mix_sources(docs.repartition(7), weigh)
    got = one.collect()
    assert sorted(got, key=repr) == sorted(other.collect(), key=repr) and len(got) == len(rows)
    taken, wanted = Counter(), {}
    for r in got:
        words = sum(p["end"] - p["start"] for p in r["pieces"])
        assert words <= 3 * max(r["size"] or 0, 0) and all(0 <= p["start"] < p["end"] <= r["size"] for p in r["pieces"])
        taken[r["source"]] += words
        wanted[r["source"]] = r["target"]
    assert wanted["tiny"] == 270 and taken["tiny"] == 270 and taken["empty"] == 0
    assert all(abs(taken[s] - wanted[s]) <= 3 * mixing.BLOCK_WORDS for s in wanted)
    assert mixing.mix_sources(docs.where("false"), weigh).isEmpty()


def test_written_shards_hold_the_pieces(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"s{k % 3}", " ".join(f"{k}.{i}" for i in range(50 * k))) for k in range(1, 30)], "doc_id long, source string, text string")
    sized = docs.withColumn("size", F.size(F.split("text", " ")).cast("long"))
    mixed = mixing.mix_sources(sized, lambda names: [1] * len(names), shards=4)
    mixing.write_shards(mixed, f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    words = Counter(w for r in rows for w in r["text"].split())
    want = Counter(f"{r['doc_id']}.{i}" for r in mixed.collect() for p in r["pieces"] for i in range(p["start"], p["end"]))
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += len(r["text"].split())
    assert words == want and len(sizes) == 4 and max(sizes.values()) < 1.2 * min(sizes.values())


def terms(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered(text))


def plain_search(docs, items, most: int = 20) -> list[tuple]:
    """Score every document for every item."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        weights = {w: k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) for w, k in Counter(terms(text)).items()}
        scored = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // max(1, n_words)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:most])]
    return out


def test_search_of_the_odd_tables(spark, odd_dir):
    got = queries.ranked_documents(spark, odd_dir).select("item_id", "rank", "doc_id", "score").collect()
    docs, items = (spark.read.parquet(f"{odd_dir}/{t}.parquet").select(k, "text").distinct().collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, got)) == sorted(plain_search(docs, items))


def test_search_with_ties_in_small_blocks(spark, small, monkeypatch):
    """Blocks of a few list entries, so scores are carried from block to block, and queries in blocks of their own."""
    docs = [(k, "copy of a text") for k in range(50, 90)] + [(k, f"word{k % 7} copy " * (k % 5)) for k in range(40)] + [(None, "copy of a text"), (95, None)]
    items = [(1, "copy text TEXT"), (2, None), (3, ""), (4, "unknown"), (None, "word3 of word4"), (1, "copy text TEXT")]
    monkeypatch.setattr(lexical_search, "LIST_BLOCK", 8)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 10)
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 60)
    want = plain_search(docs, dict.fromkeys(items), 60)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_search_without_rows(spark, small):
    items = spark.createDataFrame([(1, "apple")], "item_id long, text string")
    assert lexical_search.search(small.where("false"), items).isEmpty()
    assert lexical_search.search(small, items.where("false")).isEmpty()
    assert lexical_search.search(small, items).count() == 7


def test_mixture_of_the_odd_documents(spark, odd_dir):
    got = queries.mixed_documents(spark, odd_dir).collect()
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    assert len(got) == len(texts)
    assert all(r["size"] == len(re.findall("[^ \t-\r]+", texts[r["doc_id"]] or "")) and r["taken"] <= 3 * r["size"] for r in got)


def test_repeated_words_in_item_and_document_are_searched_quickly(spark):
    """Equal windows of an item are one pattern; without that this takes a minute and a gigabyte."""
    docs = spark.createDataFrame([(1, "Same " * 16_000), (2, "other words"), (3, "same " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "same " * 1000), ("b", "same " * 10), ("b", "same " * 12), ("c", "other")], "item_id string, text string")
    found = decontamination.find_passages(docs, items, 10).select("doc_id", "n_hit", "item_ids").orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, 16_000, ["a", "b"]), (2, 1, ["c"]), (3, 0, [])]


def test_address_with_very_many_labels(spark):
    """A made-up address whose host has 100,000 labels."""
    text = "x@" + "a." * 100_000 + "com"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["personal"]
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("email", 0, len(text))]
