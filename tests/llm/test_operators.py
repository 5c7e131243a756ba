"""The training-data operators against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import textwrap
import time
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import decontamination, language_model, licenses, near_duplicates, packing, page_text, personal_data, quality_rules, sharding, token_files
from rivulet.llm.components import components
from rivulet.llm.license_texts import KNOWN
from rivulet.llm.textarrays import texts_of
from rivulet.llm.tokenizing import encoder, tokenizer_json

ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "Ünï cödé 日本 😀 text  with   spaces\n\nand lines"), (6, "copy of a text"), (7, "copy of a text"), (8, "x" * 50_000), (9, "a b " * 20_000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Extra columns have the names that operators add."""
    return spark.createDataFrame([(i, t, "en", -1, "?") for i, t in ODD], "doc_id long, text string, lang string, n_words int, shard string")


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("false")


def words(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return [chosen.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(chosen.randrange(300)) for _ in range(n)]


def test_encoder_equals_the_tokenizer():
    content, chosen = tokenizer_json(), random.Random(1)
    signs = list("ab1 .,'\n\t\x1c  é日の%s<|endoftext|>") + [" "] * 6
    texts = [t for _, t in ODD] + ["".join(chosen.choice(signs) for _ in range(chosen.randint(0, 40))) for _ in range(2000)]
    plain = Tokenizer.from_str(content)
    plain.encode_special_tokens = True
    ids, offsets = encoder(content).encode(texts_of(pa.array(texts)), 0)
    for k, text in enumerate(texts):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]


def test_token_files_round_trip(spark, odd, none, tmp_path):
    content = tokenizer_json()
    token_files.write_token_files(odd, f"{tmp_path}/some", content, 0, metadata=["lang"])
    rows = token_files.read_token_files(spark, f"{tmp_path}/some").orderBy("doc_id").collect()
    plain, start = Tokenizer.from_str(content), 0
    for row, (i, text) in zip(rows, ODD, strict=True):
        assert (row["doc_id"], row["start"], row["n_tokens"], row["lang"]) == (i, start, len(row["ids"]), "en")
        assert row["ids"][-1] == 0 and plain.decode(row["ids"][:-1]) == (text or "")
        start += row["n_tokens"]
    token_files.write_token_files(none, f"{tmp_path}/none", content, 0)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_keeps_all_tokens_in_few_sequences(spark, odd, none):
    pieces = packing.cut_documents(odd, tokenizer_json(), 0, 512)
    placed = packing.pack(pieces.drop("ids"), 512, group=20).toPandas()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 512
    ordered = placed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    whole = pieces.toPandas().sort_values(["doc_id", "piece"]).groupby("doc_id")["ids"].apply(b"".join)
    ids, offsets = encoder(tokenizer_json()).encode(texts_of(pa.array([t for _, t in ODD])), 0)
    assert [len(x) // 4 for x in whole] == np.diff(offsets).tolist()
    assert b"".join(whole) == ids.astype("<u4").tobytes()
    joined = packing.sequences(packing.pack(pieces, 512)).toPandas()
    assert sum(len(x) for x in joined["ids"]) == 4 * len(ids)
    assert packing.pack(packing.cut_documents(none, tokenizer_json(), 0, 512), 512).count() == 0


def test_local_search_empties_sequences():
    lengths = np.array([6, 6, 4, 4, 5, 5])
    packed = packing.empty_bins([[0, 2], [1, 3], [4], [5]], lengths, 10)
    assert len(packed) == 3 and all(lengths[b].sum() <= 10 for b in packed)
    swapped = packing.empty_bins([[0], [1], [2, 3]], np.array([6, 5, 4, 5]), 10)
    assert sorted(sum(swapped, [])) == [0, 1, 2, 3] and len(swapped) == 2


def test_shards_fit_their_limit(spark, odd, none):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    rows = sharding.assign_shards(many, 2000).toPandas()
    sizes = rows.groupby("shard")["n_bytes"].sum()
    assert len(rows) == 3000 and sizes.max() <= 2000 and (sizes[rows["shard"]].to_numpy() == rows["shard_bytes"]).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    uneven = sharding.assign_shards(odd, 1000).toPandas()
    assert len(uneven) == len(ODD) and (uneven["shard_rows"][uneven["shard_bytes"] > 1000] == 1).all()
    assert sharding.assign_shards(none, 1000).count() == 0


def test_only_shards_over_the_limit_are_split(spark):
    """One long row among short ones; every split is checked against the sizes of all prefixes."""
    df = spark.range(201).select(F.col("id").alias("doc_id"), F.expr("repeat('x', if(id = 200, 1000000, 100))").alias("text"))
    for limit in (10_000, 3_000, 2_000_000):
        rows = sharding.assign_shards(df, limit).toPandas()
        shards = rows.groupby("shard")["n_bytes"].agg(["sum", "count"])
        assert len(rows) == 201 and ((shards["sum"] <= limit) | (shards["count"] == 1)).all()
        for name in shards.index[shards.index != ""]:
            around = rows[rows["shard"].str.startswith(name[:-1])]
            assert around["n_bytes"].sum() > limit and len(around) > 1


def test_copies_of_a_hot_key_are_split(spark):
    copies = spark.range(500).select(F.lit(7).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert sharding.assign_shards(copies, 600).toPandas()["shard_bytes"].max() <= 600


def linked(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        found = (text or "").lower().split()
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in texts}
    def top(x):
        return x if root[x] == x else top(root[x])
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in texts}


def test_near_duplicates_equal_all_pairs(spark, none):
    """Families of edited copies of one text, one larger than a node, whose copies are mostly linked through it alone."""
    texts = {i: t for i, t in ODD if i < 8}
    for family, size in enumerate([2, 3, 12, 150]):
        base = words(family, 200)
        for k in range(size):
            copy, chosen = list(base), random.Random(1000 * family + k)
            for _ in range(0 if k == 0 else chosen.choice([1, 2, 3, 6])):
                copy[chosen.randrange(200)] = f"edit{k}"
            texts[1000 * (family + 1) + k] = " ".join(copy)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.find_near_duplicates(df).toPandas().set_index("doc_id")
    assert rows["component_id"].to_dict() == linked(texts, 85)
    assert rows["n_shingles"][[1, 2, 3, 4]].tolist() == [0, 0, 0, 1]
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_copies_of_filled_in_templates_are_all_found(spark):
    """Made-up forms that differ in one passage are not linked, but barely changed copies of single ones are."""
    base, texts = words(77, 200), {}
    for k in range(600):
        form = base[:90] + [f"fill{k}x{i}" for i in range(15)] + base[105:]
        texts[k] = " ".join(form)
        if k % 4 == 0:
            for place in random.Random(k).sample(range(110, 195, 6), 3):
                form[place] = base[place - 100]
            texts[1000 + k] = " ".join(form)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(df).toPandas().set_index("doc_id")["component_id"].to_dict()
    expected = linked(texts, 85)
    assert len(set(expected.values())) == 600 and found == expected


def test_corpus_keeps_one_of_documents_with_80_percent_in_common(spark):
    base = words(78, 200)
    texts = [base, base[:90] + [f"new{i}" for i in range(15)] + base[105:], base[:80] + [f"other{i}" for i in range(25)] + base[105:]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_first_copies(spark, docs, "").collect()) == [0, 2]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 200: 100, 300: 100}


def test_passages_are_found_in_one_or_many_item_blocks(spark, odd, none, monkeypatch):
    base = words(5, 60)
    items = spark.createDataFrame([("a", " ".join(base[:12])), ("b", "Short item!"), ("c", None), (None, " ".join(base[30:40]))], "item_id string, text string")
    docs = [(1, "x " + ", ".join(base[:11]).upper() + " y"), (2, "a short ITEM here"), (3, " ".join(base[1:10])), (4, " ".join(base[25:45])), (5, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for size in (4 << 20, 1):
        monkeypatch.setattr(decontamination, "ITEM_BLOCK", size)
        rows = {r["doc_id"]: r for r in decontamination.find_passages(df, items).collect()}
        assert [(rows[i]["n_words"], rows[i]["n_hit"], rows[i]["item_ids"]) for i in range(1, 6)] == [(13, 11, ["a"]), (4, 2, ["b"]), (9, 0, []), (20, 10, []), (0, 0, [])]
        span = rows[2]["hits"][0]
        assert docs[1][1][span["start"] : span["end"]] == "short ITEM"
    assert decontamination.find_passages(odd, items).count() == len(ODD)
    assert decontamination.find_passages(none, items).count() == 0
    assert decontamination.find_passages(df, items.where("false")).agg(F.sum("n_hit")).first()[0] == 0


def test_personal_data_needs_a_valid_sum_or_context(spark):
    """All numbers are made up or published as examples."""
    text = "é😀 mail a.b@c.example.org, card 4111 1111 1111 1111 not 4111 1111 1111 1112, ip 10.0.0.255 not 10.0.0.256, call 030 1234567, DE89 3704 0044 0532 0130 00, token = 0123456789abcdef0123456789abcdef"
    df = spark.createDataFrame([(text,), (None,), ("",), ("9" * 100_000,), ("1 " * 50_000,), ("a." * 50_000,)], "text string")
    rows = personal_data.find_personal_data(df).withColumn("clean", personal_data.redacted(F.col("text"), F.col("personal"))).collect()
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in rows[0]["personal"]]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("iban", "DE89 3704 0044 0532 0130 00"), ("national_phone", "030 1234567"), ("secret", "0123456789abcdef0123456789abcdef")]
    assert rows[0]["clean"].startswith("é😀 mail [EMAIL], card [CARD] not 4111") and rows[0]["clean"].endswith("[SECRET]")
    assert all(r["personal"] == [] and r["clean"] == r["text"] for r in rows[1:])


def test_licences_by_digest(spark, odd, none):
    known = licenses.digests(spark.createDataFrame(KNOWN, "license string, text string"))
    mit = "Copyright (c) 2020 A. Person\n\n" + KNOWN[0][1].replace("sublicense", "sub-license").upper().replace(". ", ".\n")
    df = spark.createDataFrame([(1, mit), (2, "Some text.\nreleased under the MIT licence\nmore"), (3, mit + " and more"), (4, None)], "doc_id long, text string")
    rows = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.scan(df, known).collect()}
    assert rows == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert licenses.scan(odd, known).count() == len(ODD) and licenses.scan(none, known).count() == 0


def test_long_licences_and_usual_notices(spark):
    known = licenses.digests(spark.createDataFrame(KNOWN, "license string, text string"))
    folder = files("rivulet.llm") / "license_files"
    texts = {name: (folder / f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0")}
    notices = {
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "This project is licensed under the terms of the MIT license.": "MIT",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Distributed under the GNU Affero General Public License v3.0": "AGPL-3.0",
    }
    rows = [(name, text) for name, text in texts.items()] + [("terms", texts["Apache-2.0"].partition("   APPENDIX")[0]), *((line, f"Some text.\n{line}\nmore") for line in notices)]
    found = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.scan(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()}
    assert {name: found[name][0] for name in texts} == {name: name for name in texts} and found["terms"][0] == "Apache-2.0"
    assert {line: found[line] for line in notices} == {line: (None, [name]) for line, name in notices.items()}


def test_licences_wrapped_anew(spark):
    """Lines that begin with "copyright" only through the wrapping belong to the text."""
    known = licenses.digests(spark.createDataFrame(KNOWN, "license string, text string"))
    folder, rows = files("rivulet.llm") / "license_files", []
    for name in ("GPL-2.0", "GPL-3.0", "MPL-2.0"):
        lines = (folder / f"{name}.txt").read_text().splitlines()
        for width in (30, 45, 60):
            kept = [[line] if "opyright (C)" in line else textwrap.wrap(line, width, break_long_words=False, break_on_hyphens=False) for line in lines]
            rows.append((f"{name} {width}", "\n".join(sum(kept, []))))
    found = {r["doc_id"]: r["license"] for r in licenses.scan(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()}
    assert found == {name: name.split()[0] for name, _ in rows}


def test_cutoffs_hold_their_risk(spark, odd, none):
    chosen = random.Random(4)
    good = [(i, "en", 100, 500, chosen.choice([0] * 60 + [10]), 0, 0, 1) for i in range(3000)]
    bad = [(5000 + i, "en", 100, 500, chosen.choice([80, 120, 200]), 0, 0, 0) for i in range(600)]
    few = [(9000 + i, None, 100, 500, 200, 0, 0, i % 2) for i in range(20)]
    columns = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality int"
    df = spark.createDataFrame(good + bad + few, columns)
    rows = quality_rules.apply_rules(df.drop("quality"), df.select("doc_id", "quality")).join(df.select("doc_id", "quality"), "doc_id").toPandas()
    rejected = rows["rejected_by"].map(len) > 0
    assert rejected[(rows["quality"] == 0) & (rows["lang"] == "en")].all()
    assert rejected[rows["quality"] == 1].mean() <= quality_rules.MOST_REJECTED
    assert not rejected[rows["lang"].isna()].any()
    labels = df.select("doc_id", "quality")
    assert quality_rules.apply_rules(quality_rules.measured(odd).drop("text"), labels.where("false")).count() == len(ODD)
    assert quality_rules.apply_rules(quality_rules.measured(none).drop("text"), labels).count() == 0


def test_measures_of_repeated_text(spark):
    text = "a b c d\na b c d\n \n \nx # $ y"
    row = quality_rules.measured(spark.createDataFrame([(text,), (None,)], "text string")).orderBy(F.desc("n_words")).collect()
    assert tuple(row[0])[1:] == (12, 12, 2, 1, 8) and tuple(row[1])[1:] == (0, 0, 0, 0, 0)


def test_main_text_of_pages(spark):
    page = """<!DOCTYPE html><title>T</title><script>var a="<p>no</p>"</script><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A &amp; B</h1><p>First   paragraph with <b>bold</b> words, and enough of them.<p>Two.<div class="comments"><p>A reader's comment that is long enough to look like text.</p></div></article>
    <aside>More</aside><footer>&copy; me"""
    df = spark.createDataFrame([(1, page, "?"), (2, None, "?"), (3, "", "?"), (4, "<p>" * 3000 + "deep <", "?")], "page_id long, html string, text string")
    rows = {r["page_id"]: r["text"] for r in page_text.extract_text(df).collect()}
    assert rows[1] == "A & B\nFirst paragraph with bold words, and enough of them.\nTwo."
    assert rows[2] == rows[3] == ""


@pytest.mark.parametrize(
    ("wrapper", "element"),
    [
        ('<div class="site has-sidebar">', "<article>"),
        ('<div class="site has-sidebar">', '<div class="page">'),
        ('<div class="content-sidebar-wrap">', "<article>"),
        ('<form id="search">', "<main>"),
        ("<div>", '<article class="post category-search tag-social">'),
        ("<div>", '<article class="post sidebar">'),
    ],
)
def test_names_around_an_article_do_not_hide_it(wrapper, element):
    """Comments and teasers stay out, also where they are articles themselves."""
    end = element[1:].split()[0].rstrip(">")
    text = "A sentence of the article that is long enough to be read as a part of its text, and not as a label."
    other = f"<article><p>{text.replace('the article', 'someone else')}</p></article>"
    page = f'{wrapper}{element}<p>{text}</p><p>{text}</p></{end}><div class="comments-area">{other}</div><div class="sidebar"><p>{text}</p></div><aside>{other}</aside>'
    assert page_text.main_text(page) == f"{text}\n{text}"


def test_pages_without_an_article_keep_their_short_texts():
    assert page_text.main_text("<div><p>Short text here.</p></div>") == "Short text here."
    assert page_text.main_text("Plain text without any markup") == "Plain text without any markup"
    assert page_text.main_text("<nav><a href=/>Home</a></nav><p>Hello</p><footer>Imprint</footer>") == "Hello"
    assert page_text.main_text("<nav><a href=/>Home</a></nav>") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    chosen = random.Random(2)
    for _ in range(200):
        n = chosen.randint(1, 7)
        terminals = [chosen.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, chosen.randint(0, 5)) for a in range(n) for b in range(a + 1, n) if chosen.random() < 0.5]
        def cost(kept):
            return sum(-t if k and t < 0 else t if not k and t > 0 else 0 for t, k in zip(terminals, kept)) + sum(c for a, b, c in edges if kept[a] != kept[b])
        best = min(cost([x >> i & 1 for i in range(n)]) for x in range(1 << n))
        assert cost(page_text.minimum_cut(terminals, edges)) == best


def test_language_model_counts_and_learns(spark, odd, none):
    texts = {i: " ".join(words(i, 30)) for i in range(100, 400)} | dict(ODD)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    rows = language_model.score_texts(df, held).toPandas().set_index("doc_id")
    tokens = {i: "".join(c.lower() if c.isascii() else c for c in t or "").split() + [""] for i, t in texts.items()}
    seen = Counter(w for i, found in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in found)
    for i, found in tokens.items():
        base = sum(np.log10((seen[w] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1))) for w in found)
        assert rows["base_score"][i] == pytest.approx(base) and rows["n_tokens"][i] == len(found)
        assert rows["n_known"][i] == sum(w in seen for w in found) and rows["train_tokens"][i] == seen.total()
    assert rows["score"].notna().all() and (rows["score"] < 0).all()
    assert language_model.score_texts(none, held).count() == 0


def test_word_order_counts(spark):
    """Invented sentences of fixed pairs: held-out ones are likelier than the same words shuffled, and than single words alone say."""
    chosen = random.Random(8)
    pairs = [f"left{k} right{k}" for k in range(60)]
    texts = {i: " ".join(chosen.choice(pairs) for _ in range(20)) for i in range(300)}
    for i in range(250, 300):
        mixed = texts[i].split()
        chosen.shuffle(mixed)
        texts[1000 + i] = " ".join(mixed)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = language_model.score_texts(df, F.col("doc_id") >= 250).toPandas().set_index("doc_id")
    for i in range(250, 300):
        assert rows["score"][i] > rows["score"][1000 + i] + 5 and rows["score"][i] > rows["base_score"][i] + 5



def test_pair_counts_equal_a_plain_count(spark):
    """Every pair and word is counted over all blocks, and reported by one of them."""
    texts = {i: " ".join(words(i % 7, 12) + ["a"] * (400 if i == 3 else 0)) for i in range(40)} | {50: None, 51: ""}
    rows = spark.createDataFrame(list(texts.items()), "id long, _text string").repartition(4).withColumn("held_out", F.col("id") % 5 == 0)
    stored = "block long, ids array<long>, held array<boolean>, counts array<long>, tokens binary, words array<binary>, trained array<long>, hashes binary"
    found = language_model._count(rows.mapInArrow(language_model._stored, stored), 3).toPandas()
    trained = [[*(text or "").split(), ""] for i, text in texts.items() if i % 5]
    single = Counter(word for text in trained for word in text)
    pairs = Counter(pair for text in trained for pair in zip(["", *text], text))
    for expected, part in ((pairs, found[found["range"] < 3]), (single, found[found["range"] >= 3])):
        codes = np.concatenate([language_model._long(*row) for row in zip(part["low"], part["high"])])
        assert sorted(x for x in (codes[codes & 1 > 0] >> 1).tolist() if x) == sorted(expected.values())
        assert (part["total"].sum(), part["known"].sum()) == (expected.total(), len(expected))


def test_tables_are_sampled_as_one_by_one_in_less_time():
    rng = np.random.default_rng(5)
    customers, weight = rng.integers(0, 60, 100_000), rng.random(100_000) ** 6 * 5
    customers[:50] = 10_000
    key = rng.integers(0, 1 << 63, 100_000, np.uint64)
    samples = language_model.SAMPLES
    draw = lambda sample: lambda active, step: (language_model.mix(key[active] + np.uint64(step * samples + sample)) >> np.uint64(11)) / 2.0**53
    begin = time.process_time()
    plain = sum(language_model.sample_tables(customers, weight, draw(sample)) for sample in range(samples)) / samples
    middle = time.process_time()
    assert (language_model._mean_tables(customers, weight, key) == plain).all()
    assert time.process_time() - middle < 0.6 * (middle - begin)
