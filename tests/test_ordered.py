"""Order-sensitive operators against plain Python loops, with the skew-safe
scans forced to cut keys into many small buckets."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.operators import averages, fraud, pairing, sliding
from rivulet.operators.ordered import Prefix, keyed_prefix


def _transactions(n=400, seed=7):
    """Made-up transactions for the test."""
    rng = random.Random(seed)
    rows = []
    seq = 1000
    for _ in range(n):
        seq += rng.randint(1, 50)
        # Account 1 is hot; amounts include the boundaries 0.0, 1.0 and 500.0.
        acct = 1 if rng.random() < 0.4 else rng.randint(2, 9)
        amount = rng.choice([0.0, 0.5, 1.0, 20.0, 500.0, 600.0, rng.uniform(0, 900)])
        ts = seq * 10 + rng.randint(-3000, 3000)
        rows.append((seq, acct, ts, amount, rng.choice([None, "", "Köln", " x "]), rng.choice(["a", "b"])))
    return rows


SCHEMA = "seq long, account_id long, ts_ms long, amount double, loc string, feed string"


@pytest.fixture(scope="module")
def tx(spark):
    return spark.createDataFrame(_transactions(), SCHEMA)


def _by_key(rows):
    per = defaultdict(list)
    for r in sorted(rows):
        per[r[1]].append(r)
    return per


@pytest.mark.parametrize("rows_per_bucket", [None, 7, 50])
def test_prefix_sum_count_and_previous(spark, tx, rows_per_bucket):
    out = keyed_prefix(
        tx,
        ["account_id"],
        "seq",
        [
            Prefix("total", "sum", F.col("amount")),
            Prefix("n", "count", F.lit(1)),
            Prefix("prev", "max", F.struct("seq", "amount"), inclusive=False),
        ],
        rows_per_bucket,
    ).select("seq", "total", "n", F.col("prev")["seq"].alias("ps"))
    got = {r["seq"]: (r["total"], r["n"], r["ps"]) for r in out.collect()}
    for rows in _by_key(_transactions()).values():
        total, prev = 0.0, None
        for i, r in enumerate(rows):
            total += r[3]
            t, n, ps = got[r[0]]
            assert math.isclose(t, total, rel_tol=1e-9, abs_tol=1e-9)
            assert n == i + 1
            assert ps == prev
            prev = r[0]


@pytest.mark.parametrize("rows_per_bucket", [None, 9])
def test_damped_and_halving_match_recurrence(spark, tx, rows_per_bucket):
    d = averages.damped_average(tx, "account_id", "amount", "seq", rows_per_bucket=rows_per_bucket)
    h = averages.halving_average(tx, "amount", "seq", rows_per_bucket=rows_per_bucket)
    damped = {r["seq"]: r["damped_avg"] for r in d.collect()}
    halving = {r["seq"]: r["halving_avg"] for r in h.collect()}
    for rows in _by_key(_transactions()).values():
        a = 0.0
        for n, r in enumerate(rows, start=1):
            a = (a + r[3]) / n
            assert math.isclose(damped[r[0]], a, rel_tol=1e-9, abs_tol=1e-12)
    g = None
    for r in sorted(_transactions()):
        g = r[3] if g is None else (g + r[3]) / 2
        assert math.isclose(halving[r[0]], g, rel_tol=1e-9, abs_tol=1e-12)


def test_damped_example(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (2, 1, 20.0), (3, 1, 30.0)], "seq long, k long, x double")
    got = [r["damped_avg"] for r in averages.damped_average(df, "k", "x", "seq").orderBy("seq").collect()]
    assert got == [10.0, 15.0, 15.0]


@pytest.mark.parametrize("rows_per_bucket", [None, 11])
def test_running_average_job_matches_recurrence(spark, tx, rows_per_bucket):
    out = averages.running_average_job(tx, rows_per_bucket=rows_per_bucket).collect()
    got = {(r["seq"], r["copy"]): (r["damped_avg"], r["halving_avg"]) for r in out}
    emitted = []
    for r in sorted(_transactions()):
        emitted.append((r[0], 0, r[1], r[3]))
        if r[3] < 1.0:
            emitted.append((r[0], 1, r[1], r[3]))
    assert len(got) == len(emitted)
    state = defaultdict(lambda: (0, 0.0))
    g = None
    for seq, copy, acct, x in emitted:
        n, a = state[acct]
        n += 1
        a = (a + x) / n
        state[acct] = (n, a)
        g = a if g is None else (g + a) / 2
        da, ha = got[(seq, copy)]
        assert math.isclose(da, a, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(ha, g, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("rows_per_bucket", [None, 13])
def test_fraud_alerts_match_loop(spark, tx, rows_per_bucket):
    out = fraud.detect_fraud(tx, rows_per_bucket=rows_per_bucket).select("seq", "prev_seq").collect()
    expected = set()
    for rows in _by_key(_transactions()).values():
        for p, c in zip(rows, rows[1:]):
            if p[3] < 1.0 and c[3] > 500.0 and c[2] - p[2] < 60000:
                expected.add((c[0], p[0]))
    assert {(r[0], r[1]) for r in out} == expected


@pytest.mark.parametrize(
    "amounts,alerts",
    [
        ([0.1], 0),
        ([0.1, 500.1], 1),
        ([0.1, 20.0, 600.0], 0),
        ([0.1, 0.2, 600.0, 700.0], 1),
        ([1.0, 600.0], 0),
        ([0.1, 500.0], 0),
    ],
)
def test_fraud_rule_cases(spark, amounts, alerts):
    rows = [(i, 1, 1, a, "", "a") for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert fraud.detect_fraud(df).count() == alerts


def test_fraud_time_limit_is_strict(spark):
    df = spark.createDataFrame([(1, 1, 0, 0.1, "", "a"), (2, 1, 60000, 600.0, "", "a")], SCHEMA)
    assert fraud.detect_fraud(df).count() == 0


@pytest.mark.parametrize("rows_per_bucket", [None, 5])
def test_pair_sum_matches_loop(spark, tx, rows_per_bucket):
    out = pairing.pair_sum(tx, "account_id", "amount", "seq", rows_per_bucket).collect()
    got = {r["seq"]: r["amount"] for r in out}
    expected = {}
    for rows in _by_key(_transactions()).values():
        slot = None
        for r in rows:
            if slot is None:
                slot = r[3]
            else:
                expected[r[0]] = r[3] + slot
                slot = None
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)


def _latest_fold_loop(events):
    """Plain loop of the latest-event reduce; returns (seq, ts, count) after each event."""
    out = []
    held = None
    for seq, ts, seed in events:
        seed = 0 if seed is None else seed
        if held is None:
            held = (seq, ts, seed)
        else:
            prev_count = held[2] if held[2] != 0 else 1
            new_count = seed if seed != 0 else 1
            if ts > held[1]:
                held = (seq, ts, prev_count + 1)
            else:
                held = (held[0], held[1], new_count + 1)
        out.append(held)
    return out


@pytest.mark.parametrize("rows_per_bucket", [None, 4])
def test_latest_fold_matches_loop(spark, rows_per_bucket):
    rng = random.Random(3)
    rows = []
    for seq in range(1, 300):
        # Made-up events for the test.  Timestamps tie and step back; seeds are mostly 0, sometimes null or negative.
        rows.append((seq, rng.randint(1, 3), rng.randint(0, 40) * 500, rng.choice([0, 0, 0, None, 2, 5, -2])))
    df = spark.createDataFrame(rows, "seq long, key long, ts_ms long, running_count long")
    out = sliding.latest_fold(df, ["key"], "seq", "ts_ms", "running_count", [], rows_per_bucket).collect()
    got = {r["seq"]: (r["h_seq"], r["h_ts"], r["h_count"]) for r in out}
    per = defaultdict(list)
    for seq, key, ts, seed in rows:
        per[key].append((seq, ts, seed))
    for events in per.values():
        for (seq, _, seed), held in zip(events, _latest_fold_loop(events)):
            if seq == events[0][0]:
                assert got[seq] == (seq, events[0][1], seed)
            else:
                assert got[seq] == held


def test_reset_example(spark):
    df = spark.createDataFrame([(i, 2, t, 0) for i, t in enumerate([1, 2, 3, 0], start=1)],
                               "seq long, key long, ts_ms long, running_count long")
    out = sliding.latest_fold(df, ["key"], "seq", "ts_ms", "running_count", [], None).orderBy("seq").collect()
    assert [max(r["h_count"], 1) for r in out] == [1, 2, 3, 2]


def test_trigger_case_resetting_count(spark):
    rows = [(1, 2, 6000, 1, [3]), (2, 2, 5000, 0, []), (3, 2, 10000, 2, [])]
    df = spark.createDataFrame(rows, "seq long, key long, ts_ms long, running_count long, bag array<int>")
    # The watermark stands at 8000 before the first event.
    entries = sliding.window_entries(df, "seq", "ts_ms", 10000, 2000, 1_000_000, initial_watermark_ms=8000)
    out = sliding.sliding_resetting_updates(entries, "key", "seq", "ts_ms", "running_count", "bag")
    per_event = out.where(~F.col("is_final")).collect()
    assert len(per_event) == 12
    by_window = defaultdict(list)
    for r in per_event:
        by_window[r["window_start"]].append(r["count"])
    assert max(by_window[0]) == 2
    assert max(c for w, cs in by_window.items() if w > 0 for c in cs) == 3
    row2 = [r for r in per_event if r["trigger_seq"] == 2 and r["window_start"] == 0][0]
    assert (row2["seq"], row2["ts_ms"], list(row2["bag"])) == (1, 6000, [3])


def test_sliding_job_closing_rows(spark):
    rows = [(1, 2, 6000), (2, 2, 5000), (3, 2, 12000)]
    df = spark.createDataFrame(rows, "seq long, key long, ts_ms long")
    entries = sliding.window_entries(df, "seq", "ts_ms", 10000, 2000, 1_000_000)
    out = sliding.sliding_updates(entries, "key", "seq", "ts_ms")
    assert out.where(~F.col("is_final")).count() == 15
    closing = {r["window_start"]: r["count"] for r in out.where("is_final").collect()}
    assert closing == {-4000: 1, -2000: 2, 0: 2, 2000: 2, 4000: 3, 6000: 2, 8000: 1, 10000: 1, 12000: 1}


def test_trailing_count_example_and_brute_force(spark):
    df = spark.createDataFrame([(1, 2, 6000), (2, 2, 5000), (3, 2, 15000)], "seq long, key long, ts_ms long")
    out = sliding.trailing_count(df, "key", "seq", "ts_ms", 10000).orderBy("seq").collect()
    assert [(r["running_count"], r["window_start"]) for r in out] == [(1, -4000), (1, -5000), (2, 5000)]
    rng = random.Random(11)
    rows = [(s, rng.randint(1, 3), rng.randint(0, 100) * 700) for s in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, key long, ts_ms long")
    for group_rows in (5, 200_000):
        got = {r["seq"]: r["running_count"] for r in sliding.trailing_count(df, "key", "seq", "ts_ms", 10000, group_rows).collect()}
        for s, k, t in rows:
            n = sum(1 for s2, k2, t2 in rows if k2 == k and s2 <= s and t - 10000 < t2 <= t)
            assert got[s] == n


def test_only_hot_keys_are_cut(spark, tx):
    from rivulet.operators.ordered import plan_buckets

    # Account 1 holds about 40% of the made-up rows; the others a few percent each.
    buckets = plan_buckets(tx, "seq", 100, ["account_id"])
    assert buckets is not None and buckets.count == 4
    assert sorted(r[0] for r in buckets.hot.collect()) == [1]
    cut = buckets.attach(tx, ["account_id"], "seq")
    per_key = {r[0]: r[1] for r in cut.groupBy("account_id").agg(F.countDistinct("__bucket")).collect()}
    assert per_key[1] > 1 and all(n == 1 for k, n in per_key.items() if k != 1)
    assert plan_buckets(tx, "seq", 10_000, ["account_id"]) is None
