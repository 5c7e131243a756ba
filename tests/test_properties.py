"""Property checks: order-sensitive operators against plain loops on random
made-up input with ties, disorder and hot keys, with keys cut into ranges."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators import fraud, sliding

EVENTS = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 20), st.sampled_from([0.5, 0.99, 1.0, 20.0, 500.0, 501.0])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS, cut=st.sampled_from([None, 4, 9]))
def test_fraud_rule_matches_loop(spark, rows, cut):
    data = [(i + 1, k, t * 10_000, a, None, "a") for i, (k, t, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, account_id long, ts_ms long, amount double, loc string, feed string")
    got = {(r["seq"], r["prev_seq"]) for r in fraud.detect_fraud(df, rows_per_bucket=cut).collect()}
    per = defaultdict(list)
    for r in data:
        per[r[1]].append(r)
    expected = {
        (c[0], p[0])
        for rs in per.values()
        for p, c in zip(rs, rs[1:])
        if p[3] < 1.0 and c[3] > 500.0 and c[2] - p[2] < 60_000
    }
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS, cut=st.sampled_from([None, 5]))
def test_latest_fold_matches_loop(spark, rows, cut):
    data = [(i + 1, k, t * 1000, int(a) % 3) for i, (k, t, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, ts_ms long, running_count long")
    got = {r["seq"]: (r["h_seq"], r["h_count"]) for r in
           sliding.latest_fold(df, ["key"], "seq", "ts_ms", "running_count", [], cut).collect()}
    held = {}
    for seq, key, ts, seed in data:
        if key not in held:
            held[key] = (seq, ts, seed)
            assert got[seq] == (seq, seed)
            continue
        h_seq, h_ts, h_count = held[key]
        if ts > h_ts:
            held[key] = (seq, ts, (h_count if h_count != 0 else 1) + 1)
        else:
            held[key] = (h_seq, h_ts, (seed if seed != 0 else 1) + 1)
        assert got[seq] == (held[key][0], held[key][2])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(1, 3), st.integers(-30, 30)), min_size=1, max_size=80),
    group_rows=st.sampled_from([3, 1000]),
)
def test_trailing_count_matches_brute_force(spark, rows, group_rows):
    data = [(i + 1, k, t * 1000) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, ts_ms long")
    got = {r["seq"]: r["running_count"] for r in
           sliding.trailing_count(df, "key", "seq", "ts_ms", 10_000, group_rows).collect()}
    for s, k, t in data:
        assert got[s] == sum(1 for s2, k2, t2 in data if k2 == k and s2 <= s and t - 10_000 < t2 <= t)


def _sliding_loop(data, size, step, delay):
    """Per-event and closing rows of the sliding windows, by a plain loop."""
    out, newest, windows = [], None, defaultdict(list)
    for seq, key, ts in data:
        first = ts - size + 1
        first += (-first) % step
        for start in range(first, ts - ts % step + 1, step):
            if newest is None or start + size > newest - delay:
                windows[(key, start)].append((seq, ts))
                out.append((key, start, seq, ts, len(windows[(key, start)]), False))
        newest = ts if newest is None else max(newest, ts)
    for (key, start), evs in windows.items():
        out.append((key, start, None, max(t for _, t in evs), len(evs), True))
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 2), st.integers(-10, 40)), min_size=1, max_size=40))
def test_sliding_updates_match_loop(spark, rows):
    data = [(i + 1, k, t * 1000) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, ts_ms long")
    entries = sliding.window_entries(df, "seq", "ts_ms", 10_000, 2_000, 15_000)
    got = sorted((tuple(r) for r in sliding.sliding_updates(entries, "key", "seq", "ts_ms").collect()), key=repr)
    assert got == _sliding_loop(data, 10_000, 2_000, 15_000)
