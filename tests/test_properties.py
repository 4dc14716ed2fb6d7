"""Sweeps against a brute-force reading of the window rules, on made-up rows.

The rows are random; the brute force follows the rule text directly.  Every
result must also be the same whatever the bucket width, which exercises the
split of hot keys across buckets.
"""

import math

from helpers import tx_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollstats.operators import expiry, medians, rolling

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "A", " a"]),
        st.sampled_from([1.0, 2.5, -3.0, 0.0, 1e16, float("nan"), 4.25]),
        st.integers(0, 40),     # ts in 250 ms steps
        st.integers(-8, 30),    # arrival delay in 250 ms steps
    ),
    min_size=1, max_size=30,
)


def materialise(raw):
    return [(i + 1, u, a, t * 250, t * 250 + d * 250) for i, (u, a, t, d) in enumerate(raw)]


def fsum_or_nan(values):
    return math.nan if any(math.isnan(v) for v in values) else math.fsum(values)


def brute(rows, ttl, keyed, arrival, closed):
    out = {}
    for j in rows:
        seq_j, user_j, _, ts_j, arr_j = j
        window = []
        for i in rows:
            seq_i, user_i, amt_i, ts_i, arr_i = i
            if keyed and user_i != user_j:
                continue
            if arrival:
                before = (arr_i, seq_i) <= (arr_j, seq_j)
                alive = ts_i + ttl > arr_j or (closed and ts_i + ttl == arr_j)
                ok = before and (alive or (keyed and seq_i == seq_j))
            else:
                before = (ts_i, seq_i) <= (ts_j, seq_j)
                ok = before and (ts_i > ts_j - ttl or (closed and ts_i == ts_j - ttl))
            if ok:
                window.append(amt_i)
        if window:
            out[seq_j] = (fsum_or_nan(window), len(window))
    return out


def same(a, b):
    if a.keys() != b.keys():
        return False
    for k in a:
        (s1, c1), (s2, c2) = a[k], b[k]
        if c1 != c2 or not (s1 == s2 or (math.isnan(s1) and math.isnan(s2))
                            or math.isclose(s1, s2, rel_tol=1e-12, abs_tol=1e-9)):
            return False
    return True


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=rows_strategy, ttl=st.sampled_from([250, 1000, 2250]),
       bucket=st.sampled_from([1, 250, 777, 60_000]), closed=st.booleans())
def test_rules_match_brute_force(spark, raw, ttl, bucket, closed):
    rows = materialise(raw)
    tx = tx_frame(spark, rows)
    cases = [(rolling.rolling_average, True, False), (rolling.global_rolling_average, False, False),
             (rolling.rolling_average_by_arrival, True, True),
             (rolling.global_rolling_average_by_arrival, False, True)]
    for op, keyed, arrival in cases:
        got = {r.seq: (r.window_sum, r.window_count)
               for r in op(tx, ttl, closed=closed, bucket_ms=bucket).collect()}
        assert same(got, brute(rows, ttl, keyed, arrival, closed)), (op.__name__, rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=rows_strategy, ttl=st.sampled_from([250, 1000]), bucket=st.sampled_from([1, 333, 60_000]))
def test_lazy_expiry_matches_brute_force(spark, raw, ttl, bucket):
    rows = materialise(raw)
    got = {r.seq: (r.expired_at_ms, r.evicted_by_seq)
           for r in expiry.lazy_expiries(tx_frame(spark, rows), ttl, bucket_ms=bucket).collect()}
    order = sorted(rows, key=lambda r: (r[4], r[0]))
    want = {}
    for i in rows:
        hit = next((k for k in order if (k[4], k[0]) >= (i[4], i[0]) and k[4] - i[3] > ttl), None)
        want[i[0]] = (hit[4], hit[0]) if hit else (None, None)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=rows_strategy, ttl=st.sampled_from([250, 1000]), bucket=st.sampled_from([1, 500, 60_000]))
def test_state_after_expiry_matches_brute_force(spark, raw, ttl, bucket):
    rows = materialise(raw)
    got = {(r.user_id, r.fired_at_ms): (r.window_sum, r.window_count)
           for r in expiry.state_after_expiry(tx_frame(spark, rows), ttl, bucket_ms=bucket).collect()}
    want = {}
    for user, t in {(r[1], r[3]) for r in rows}:
        amts = [r[2] for r in rows if r[1] == user and t < r[3] < t + ttl]
        want[(user, t + ttl)] = (fsum_or_nan(amts) if amts else 0.0, len(amts))
    assert same(got, want)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=rows_strategy, ttl=st.sampled_from([250, 1000]), bucket=st.sampled_from([333, 60_000]))
def test_trailing_median_matches_brute_force(spark, raw, ttl, bucket):
    rows = materialise(raw)
    got = {r.seq: (r.median_amount, r.amount_count)
           for r in medians.trailing_median(tx_frame(spark, rows), ttl, bucket_ms=bucket).collect()}
    want = {}
    for seq, user, _, ts, _ in rows:
        amounts = sorted(r[2] for r in rows if r[1] == user and (r[3], r[0]) <= (ts, seq) and r[3] > ts - ttl and r[2] == r[2])
        want[seq] = (amounts[(len(amounts) - 1) // 2] if amounts else None, len(amounts))
    assert got == want
