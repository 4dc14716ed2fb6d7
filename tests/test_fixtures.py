"""Hand-worked cases: boundaries, ties, delays, extreme amounts and text."""

import math

from helpers import by_seq, tx_frame
from rollstats.operators import expiry, reports, rolling

SCOPE = [  # seq, user, amount, ts_ms
    (1, "user1", 1.0, 0),
    (2, "user2", 4.0, 1000),
    (3, "user1", 3.0, 2500),
    (4, "user1", 2.0, 9000),
    (5, "user3", 4.0, 10000),
    (6, "user1", 4.0, 11499),
    (7, "user1", 1.0, 30000),
]


def sums(df):
    return by_seq(df, "window_sum", "window_count")


def test_keyed_open_boundary(spark):
    got = sums(rolling.rolling_average(tx_frame(spark, SCOPE), 9000))
    assert got == {1: (1, 1), 2: (4, 1), 3: (4, 2), 4: (5, 2), 5: (4, 1), 6: (9, 3), 7: (1, 1)}


def test_keyed_closed_boundary(spark):
    got = sums(rolling.rolling_average(tx_frame(spark, SCOPE), 9000, closed=True))
    assert got[4] == (6, 3) and got[6] == (9, 3)


def test_global_closed(spark):
    got = sums(rolling.global_rolling_average(tx_frame(spark, SCOPE), 9000))
    assert got == {1: (1, 1), 2: (5, 2), 3: (8, 3), 4: (10, 4), 5: (13, 4), 6: (13, 4), 7: (1, 1)}


def test_lazy_expiry_evicted_by(spark):
    got = by_seq(expiry.lazy_expiries(tx_frame(spark, SCOPE), 9000), "evicted_by_seq")
    assert got == {1: (5,), 2: (6,), 3: (7,), 4: (7,), 5: (7,), 6: (7,), 7: (None,)}


def test_state_after_expiry(spark):
    got = {(r.user_id, r.fired_at_ms): (r.window_sum, r.window_count)
           for r in expiry.state_after_expiry(tx_frame(spark, SCOPE), 9000).collect()}
    assert got == {("user1", 9000): (3, 1), ("user2", 10000): (0, 0), ("user1", 11500): (6, 2),
                   ("user1", 18000): (4, 1), ("user3", 19000): (0, 0), ("user1", 20499): (0, 0),
                   ("user1", 39000): (0, 0)}


def test_progress_marks_every_three(spark):
    got = reports.progress_marks(tx_frame(spark, SCOPE), every=3).collect()
    assert sorted((r.seq, r.seen) for r in got) == [(3, 3), (6, 6)]


def test_equal_timestamps_see_only_earlier_seq(spark):
    tx = tx_frame(spark, [(1, "u", 1.0, 1000), (2, "u", 4.0, 1000), (3, "u", 4.0, 1000)])
    want = {1: (1, 1), 2: (5, 2), 3: (9, 3)}
    assert sums(rolling.rolling_average(tx, 9000)) == want
    assert sums(rolling.global_rolling_average(tx, 9000)) == want
    fired = expiry.state_after_expiry(tx, 9000).collect()
    assert [(r.fired_at_ms, r.window_sum, r.window_count) for r in fired] == [(10000, 0.0, 0)]


DELAYED = [  # seq, amount, ts_ms, arrival_ms; one user
    (1, 2.0, 10000, 10100),
    (2, 4.0, 11000, 11200),
    (3, 1.0, 5000, 11500),
    (4, 3.0, 12900, 13200),
    (5, 2.0, 6000, 20000),
    (6, 4.0, 30000, 21000),
    (7, 1.0, 22000, 22100),
]


def delayed(spark):
    return tx_frame(spark, [(s, "u", a, t, arr) for s, a, t, arr in DELAYED])


def test_keyed_arrival_clock(spark):
    got = sums(rolling.rolling_average_by_arrival(delayed(spark), 3000))
    assert got == {1: (2, 1), 2: (6, 2), 3: (7, 3), 4: (7, 2), 5: (2, 1), 6: (4, 1), 7: (5, 2)}


def test_global_arrival_clock(spark):
    got = sums(rolling.global_rolling_average_by_arrival(delayed(spark), 3000))
    assert got == {1: (2, 1), 2: (6, 2), 3: (6, 2), 4: (7, 2), 6: (4, 1), 7: (5, 2)}


def test_timer_and_lazy_expiries_with_delays(spark):
    timer = by_seq(expiry.timer_expiries(delayed(spark), 3000), "expired_at_ms")
    assert timer == {1: (13000,), 2: (14000,), 3: (11500,), 4: (15900,), 5: (20000,), 6: (33000,),
                     7: (25000,)}
    upto = {r.seq for r in expiry.timer_expiries(delayed(spark), 3000, as_of_ms=15000).collect()}
    assert upto == {1, 2, 3}
    lazy = by_seq(expiry.lazy_expiries(delayed(spark), 3000), "evicted_by_seq")
    assert lazy == {1: (4,), 2: (5,), 3: (3,), 4: (5,), 5: (5,), 6: (None,), 7: (None,)}


def test_extreme_amounts_recover(spark):
    for amounts, third in (([1e16, 1.0, 1.0], 1.0), ([float("nan"), 2.0, 4.0], 3.0)):
        tx = tx_frame(spark, [(i + 1, "u", a, t) for i, (a, t) in enumerate(zip(amounts, [0, 1000, 9500]))])
        for op in (lambda d: rolling.rolling_average(d, 9000),
                   lambda d: rolling.rolling_average_by_arrival(d, 9000)):
            got = by_seq(op(tx), "average_value")
            assert got[3][0] == third
            if math.isnan(amounts[0]):
                assert math.isnan(got[1][0]) and math.isnan(got[2][0])


def test_infinities(spark):
    tx = tx_frame(spark, [(1, "u", float("inf"), 0), (2, "u", 1.0, 1), (3, "u", float("-inf"), 2),
                          (4, "u", 2.0, 20000)])
    got = by_seq(rolling.rolling_average(tx, 9000), "window_sum")
    assert got[1][0] == math.inf and got[2][0] == math.inf and math.isnan(got[3][0]) and got[4][0] == 2.0
