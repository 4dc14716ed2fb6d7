"""Trailing medians of users worked through in one task, and of those spread over tasks."""

import random

import pytest
from helpers import tx_frame

from rollstats.operators.medians import trailing_median


@pytest.mark.parametrize("user_rows", [10, 1000])
def test_medians_of_busy_users_with_redelivered_rows(spark, tmp_path, user_rows):
    draw = random.Random(5)
    # Made-up payments: user a is the busy one, and some payments come twice.
    rows = [(seq, draw.choice("aaab"), draw.choice([1.0, 2.0, 3.5, float("inf"), -4.0]), draw.randrange(300)) for seq in range(40)]
    rows += [(40, "c", float("nan"), -2**63), (41, "c", 7.0, -2**63 + 5), (42, "c", 9.0, 2**63 - 1)]
    got = trailing_median(tx_frame(spark, rows + rows[::3]), 100, bucket_ms=50, user_rows=user_rows).collect()
    want = []
    for seq, user, _, ts in rows:
        amounts = sorted(r[2] for r in rows if r[1] == user and (r[3], r[0]) <= (ts, seq) and r[3] > ts - 100 and r[2] == r[2])
        want.append((seq, user, ts, amounts[(len(amounts) - 1) // 2] if amounts else None, len(amounts)))
    assert sorted(map(tuple, got)) == want
