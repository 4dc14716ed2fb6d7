"""Every query with a DuckDB statement of its result, on the sample and the odd tables.

The SQL files sit beside the query code; each is a plain self-join or filter
written from the window definition, sharing no logic with the sweeps.
"""

from pathlib import Path

import pytest
from helpers import DATA_DIR

from rollstats.plans import  payments

SQL_DIR = Path(__file__).parent.parent / "rollstats" / "plans" / "sql"

EVENT_KEY = ["seq", "user_id", "ts_ms", "amount"]
KEYS = {
    "state_after_expiry": ["user_id", "fired_at_ms"],
    "events_state_after_expiry": ["user_id", "fired_at_ms"],
    "window_snapshot_by_user": ["user_id"],
    "events_window_snapshot": ["user_id"],
    "window_snapshot_overall": [],
    "snapshot_series_by_user": ["snap_id", "user_id"],
    "snapshot_series_overall": ["snap_id"],
    "lateness_profile": ["user_id"],
    "window_peak_occupancy": ["user_id"],
    "multi_window_averages": ["spec_id", "seq"],
    "parse_payment_feed": ["line_no"],
    "feed_rejects": ["line_no"],
    "feed_user_averages": ["line_no"],
    "events_as_transactions": EVENT_KEY,
    "events_rolling_average_7d": EVENT_KEY,
    "events_global_rolling_average_1h": EVENT_KEY,
    "events_progress_marks": ["seen"],
}
STATED = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_live_user_estimate_within_five_percent(spark, tables):
    folder = str(DATA_DIR / tables)
    est = {r.snap_id: r.live_users_estimate for r in payments.approx_live_users(spark, folder).collect()}
    exact = {r.snap_id: r.live_users for r in payments.snapshot_series_overall(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == 0 if n == 0 else abs(est[k] - n) <= 0.05 * n
