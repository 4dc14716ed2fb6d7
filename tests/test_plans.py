"""Physical plans: JVM-side, pushed down, and never one task for all rows."""

import re

import pytest
from helpers import DATA_DIR

from rollstats.plans import events, payments

SAMPLE = str(DATA_DIR / "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SWEEPS = ["rolling_average", "rolling_average_closed", "rolling_average_1h", "global_rolling_average",
          "rolling_average_by_arrival", "global_rolling_average_by_arrival", "lazy_expiries",
          "state_after_expiry", "progress_marks", "window_peak_occupancy", "multi_window_averages"]


@pytest.mark.parametrize("name", SWEEPS)
def test_sweeps_stay_in_the_jvm(spark, name):
    text = plan(getattr(payments, name)(spark, SAMPLE))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize("name", ["format_transactions", "format_user_averages"])
def test_lines_are_printed_in_the_jvm(spark, name):
    assert "Python" not in plan(getattr(payments, name)(spark, SAMPLE))


@pytest.mark.parametrize("name", ["rolling_average", "rolling_average_by_arrival", "state_after_expiry",
                                  "window_peak_occupancy"])
def test_keyed_sweeps_never_use_a_single_partition(spark, name):
    text = plan(getattr(payments, name)(spark, SAMPLE))
    assert "SinglePartition" not in text
    assert re.search(r"hashpartitioning\(user_id#\d+, _bucket#\d+L?", text)


@pytest.mark.parametrize("name", ["global_rolling_average", "global_rolling_average_by_arrival",
                                  "progress_marks", "lazy_expiries"])
def test_global_sweeps_split_rows_by_bucket(spark, name):
    text = plan(getattr(payments, name)(spark, SAMPLE))
    # Row-level windows are partitioned by time bucket; only per-bucket
    # summaries may meet in one partition.
    assert re.search(r"hashpartitioning\(_bucket#\d+L?", text)


@pytest.mark.parametrize("bucket_ms", [1000, 86_400_000])
def test_short_event_time_windows_shuffle_rows_once(spark, monkeypatch, bucket_ms):
    monkeypatch.setattr(payments, "bucket_ms", lambda *_: bucket_ms)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        text = plan(payments.rolling_average(spark, SAMPLE))
    finally:
        spark.conf.set(threshold, before)
    assert text.count("Exchange") == 1 and "Join" not in text


def test_state_after_expiry_shuffles_rows_once(spark):
    text = plan(payments.state_after_expiry(spark, SAMPLE))
    assert text.count("Exchange") == 1 and "Join" not in text


def test_snapshot_filters_reach_the_scan(spark):
    text = plan(payments.live_transactions(spark, SAMPLE))
    assert re.search(r"PushedFilters: \[[^\]]*arrival_ms", text)
    assert re.search(r"PushedFilters: \[[^\]]*ts_ms", text)


def test_events_scan_reads_only_used_columns(spark):
    text = plan(events.events_rolling_average_7d(spark, SAMPLE))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "props" not in schema and "event_type" not in schema
