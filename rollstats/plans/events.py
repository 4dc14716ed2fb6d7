"""Jobs over a generic ``events`` table read as transactions.

Events ids may repeat with different contents, so every order and identity
here uses the whole ``(seq, user_id, ts_ms, amount)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import transaction_line
from ..operators import expiry, reports, rolling, snapshot
from ..sources.events import EVENT_IDENTITY, EVENT_TIEBREAK
from .common import bucket_ms, events, task_count

WEEK_MS = 604_800_000
HOUR_MS = 3_600_000
# Snapshot instant: 20 January 2024 00:00 UTC.
EVENTS_SNAPSHOT_AS_OF_MS = 1_705_708_800_000
PROGRESS_EVERY = 10


def events_as_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table mapped onto the transaction schema."""
    return events(spark, tables_dir)


def events_rolling_average_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's trailing 7-day average at every event."""
    return rolling.rolling_average(events(spark, tables_dir), WEEK_MS, tiebreak=EVENT_TIEBREAK,
                                   carry=EVENT_IDENTITY, bucket_ms=bucket_ms(spark, tables_dir, "events"))


def events_global_rolling_average_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-user closed one-hour average at every event."""
    return rolling.global_rolling_average(events(spark, tables_dir), HOUR_MS,
                                          tiebreak=EVENT_TIEBREAK, carry=EVENT_IDENTITY,
                                          bucket_ms=bucket_ms(spark, tables_dir, "events"))


def events_window_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 7-day window as of 20 January 2024."""
    return snapshot.window_snapshot(events(spark, tables_dir), EVENTS_SNAPSHOT_AS_OF_MS, WEEK_MS)


def events_state_after_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 7-day window just after each expiry timer fires."""
    return expiry.state_after_expiry(events(spark, tables_dir), WEEK_MS,
                                     bucket_ms=bucket_ms(spark, tables_dir, "events"),
                                     tasks=task_count(spark, tables_dir, "events"))


def events_progress_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count at every tenth event in time order."""
    return reports.progress_marks(events(spark, tables_dir), PROGRESS_EVERY, time_col="ts_ms",
                                  tiebreak=EVENT_TIEBREAK,
                                  columns=("seq", "user_id", "ts_ms", "amount"),
                                  bucket_ms=bucket_ms(spark, tables_dir, "events"))


def events_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event as its printed transaction line."""
    tx = events(spark, tables_dir)
    return tx.select("seq", transaction_line(F.col("user_id"), F.col("amount"), F.col("ts_ms"))
                     .alias("line"))
