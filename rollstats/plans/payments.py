"""Jobs over the landed payments table.

Window lengths used by the jobs: 9 s is the per-user job's TTL (3 s for each
of 3 users), 3 s the all-user job's, 1 h and 1 min the longer monitoring
windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import average_line, transaction_line
from ..operators import expiry, reports, rolling, snapshot
from ..operators.multi import multi_window_averages as evaluate_window_specs
from ..sources.payments import read_payments, rejected_payments, valid_transactions
from .common import bucket_ms, job_folder, payments, payments_with_copies, read_table, table_path, task_count

KEYED_TTL_MS = 9_000
GLOBAL_TTL_MS = 3_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000
# Instant of the single-instant snapshots: 16 March 2026 00:00 UTC.
SNAPSHOT_AS_OF_MS = 1_773_619_200_000
PROGRESS_EVERY = 10


def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's average over the open 9 s event-time window at every transaction."""
    return rolling.rolling_average(payments_with_copies(spark, tables_dir), KEYED_TTL_MS,
                                   bucket_ms=bucket_ms(spark, tables_dir), copies=True)


def rolling_average_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``rolling_average`` but a row aged exactly 9 s still counts."""
    return rolling.rolling_average(payments_with_copies(spark, tables_dir), KEYED_TTL_MS, closed=True,
                                   bucket_ms=bucket_ms(spark, tables_dir), copies=True)


def rolling_average_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's average over the open one-hour event-time window."""
    return rolling.rolling_average(payments_with_copies(spark, tables_dir), HOUR_MS,
                                   bucket_ms=bucket_ms(spark, tables_dir), copies=True)


def global_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-user average over the closed 3 s event-time window at every transaction."""
    return rolling.global_rolling_average(payments_with_copies(spark, tables_dir), GLOBAL_TTL_MS,
                                          bucket_ms=bucket_ms(spark, tables_dir), copies=True)


def rolling_average_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed one-hour average by the arrival clock, as the keyed state gives it."""
    return rolling.rolling_average_by_arrival(payments_with_copies(spark, tables_dir), HOUR_MS,
                                              bucket_ms=bucket_ms(spark, tables_dir), copies=True)


def global_rolling_average_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-user closed one-minute average by the arrival clock."""
    return rolling.global_rolling_average_by_arrival(payments_with_copies(spark, tables_dir), MINUTE_MS,
                                                     bucket_ms=bucket_ms(spark, tables_dir), copies=True)


def timer_expiries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each transaction leaves its user's 9 s window."""
    return expiry.timer_expiries(payments(spark, tables_dir), KEYED_TTL_MS)


def lazy_expiries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which arrival evicts each transaction from the all-user 3 s window."""
    return expiry.lazy_expiries(payments(spark, tables_dir), GLOBAL_TTL_MS,
                                bucket_ms=bucket_ms(spark, tables_dir))


def state_after_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's 9 s window just after each expiry timer fires."""
    return expiry.state_after_expiry(payments_with_copies(spark, tables_dir), KEYED_TTL_MS,
                                     bucket_ms=bucket_ms(spark, tables_dir), copies=True,
                                     tasks=task_count(spark, tables_dir))


def live_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions in the one-hour state at the snapshot instant."""
    return snapshot.live_transactions(payments(spark, tables_dir), SNAPSHOT_AS_OF_MS, HOUR_MS)


def window_snapshot_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's one-hour window at the snapshot instant."""
    return snapshot.window_snapshot(payments(spark, tables_dir), SNAPSHOT_AS_OF_MS, HOUR_MS)


def window_snapshot_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-user one-hour window at the snapshot instant (one row)."""
    return snapshot.window_snapshot(payments(spark, tables_dir), SNAPSHOT_AS_OF_MS, HOUR_MS,
                                    by_user=False)


def snapshot_series_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's one-hour window at every instant of ``snapshot_times``."""
    return snapshot.snapshot_series_by_user(payments(spark, tables_dir),
                                            read_table(spark, tables_dir, "snapshot_times"), HOUR_MS)


def snapshot_series_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the one-hour state at every instant of ``snapshot_times``."""
    return snapshot.snapshot_series_overall(payments(spark, tables_dir),
                                            read_table(spark, tables_dir, "snapshot_times"), HOUR_MS)


def approx_live_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated live users of the one-hour state at every snapshot instant."""
    return snapshot.approx_live_users(payments(spark, tables_dir),
                                      read_table(spark, tables_dir, "snapshot_times"), HOUR_MS)


def progress_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count at every tenth arrival."""
    return reports.progress_marks(payments(spark, tables_dir), PROGRESS_EVERY,
                                  bucket_ms=bucket_ms(spark, tables_dir))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user on-time, stale and future-dated counts against the 9 s TTL."""
    return reports.lateness_profile(payments(spark, tables_dir), KEYED_TTL_MS)


def window_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's largest 9 s arrival-clock window."""
    return reports.window_peak_occupancy(payments_with_copies(spark, tables_dir), KEYED_TTL_MS,
                                         bucket_ms=bucket_ms(spark, tables_dir), copies=True)


def format_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid transaction as its printed record line."""
    tx = payments(spark, tables_dir)
    return tx.select("seq", transaction_line(F.col("user_id"), F.col("amount"), F.col("ts_ms"))
                     .alias("line"))


def format_user_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed 9 s arrival-clock average as its printed result line."""
    avgs = rolling.rolling_average_by_arrival(payments_with_copies(spark, tables_dir), KEYED_TTL_MS,
                                              bucket_ms=bucket_ms(spark, tables_dir), copies=True)
    return avgs.select("seq", average_line(F.col("user_id"), F.col("average_value")).alias("line"))


def multi_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window definition of ``window_specs`` evaluated in one sweep."""
    # Copies are dropped before the specs multiply the rows: deduplicating
    # the raw rows once is cheaper than deduplicating every spec's deltas.
    return evaluate_window_specs(payments(spark, tables_dir),
                                 read_table(spark, tables_dir, "window_specs"),
                                 bucket_ms=bucket_ms(spark, tables_dir))


# Jobs that write tables -------------------------------------------------

def validate_payments_job(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid payments (one per seq) and the quarantined rows with reasons."""
    valid_transactions(raw).write.mode("overwrite").parquet(clean_path)
    rejected_payments(raw).write.mode("overwrite").parquet(quarantine_path)


def _validated(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    folder = job_folder(spark, "validate_payments", fresh=True)
    clean, quarantine = f"{folder}/clean", f"{folder}/quarantine"
    validate_payments_job(read_payments(spark, table_path(tables_dir, "payments")), clean, quarantine)
    return clean, quarantine


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated payments, written as a table and read back."""
    clean, _ = _validated(spark, tables_dir)
    return spark.read.parquet(clean)


def payment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of payment validation."""
    _, quarantine = _validated(spark, tables_dir)
    return spark.read.parquet(quarantine)


def backfill_job(averages: DataFrame, table: str) -> None:
    """Write recomputed averages; a rerun replaces the table's rows."""
    averages.write.mode("overwrite").parquet(table)


def backfill_user_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 9 s arrival-clock averages over all payments, written as a table."""
    table = f"{job_folder(spark, 'backfill_user_averages')}/averages"
    backfill_job(rolling.rolling_average_by_arrival(payments_with_copies(spark, tables_dir), KEYED_TTL_MS,
                                                    bucket_ms=bucket_ms(spark, tables_dir), copies=True), table)
    return spark.read.parquet(table)


def backfill_global_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-user closed 3 s arrival-clock averages over all payments, written as a table."""
    table = f"{job_folder(spark, 'backfill_global_averages')}/averages"
    backfill_job(rolling.global_rolling_average_by_arrival(payments_with_copies(spark, tables_dir), GLOBAL_TTL_MS,
                                                           bucket_ms=bucket_ms(spark, tables_dir), copies=True),
                 table)
    return spark.read.parquet(table)
