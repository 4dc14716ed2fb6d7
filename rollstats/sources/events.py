"""Generic event tables mapped onto the transaction schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .payments import distinct_transactions

# Columns that identify one mapped event; event ids alone may repeat.
EVENT_IDENTITY = ("seq", "user_id", "ts_ms", "amount")
# Order ties among equal times are broken by the whole identity.
EVENT_TIEBREAK = ("seq", "user_id", "amount")


def epoch_ms_floor(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a zone-less timestamp read as UTC, rounded down.

    Independent of the session time zone: the microsecond distance from the
    zone-less epoch, floor-divided by 1000.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def as_transactions(df: DataFrame, seq: Column, user: Column, amount: Column, ts_ms: Column,
                    arrival_ms: Column | None = None) -> DataFrame:
    """Typed transactions from any table: pick the columns, drop incomplete rows.

    Rows missing the user, amount or event time are dropped; ``arrival_ms``
    defaults to the event time.  Repeats are the caller's to remove, on the
    source's own identity.
    """
    picked = df.select(seq.cast("long").alias("seq"), user.cast("string").alias("user_id"),
                       amount.cast("double").alias("amount"), ts_ms.cast("long").alias("ts_ms"),
                       (ts_ms if arrival_ms is None else arrival_ms).cast("long").alias("arrival_ms"))
    return picked.filter(F.col("user_id").isNotNull() & F.col("amount").isNotNull()
                         & F.col("ts_ms").isNotNull())


def events_as_transactions(events: DataFrame) -> DataFrame:
    """Typed transactions from an events table.

    Rows missing ``user_id``, ``value`` or ``ts`` are dropped and exact
    repeats of ``(event_id, user_id, value, ts)`` kept once.  ``seq`` is the
    event id, the user key is ``'user' || user_id``, ``amount`` the value, and
    both clocks are ``ts`` in epoch ms.
    """
    distinct = distinct_transactions(events.select("event_id", "user_id", "value", "ts"), amount="value")
    user = F.when(F.col("user_id").isNotNull(),
                  F.concat(F.lit("user"), F.col("user_id").cast("string")))
    ts_ms = epoch_ms_floor(F.col("ts").cast("timestamp_ntz"))
    return as_transactions(distinct, F.col("event_id"), user, F.col("value"), ts_ms)
