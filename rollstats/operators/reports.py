"""Reports over the transaction stream: progress, lateness, state sizing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rolling import rolling_average_by_arrival
from .sweep import DEFAULT_BUCKET_MS, running_totals


def progress_marks(
    tx: DataFrame,
    every: int = 10,
    time_col: str = "arrival_ms",
    tiebreak: Sequence[str] = ("seq",),
    columns: Sequence[str] = ("seq", "ts_ms"),
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """The running count at every ``every``-th transaction in order.

    ``seen`` is the 1-based position in ``(time_col, *tiebreak)`` order,
    computed as a bucketed running count, so no single task sees every row.
    """
    counted = tx.select(*dict.fromkeys([*columns, time_col, *tiebreak]),
                        F.lit(1).cast("long").alias("seen"))
    swept = running_totals(counted, [], time_col, list(tiebreak), ["seen"], bucket_ms)
    return swept.filter(F.col("seen") % F.lit(every) == 0).select(*columns, "seen")


def lateness_profile(tx: DataFrame, ttl_ms: int) -> DataFrame:
    """How each user's transactions arrive against the TTL.

    ``delay = arrival_ms - ts_ms``; on time is ``0 <= delay < ttl_ms``, stale
    is ``delay >= ttl_ms`` and future-dated is ``delay < 0``.
    """
    delay = F.col("arrival_ms") - F.col("ts_ms")
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when((delay >= 0) & (delay < ttl_ms), 1)).alias("on_time"),
        F.count(F.when(delay >= ttl_ms, 1)).alias("stale"),
        F.count(F.when(delay < 0, 1)).alias("future_dated"),
        F.max(delay).alias("max_delay_ms"),
    )


def window_peak_occupancy(tx: DataFrame, ttl_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS,
                          copies: bool = False) -> DataFrame:
    """Each user's largest keyed arrival-clock window, for sizing state.

    ``peak_seq`` is the user's first transaction in arrival order whose
    window reaches the peak: the max of ``(count, -arrival_ms, -seq)``.
    """
    w = rolling_average_by_arrival(tx, ttl_ms, carry=("seq", "user_id", "arrival_ms"),
                                   bucket_ms=bucket_ms, copies=copies)
    best = F.max(F.struct(F.col("window_count").alias("c"), F.negate("arrival_ms").alias("a"),
                          F.negate("seq").alias("s")))
    return w.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"), best.alias("_b")).select(
        "user_id", "transactions",
        F.col("_b.c").alias("peak_window_count"),
        F.negate(F.col("_b.s")).alias("peak_seq"),
    )
