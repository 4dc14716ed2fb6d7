"""Unbroken runs of a user's transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import PARTS, exact_sum_agg, finish_sum
from .sweep import DEFAULT_BUCKET_MS, bucket_of, by_bucket


def bursts(tx: DataFrame, ttl_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS, tasks: int | None = None) -> DataFrame:
    """Each run of a user's transactions with less than ``ttl_ms`` between one and the next.

    Returns ``user_id, started_ms, ended_ms, transactions, total_amount``.  Runs are
    found in each time bucket of a user on its own.  Only the first and last run of
    a bucket can go on in another, so only these are looked at across a user's buckets.
    ``tasks`` is the number of parts that the rows are shuffled into, if given.
    """
    def opens(order: Window) -> F.Column:
        gap = F.try_subtract("started_ms", F.lag("ended_ms").over(order))
        return F.sum(F.coalesce(gap >= ttl_ms, F.lit(True)).cast("int")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    cell = ["user_id", "_bucket"]
    rows = tx.select("user_id", "amount", F.col("ts_ms").alias("started_ms"), F.col("ts_ms").alias("ended_ms"),
                     bucket_of("ts_ms", bucket_ms).alias("_bucket"))
    runs = (by_bucket(rows, ["user_id"], tasks).withColumn("_run", opens(Window.partitionBy(*cell).orderBy("started_ms")))
            .groupBy(*cell, "_run").agg(F.min("started_ms").alias("started_ms"), F.max("ended_ms").alias("ended_ms"),
                                        *exact_sum_agg(F.col("amount")))
            .withColumn("_last", F.max("_run").over(Window.partitionBy(*cell))))
    at_edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_last"))
    joined = (runs.where(at_edge).withColumn("_run", opens(Window.partitionBy("user_id").orderBy("started_ms")))
              .groupBy("user_id", "_run").agg(F.min("started_ms").alias("started_ms"), F.max("ended_ms").alias("ended_ms"),
                                              *[F.sum(part).alias(part) for part in PARTS]))
    columns = ["user_id", "started_ms", "ended_ms", *PARTS]
    return runs.where(~at_edge).select(*columns).unionByName(joined.select(*columns)).select(
        "user_id", "started_ms", "ended_ms", F.col("n").alias("transactions"), finish_sum().alias("total_amount"))
