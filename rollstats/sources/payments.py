"""Landed payments: schema, validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
])

TRANSACTION_COLUMNS = ("seq", "user_id", "amount", "ts_ms", "arrival_ms")


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read a payments table (parquet) with its declared schema."""
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(path)


def is_valid() -> "F.Column":
    """A transaction needs a user, an amount and an event time."""
    return F.col("user_id").isNotNull() & F.col("amount").isNotNull() & F.col("ts_ms").isNotNull()


def reject_reason() -> "F.Column":
    """Why a row is quarantined: the first missing field, or null if valid."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("ts_ms").isNull(), F.lit("null_ts"))
    )


def distinct_transactions(rows: DataFrame, amount: str = "amount") -> DataFrame:
    """Exact repeats dropped, with ``-0.0`` in column ``amount`` kept as it is.

    Grouping turns ``-0.0`` into ``0.0``, so the sign is carried beside it.
    """
    negative_zero = F.coalesce((F.col(amount) == 0) & F.col(amount).cast("string").startswith("-"), F.lit(False))
    return (
        rows.withColumn("_negative_zero", negative_zero)
        .distinct()
        .withColumn(amount, F.when(F.col("_negative_zero"), F.lit(-0.0)).otherwise(F.col(amount)))
        .drop("_negative_zero")
    )


def valid_transactions(payments: DataFrame) -> DataFrame:
    """Valid rows, one per ``seq``.

    Redelivered copies share a ``seq`` and are identical in every column, so
    dropping exact repeats keeps one copy per ``seq``; as a plain ``distinct``
    it runs as a hash aggregate with a map-side partial dedup.  A ``seq`` has
    at most a few copies, so the shuffle cannot skew.  Everything else,
    including NaN, negative and huge amounts and odd user spellings, passes.
    """
    return distinct_transactions(payments.filter(is_valid()).select(*TRANSACTION_COLUMNS))


def rejected_payments(payments: DataFrame) -> DataFrame:
    """Quarantined rows, one per ``seq``, with the reason."""
    return (
        distinct_transactions(payments.filter(~is_valid()).select(*TRANSACTION_COLUMNS))
        .select(*TRANSACTION_COLUMNS, reject_reason().alias("reason"))
    )
