"""The printed transaction feed: one text line per row, read back to records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import parse_transaction_line

FEED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("node", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def read_payment_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed table (parquet) with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _parsed(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_rec", parse_transaction_line(F.col("line")))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Lines that are well-formed transactions, as typed records.

    Repeated lines under different ``line_no`` stay separate rows.  A narrow
    projection and filter: no shuffle.
    """
    return _parsed(feed).filter(F.col("_rec").isNotNull()).select(
        "line_no", "_rec.user_id", "_rec.amount", "_rec.ts_ms", "logged_at")


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged (the quarantine side output)."""
    return _parsed(feed).filter(F.col("_rec").isNull()).select("line_no", "node", "line")


def feed_transactions(feed: DataFrame) -> DataFrame:
    """Parsed lines as transactions, the log time being the arrival clock.

    ``seq`` is the line number, so arrival order is ``(arrival_ms, seq)``.
    """
    return parse_feed(feed).select(
        F.col("line_no").alias("seq"), "user_id", "amount", "ts_ms",
        F.unix_millis("logged_at").alias("arrival_ms"))
