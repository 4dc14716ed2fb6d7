"""Jobs over the printed transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rolling
from ..sources.feed import feed_rejects as rejected_lines
from ..sources.feed import feed_transactions, parse_feed, read_payment_feed
from .common import bucket_ms, job_folder, table_path

KEYED_TTL_MS = 9_000


def parse_feed_job(feed: DataFrame, parsed_path: str, quarantine_path: str) -> None:
    """Write parsed transactions as a table and unparsable lines to quarantine."""
    parse_feed(feed).write.mode("overwrite").parquet(parsed_path)
    rejected_lines(feed).write.mode("overwrite").parquet(quarantine_path)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payment_feed(spark, table_path(tables_dir, "payment_feed"))


def _parsed(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    folder = job_folder(spark, "parse_payment_feed", fresh=True)
    parsed, quarantine = f"{folder}/parsed", f"{folder}/quarantine"
    parse_feed_job(_feed(spark, tables_dir), parsed, quarantine)
    return parsed, quarantine


def parse_payment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines read back into typed transactions."""
    parsed, _ = _parsed(spark, tables_dir)
    return spark.read.parquet(parsed)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not well-formed transactions, unchanged."""
    _, quarantine = _parsed(spark, tables_dir)
    return spark.read.parquet(quarantine)


def feed_user_averages_job(feed: DataFrame, averages_path: str, quarantine_path: str,
                           ttl_ms: int = KEYED_TTL_MS, bucket_ms: int | None = None) -> None:
    """Quarantine bad lines and write each user's keyed arrival-clock average
    at every parsed line, the log time being the arrival clock."""
    rejected_lines(feed).write.mode("overwrite").parquet(quarantine_path)
    tx = feed_transactions(feed)
    avgs = rolling.rolling_average_by_arrival(tx, ttl_ms, **({"bucket_ms": bucket_ms} if bucket_ms else {}))
    avgs.withColumnRenamed("seq", "line_no").write.mode("overwrite").parquet(averages_path)


def feed_user_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 9 s average at every parsed feed line."""
    folder = job_folder(spark, "feed_user_averages")
    avgs = f"{folder}/averages"
    feed_user_averages_job(_feed(spark, tables_dir), avgs, f"{folder}/quarantine",
                           bucket_ms=bucket_ms(spark, tables_dir, "payment_feed"))
    return spark.read.parquet(avgs)
