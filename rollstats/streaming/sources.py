"""Streaming inputs: payments and the printed feed, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feed import FEED_SCHEMA
from ..sources.payments import PAYMENTS_SCHEMA, TRANSACTION_COLUMNS, is_valid

# Watermark delay on the arrival clock.  One millisecond keeps rows that share
# the newest arrival time of the batch before; a larger delay tolerates rows
# delivered that much out of order at the price of holding seen seqs (and
# timers) back by as much.
DEFAULT_LATENESS = "1 millisecond"


def read_stream(spark: SparkSession, path: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet folder (or the files of it matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def payments_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payments as a stream; files are expected to arrive in arrival order."""
    return read_stream(spark, path, PAYMENTS_SCHEMA, file_glob, max_files_per_trigger)


def feed_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Printed feed lines as a stream."""
    return read_stream(spark, path, FEED_SCHEMA, file_glob, max_files_per_trigger)


def valid_stream(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Valid transactions of a payments stream, one per ``seq`` across batches.

    Rows missing a user, amount or event time are dropped.  Redelivered
    copies are identical, arrival time included, so deduplicating on
    ``(seq, arrival_ts)`` under a watermark on the arrival clock drops a copy
    in whichever micro-batch it turns up while the dedup state is freed as
    the watermark passes.
    """
    s = stream.filter(is_valid()).select(*TRANSACTION_COLUMNS)
    s = s.withColumn("arrival_ts", F.timestamp_millis("arrival_ms")).withWatermark(
        "arrival_ts", lateness)
    return s.dropDuplicates(["seq", "arrival_ts"])
