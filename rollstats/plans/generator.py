"""Synthetic transactions for every profile of ``gen_profiles``."""

from __future__ import annotations

from functools import reduce
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.generator import generate_from_profiles as generate
from ..sources.generator import live_stream, transaction_stream
from ..streaming.jobs import run_live_job
from ..streaming.keyed import restore_state_provider, use_rocksdb_state
from ..streaming.ledger import BatchLedger
from .common import job_folder, read_table

ROWS_PER_PROFILE = 10_000
SEED = 7
ROWS_PER_BATCH = 2_500
LIVE_SECONDS = 30
LIVE_SCHEMA = ("seq long, user_id string, ts_ms long, amount double, clock_ms long, window_sum double, "
               "window_count long, average_value double")
# 2 March 2026 00:00 UTC, where the sample tables start.
START_MS = 1_772_409_600_000


def generate_from_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10,000 reproducible transactions per generator profile."""
    return generate(spark, read_table(spark, tables_dir, "gen_profiles"), ROWS_PER_PROFILE, SEED, START_MS)


def stream_generated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same transactions from an endless stream, stopped once 10,000 of every profile have come."""
    profiles = read_table(spark, tables_dir, "gen_profiles").collect()
    stream = reduce(DataFrame.unionByName, [
        transaction_stream(spark, p.asDict(), ROWS_PER_BATCH, SEED, START_MS) for p in profiles])
    folder = job_folder(spark, "generated_transactions", fresh=True)
    query = (stream.writeStream.format("parquet").option("path", f"{folder}/out")
             .option("checkpointLocation", f"{folder}/checkpoint").start())
    last_batch = -(-ROWS_PER_PROFILE // ROWS_PER_BATCH) - 1
    while query.lastProgress is None or query.lastProgress["batchId"] < last_batch:
        query.awaitTermination(1)
    query.stop()
    return spark.read.parquet(f"{folder}/out").where(F.col("seq") < ROWS_PER_PROFILE)


def live_keyed_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user job on the wall clock for half a minute, with an endless source for each per-user profile."""
    profiles = read_table(spark, tables_dir, "gen_profiles").where("scope = 'user'").collect()
    folder = job_folder(spark, "live_keyed_average", fresh=True)
    previous = use_rocksdb_state(spark)
    queries = []
    try:
        for number, p in enumerate(profiles):
            queries.append(run_live_job(live_stream(spark, p.asDict(), SEED), p.ttl_ms, f"{folder}/out-{number}",
                                        f"{folder}/checkpoint-{number}"))
        end = monotonic() + LIVE_SECONDS
        for query in queries:
            query.awaitTermination(max(end - monotonic(), 0.001))
    finally:
        for query in queries:
            query.stop()
        restore_state_provider(spark, previous)
    return reduce(DataFrame.unionByName, [
        BatchLedger(f"{folder}/out-{number}").read_all(spark, "averages", LIVE_SCHEMA).select(
            F.lit(p.profile).alias("profile"), "seq", "user_id", "amount", "ts_ms", "clock_ms", "window_sum",
            "window_count", "average_value")
        for number, p in enumerate(profiles)])
