"""Streams equal their batch counterparts however the input is split and restarted.

The payments sample is sorted by arrival and cut into files that a file
stream reads one per micro-batch; a redelivered copy is placed across a cut
so that it turns up in a later micro-batch.
"""

import os
from pathlib import Path

import pandas as pd
import pytest
from helpers import DATA_DIR
from oracle import frames_match
from pyspark.sql import functions as F

from rollstats.operators import expiry, rolling
from rollstats.plans.common import payments as valid_payments
from rollstats.sources.feed import parse_feed, read_payment_feed
from rollstats.streaming.carried import (clean_batches, global_average_batches, keyed_state_batches,
                                         latest_averages, progress_batches, window_state)
from rollstats.streaming.keyed import (AVERAGES_SCHEMA, EXPIRIES_SCHEMA, keyed_window_stream,
                                       restore_state_provider, use_rocksdb_state)
from rollstats.streaming.ledger import BatchLedger
from rollstats.streaming.sources import feed_stream, payments_stream, valid_stream
from rollstats.sources.payments import PAYMENTS_SCHEMA
from rollstats.operators.reports import progress_marks

SAMPLE = DATA_DIR / "sf0.001"


def landed_files(folder: Path, parts: int = 4, first: int | None = None) -> list[Path]:
    """Write the sample payments in arrival order as ``parts`` files."""
    df = pd.read_parquet(SAMPLE / "payments.parquet", dtype_backend="numpy_nullable")
    df = df.sort_values(["arrival_ms", "seq"], kind="stable")
    cuts = [len(df) * k // parts for k in range(parts + 1)]
    chunks = [df.iloc[cuts[k]:cuts[k + 1]] for k in range(parts)]
    # A redelivered copy of the last row of chunk 0 opens chunk 1.
    chunks[1] = pd.concat([chunks[0].tail(1), chunks[1]])
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for k, chunk in enumerate(chunks[:first] if first else chunks):
        p = folder / f"part-{k:03d}.parquet"
        chunk.to_parquet(p, index=False)
        os.utime(p, (1_000_000 + k, 1_000_000 + k))
        paths.append(p)
    return paths


def add_remaining(folder: Path, parts: int = 4, have: int = 2) -> None:
    tmp = folder.parent / "all"
    landed_files(tmp, parts)
    for k in range(have, parts):
        src = tmp / f"part-{k:03d}.parquet"
        dst = folder / src.name
        dst.write_bytes(src.read_bytes())
        os.utime(dst, (1_000_000 + k, 1_000_000 + k))


def run_to_end(stream_writer):
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()


def compare(got_df, want_df, key):
    got, want = got_df.toPandas(), want_df.toPandas()
    assert frames_match(got, want, key) == []


@pytest.fixture()
def batch_tx(spark):
    return valid_payments(spark, str(SAMPLE))


def test_keyed_state_stream_equals_batch_across_restart(spark, scratch, batch_tx):
    land = Path(scratch) / "land"
    landed_files(land, first=2)
    previous = use_rocksdb_state(spark)
    try:
        for _ in range(2):
            out = keyed_window_stream(payments_stream(spark, str(land), max_files_per_trigger=1),
                                      3_600_000)
            run_to_end(out.writeStream.format("parquet").option("path", f"{scratch}/out")
                       .option("checkpointLocation", f"{scratch}/ck"))
            add_remaining(land)
    finally:
        restore_state_provider(spark, previous)
    got = spark.read.schema(AVERAGES_SCHEMA).parquet(f"{scratch}/out")
    assert got.count() == got.select("seq").distinct().count()
    compare(got, rolling.rolling_average_by_arrival(batch_tx, 3_600_000), ["seq"])


def test_expiry_stream_emits_idle_users(spark, scratch, batch_tx):
    land = Path(scratch) / "land"
    landed_files(land)
    previous = use_rocksdb_state(spark)
    try:
        out = keyed_window_stream(payments_stream(spark, str(land), max_files_per_trigger=1), 9000,
                                  emit="expiries")
        run_to_end(out.writeStream.format("parquet").option("path", f"{scratch}/out")
                   .option("checkpointLocation", f"{scratch}/ck"))
    finally:
        restore_state_provider(spark, previous)
    clock = batch_tx.agg(F.max("arrival_ms")).first()[0]
    got = spark.read.schema(EXPIRIES_SCHEMA).parquet(f"{scratch}/out")
    compare(got, expiry.timer_expiries(batch_tx, 9000, as_of_ms=clock), ["seq"])


def test_carried_global_average_equals_batch_across_restart(spark, scratch, batch_tx):
    land = Path(scratch) / "land"
    landed_files(land, first=2)
    ledger = BatchLedger(f"{scratch}/out")
    for _ in range(2):
        s = valid_stream(payments_stream(spark, str(land), max_files_per_trigger=1))
        run_to_end(s.writeStream.foreachBatch(global_average_batches(ledger, 60_000))
                   .option("checkpointLocation", f"{scratch}/ck"))
        add_remaining(land)
    got = ledger.read_all(spark, "averages", AVERAGES_SCHEMA).drop("batch_id")
    compare(got, rolling.global_rolling_average_by_arrival(batch_tx, 60_000), ["seq"])


def test_carried_keyed_tables(spark, scratch, batch_tx):
    land = Path(scratch) / "land"
    landed_files(land)
    ledger = BatchLedger(f"{scratch}/out")
    s = valid_stream(payments_stream(spark, str(land), max_files_per_trigger=1))
    run_to_end(s.writeStream.foreachBatch(keyed_state_batches(ledger, 9000))
               .option("checkpointLocation", f"{scratch}/ck"))
    avgs = rolling.rolling_average_by_arrival(batch_tx, 9000, carry=("seq", "user_id", "ts_ms", "arrival_ms"))
    got = ledger.read_all(spark, "averages", AVERAGES_SCHEMA).drop("batch_id")
    compare(got, avgs.drop("arrival_ms"), ["seq"])
    latest = latest_averages(ledger, spark)
    last = avgs.groupBy("user_id").agg(F.max_by(F.struct(*[c for c in avgs.columns if c != "user_id"]),
                                                F.struct("arrival_ms", "seq")).alias("r")).select("user_id", "r.*")
    compare(latest, last, ["user_id"])
    clock = batch_tx.agg(F.max("arrival_ms")).first()[0]
    state = window_state(ledger, spark)
    live = batch_tx.filter(F.col("ts_ms") > clock - 9000).groupBy("user_id").agg(
        F.sum("amount").alias("window_sum"), F.count("*").alias("window_count"))
    compare(state, live, ["user_id"])


def test_progress_marks_carry_count(spark, scratch, batch_tx):
    land = Path(scratch) / "land"
    landed_files(land)
    ledger = BatchLedger(f"{scratch}/out")
    s = valid_stream(payments_stream(spark, str(land), max_files_per_trigger=1))
    run_to_end(s.writeStream.foreachBatch(progress_batches(ledger, 10))
               .option("checkpointLocation", f"{scratch}/ck"))
    got = ledger.read_all(spark, "marks", "seq long, ts_ms long, seen long").drop("batch_id")
    compare(got, progress_marks(batch_tx, 10), ["seq"])


def test_clean_stream_drops_copies_across_batches(spark, scratch, batch_tx):
    land = Path(scratch) / "land"
    landed_files(land)
    ledger = BatchLedger(f"{scratch}/out")
    raw = payments_stream(spark, str(land), max_files_per_trigger=1)
    run_to_end(raw.writeStream.foreachBatch(clean_batches(ledger))
               .option("checkpointLocation", f"{scratch}/ck"))
    got = ledger.read_all(spark, "clean", PAYMENTS_SCHEMA).drop("batch_id")
    compare(got, batch_tx, ["seq"])


def test_feed_stream_equals_batch(spark, scratch):
    from rollstats.streaming.carried import feed_parse_batches
    ledger = BatchLedger(f"{scratch}/out")
    s = feed_stream(spark, str(SAMPLE), file_glob="payment_feed.parquet")
    run_to_end(s.writeStream.foreachBatch(feed_parse_batches(ledger))
               .option("checkpointLocation", f"{scratch}/ck"))
    got = ledger.read_all(spark, "parsed", "line_no long, user_id string, amount double, ts_ms long, "
                          "logged_at timestamp").drop("batch_id")
    compare(got, parse_feed(read_payment_feed(spark, str(SAMPLE / "payment_feed.parquet"))), ["line_no"])
