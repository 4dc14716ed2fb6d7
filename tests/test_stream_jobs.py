"""The ready-made streams over tables of several files, and rows at the edges of a restart."""

import os

import pandas as pd
import pytest
from helpers import DATA_DIR
from oracle import frames_match
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rollstats.operators import expiry, rolling
from rollstats.plans import generator, payments
from rollstats.sources.payments import PAYMENTS_SCHEMA
from rollstats.streaming import carried
from rollstats.streaming.carried import (clean_batches, global_average_batches, keyed_state_batches, latest_averages,
                                         out_of_order_average_batches, transaction_line_batches, waiting_averages, window_state)
from rollstats.streaming.keyed import AVERAGES_SCHEMA, keyed_window_stream, restore_state_provider, use_rocksdb_state
from rollstats.streaming.ledger import BatchLedger
from rollstats.streaming.sources import payments_stream


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The sample tables, each stored as a folder of part files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("payments", "payment_feed"):
        spark.read.parquet(str(DATA_DIR / "sf0.001" / f"{name}.parquet")).repartition(3).write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


DAY = 86_400_000


def land(folder, number, rows):
    """Write one landing file of made-up payments."""
    folder.mkdir(exist_ok=True)
    frame = pd.DataFrame(rows, columns=["seq", "user_id", "amount", "ts_ms", "arrival_ms"])
    frame.to_parquet(folder / f"part-{number}.parquet", index=False)


def restarted(spark, folder, files, start):
    """Land each file after the stream has stopped, and start it again."""
    for number, rows in enumerate(files):
        land(folder, number, rows)
        start(payments_stream(spark, str(folder))).trigger(availableNow=True).start().awaitTermination()


def test_equal_arrival_times_on_both_sides_of_a_restart(spark, tmp_path):
    files = [[(1, "a", 1.0, 1000, 1000)], [(2, "a", 3.0, 1000, 1000), (1, "a", 1.0, 1000, 1000)]]
    previous = use_rocksdb_state(spark)
    try:
        restarted(spark, tmp_path / "land", files, lambda s: keyed_window_stream(s, 9000).writeStream.format(
            "parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck"))
    finally:
        restore_state_provider(spark, previous)
    rows = spark.read.schema(AVERAGES_SCHEMA).parquet(f"{tmp_path}/out").orderBy("seq").collect()
    assert [(r.seq, r.window_sum, r.window_count) for r in rows] == [(1, 1.0, 1), (2, 4.0, 2)]


def test_late_rows_are_neither_lost_nor_repeated(spark, tmp_path):
    late = (1, "a", -0.0, 100 * DAY, 100 * DAY)
    files = [[(5, "a", 2.0, 140 * DAY, 140 * DAY)], [late, (6, None, 2.0, 0, 141 * DAY)], [late, (5, "a", 2.0, 140 * DAY, 140 * DAY)]]
    ledger, lines = BatchLedger(f"{tmp_path}/clean"), BatchLedger(f"{tmp_path}/lines")
    restarted(spark, tmp_path / "land", files, lambda s: s.writeStream.foreachBatch(
        clean_batches(ledger)).option("checkpointLocation", f"{tmp_path}/ck1"))
    restarted(spark, tmp_path / "land2", files, lambda s: s.writeStream.foreachBatch(
        transaction_line_batches(lines)).option("checkpointLocation", f"{tmp_path}/ck2"))
    assert sorted(r.seq for r in ledger.read_all(spark, "clean", PAYMENTS_SCHEMA).collect()) == [1, 5]
    assert sorted(tuple(r)[:2] for r in lines.read_all(spark, "lines", "seq long, line string").collect()) == [
        (1, f"Transaction(userId=a, amount=-0.0, timestamp={100 * DAY})"),
        (5, f"Transaction(userId=a, amount=2.0, timestamp={140 * DAY})"),
    ]


def test_single_amounts_come_back_unchanged(spark):
    amounts = [2.4637123456789012, 3e-12, 4.999999999999999, 0.1]
    tx = spark.createDataFrame([(k, f"u{k}", a, 0, 0) for k, a in enumerate(amounts)], PAYMENTS_SCHEMA)
    got = {r.seq: r.window_sum for r in rolling.rolling_average(tx, 9000).collect()}
    assert [got[k] for k in range(len(amounts))] == amounts


def test_the_largest_timestamp_never_leaves(spark):
    last = 2**63 - 1
    tx = spark.createDataFrame([(1, "a", 1.0, last, 5), (2, "a", 2.0, 5, 6), (3, "b", 4.0, 7, 7)], PAYMENTS_SCHEMA)
    got = rolling.rolling_average_by_arrival(tx, 9000).orderBy("seq").collect()
    assert [(r.seq, r.window_sum) for r in got] == [(1, 1.0), (2, 3.0), (3, 4.0)]
    assert rolling.rolling_average(tx, 9000).count() == 3
    left = {r.seq: r.expired_at_ms for r in expiry.timer_expiries(tx, 9000).select("seq", F.col("expired_at_ms")).collect()}
    assert left == {1: last, 2: 9005, 3: 9007}


def test_user_tables_hold_one_row_per_user_and_replays_change_nothing(spark, tmp_path):
    # Made-up payments: the window of a has emptied by the second batch.
    batches = [
        [(1, "a", 1.0, 1000, 1000), (2, "b", 2.0, 2000, 2000)],
        [(3, "b", 4.0, 10_500, 10_500)],
    ]
    ledger = BatchLedger(f"{tmp_path}/out")
    step = keyed_state_batches(ledger, 9000)
    for number in (0, 1, 1):
        step(spark.createDataFrame(batches[number], PAYMENTS_SCHEMA), number)
        latest = {r.user_id: (r.seq, r.window_sum) for r in latest_averages(ledger, spark).collect()}
        state = [tuple(r) for r in window_state(ledger, spark).orderBy("user_id").collect()]
        if number == 0:
            assert latest == {"a": (1, 1.0), "b": (2, 2.0)}
            assert state == [("a", 1.0, 1), ("b", 2.0, 1)]
        else:
            assert latest == {"a": (1, 1.0), "b": (3, 6.0)}
            assert state == [("b", 6.0, 2)]


def test_a_lost_carry_is_an_error(spark, tmp_path):
    step = keyed_state_batches(BatchLedger(f"{tmp_path}/out"), 9000)
    with pytest.raises(AnalysisException):
        step(spark.createDataFrame([(1, "a", 1.0, 1000, 1000)], PAYMENTS_SCHEMA), 3)


@pytest.mark.parametrize("cuts", [[1, 2, 3, 4], [2, 4], [4]])
def test_out_of_order_files_give_the_same_rows_in_any_batches(spark, tmp_path, cuts):
    # Made-up landings: seq 4 comes late but in time, seq 6 too late.
    landed = [(1, "a", 1.0, 1000, 1000, 1), (2, "a", 2.0, 5000, 5000, 1), (3, "a", 4.0, 9000, 9000, 2),
              (4, "a", 8.0, 4000, 4000, 3), (5, "a", 16.0, 20_000, 20_000, 3), (6, "a", 32.0, 14_000, 14_000, 4)]
    rows = spark.createDataFrame(landed, "seq long, user_id string, amount double, ts_ms long, arrival_ms long, file_no long")
    ledger = BatchLedger(f"{tmp_path}/out")
    step = out_of_order_average_batches(ledger, 9000, 5000)
    for number, cut in enumerate(cuts):
        step(rows.where(F.col("file_no").between(cuts[number - 1] + 1 if number else 1, cut)), number)
    done = ledger.read_all(spark, "averages", AVERAGES_SCHEMA).drop("batch_id").unionByName(
        waiting_averages(ledger, spark, 9000))
    assert sorted((r.seq, r.window_sum) for r in done.collect()) == [(1, 1.0), (2, 11.0), (3, 15.0), (4, 9.0), (5, 16.0)]
    late = ledger.read_all(spark, "too_late", PAYMENTS_SCHEMA)
    assert [r.seq for r in late.collect()] == [6]


def test_endless_source_gives_the_generated_rows(spark):
    folder = str(DATA_DIR / "sf0.001")
    got = generator.stream_generated_transactions(spark, folder).toPandas()
    assert frames_match(got, generator.generate_from_profiles(spark, folder).toPandas(), ["profile", "seq"]) == []


def test_live_job_judges_windows_by_the_wall_clock(spark):
    folder = str(DATA_DIR / "sf0.001")
    ttl = {r.profile: r.ttl_ms for r in spark.read.parquet(f"{folder}/gen_profiles.parquet").collect()}
    rows = generator.live_keyed_average_job(spark, folder).toPandas().sort_values("seq")
    assert len(rows) > 0 and (rows.clock_ms >= rows.ts_ms).all()
    for profile, part in rows.groupby("profile"):
        assert list(part.seq) == list(range(len(part)))
        for _, user in part.groupby("user_id"):
            seen = list(user.itertuples())
            for k, j in enumerate(seen):
                window = [i.amount for i in seen[:k] if i.ts_ms + ttl[profile] > j.clock_ms] + [j.amount]
                assert len(window) == j.window_count and sum(window) == pytest.approx(j.window_sum)


def test_rows_judged_at_one_moment_are_summed_in_several_tasks(spark, tmp_path, monkeypatch):
    # Made-up payments: every third is long past, the others are dated far ahead and never leave.
    rows = [(k, f"u{k % 2}", float(k), 0 if k % 3 == 0 else 2**62, 5) for k in range(1, 101)]
    monkeypatch.setattr(carried, "ROWS_AT_ONCE", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ledger = BatchLedger(f"{tmp_path}/out")
        step = global_average_batches(ledger, 3000, "processing")
        for number, part in enumerate((rows[:60], rows[60:])):
            step(spark.createDataFrame(part, PAYMENTS_SCHEMA), number)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = ledger.read_all(spark, "averages", AVERAGES_SCHEMA)
    live = [k for k in range(1, 101) if k % 3]
    assert {r.seq: (r.window_sum, r.window_count) for r in got.collect()} == {
        j: (sum(k for k in live if k <= j), sum(k <= j for k in live)) for j in range(1, 101)}
    assert got.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 40


def noted_plans(monkeypatch):
    """The plan of each table that a ledger writes."""
    plans, write = {}, BatchLedger.write

    def noted(self, df, name, *rest, **kw):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        write(self, df, name, *rest, **kw)

    monkeypatch.setattr(BatchLedger, "write", noted)
    return plans


def test_users_judged_at_one_moment_count_their_stale_rows_once(spark, tmp_path, monkeypatch):
    # Made-up payments: every third is long past, the others are dated far ahead and never leave.
    rows = [(k, f"u{k % 2}", float(k), 0 if k % 3 == 0 else 2**62, 5) for k in range(1, 61)]
    monkeypatch.setattr(carried, "ROWS_AT_ONCE", 10)
    plans = noted_plans(monkeypatch)
    ledger = BatchLedger(f"{tmp_path}/out")
    keyed_state_batches(ledger, 9000, "processing")(spark.createDataFrame(rows, PAYMENTS_SCHEMA), 0)
    got = {r.seq: (r.window_sum, r.window_count) for r in ledger.read_all(spark, "averages", AVERAGES_SCHEMA).collect()}
    windows = {j: [k for k in range(1, j + 1) if k % 2 == j % 2 and (k % 3 or k == j)] for j in range(1, 61)}
    assert got == {j: (sum(window), len(window)) for j, window in windows.items()}
    assert "_at" in plans["averages"]


def test_printed_averages_are_not_found_again(spark, tmp_path, monkeypatch):
    plans = noted_plans(monkeypatch)
    step = global_average_batches(BatchLedger(f"{tmp_path}/out"), 3000, line_prefix="")
    step(spark.createDataFrame([(1, "a", 1.0, 1000, 1000), (2, "b", 3.0, 1500, 1500)], PAYMENTS_SCHEMA), 0)
    assert "Window" in plans["averages"] and "Window" not in plans["average_lines"]
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/out/average_lines").collect()) == [
        "UserAverage(userId=a, averageValue=1.0)", "UserAverage(userId=b, averageValue=2.0)"]


def test_alerts_find_each_average_once(spark, tmp_path, monkeypatch):
    # Made-up payments: the third is more than ten times the average of the others.
    rows = [(1, "a", 1.0, 1000, 1000), (2, "a", 3.0, 1500, 1500), (3, "a", 50.0, 2000, 2000), (4, "a", float("nan"), 2500, 2500)]
    plans = noted_plans(monkeypatch)
    ledger = BatchLedger(f"{tmp_path}/out")
    carried.spending_alert_batches(ledger, 9000)(spark.createDataFrame(rows, PAYMENTS_SCHEMA), 0)
    alerts = ledger.read_all(spark, "alerts", carried.ALERTS_SCHEMA).drop("batch_id").collect()
    assert [tuple(r) for r in alerts] == [(3, "a", 2000, 50.0, 2, 2.0)]
    assert not [line for line in plans["alerts"].splitlines() if "Filter" in line and "pinf" in line and "shiftright" in line]
