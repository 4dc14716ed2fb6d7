"""Streaming jobs whose state is a table carried from batch to batch.

Each runs as ``foreachBatch``: the micro-batch plus what the previous batch
carried are handed to the same distributed batch operators the backfills
use, and every output and carry is written under the batch id
(``BatchLedger``), so a retried batch changes nothing.  Rows are expected in
arrival order across micro-batches; within one they are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.amounts import PARTS, amount_parts, exact_sum_agg, finish_sum
from ..functions.text import average_line, transaction_line
from ..operators.rolling import global_rolling_average_by_arrival, rolling_average_by_arrival, window_averages
from ..operators.sweep import bucket_ms_for, running_totals
from ..sources.feed import feed_rejects, parse_feed
from ..sources.payments import (PAYMENTS_SCHEMA, TRANSACTION_COLUMNS, distinct_transactions, is_valid,
                                reject_reason)
from .ledger import BatchLedger

LIVE_SCHEMA = PAYMENTS_SCHEMA
COUNT_SCHEMA = T.StructType([T.StructField("seen", T.LongType())])
CLOCK_SCHEMA = "clock_ms long"
LATEST_SCHEMA = ("user_id string, seq long, ts_ms long, arrival_ms long, window_sum double, "
                 "window_count long, average_value double")
STATE_SCHEMA = "user_id string, window_sum double, window_count long"
ALERTS_SCHEMA = ("seq long, user_id string, ts_ms long, amount double, baseline_count long, "
                 "baseline_average double")


def _max_clock(df: DataFrame) -> int | None:
    """The batch clock: the largest arrival time (one scalar to the driver)."""
    return df.agg(F.max("arrival_ms")).first()[0]


def _with_carry(ledger: BatchLedger, batch: DataFrame, batch_id: int,
                history: DataFrame | None = None) -> DataFrame:
    """The batch's rows flagged new, after the previous batch's live rows.

    ``history`` stands in for those of the batch before the first one.
    """
    new = batch.select(*TRANSACTION_COLUMNS).withColumn("_new", F.lit(True))
    carry = ledger.read_batch(batch.sparkSession, "live", batch_id - 1, LIVE_SCHEMA)
    carry = history if carry is None else carry
    if carry is None:
        return new
    return new.unionByName(carry.select(*TRANSACTION_COLUMNS).withColumn("_new", F.lit(False)))


def _live_until(ttl_ms: int):
    """The first clock value at which a row has left the open window; the
    largest time there is stands for never."""
    return F.coalesce(F.try_add(F.col("ts_ms"), F.lit(ttl_ms)), F.lit(2**63 - 1))


def _processing_clock(batch: DataFrame) -> DataFrame:
    """Stamp every row of a micro-batch with the wall clock it is processed at."""
    return batch.withColumn("arrival_ms", F.unix_millis(F.current_timestamp()))


# About how many rows that are judged at one moment a task sums up.
ROWS_AT_ONCE = 200_000


def _averages_at_one_time(both: DataFrame, ttl_ms: int, closed: bool, keys: list[str], carry: list[str]) -> DataFrame:
    """Averages of the new rows of a micro-batch whose rows share one clock value.

    Nothing leaves a window between two of these rows, so each only adds to the
    windows after it, by ``seq``.  As their times can't part them, stretches of
    ``seq``, which rises row by row, are summed up in tasks of their own.
    With ``keys`` a stale row still counts in its own result.
    """
    new, seq = F.col("_new"), F.col("seq")
    rows, now, low, high = both.agg(F.count(F.lit(1)), F.max("arrival_ms"), F.min(F.when(new, seq)),
                                    F.max(F.when(new, seq))).first()
    low, high = low or 0, high or 0
    width = max(1, (high - low + 1) * ROWS_AT_ONCE // max(rows, ROWS_AT_ONCE))
    live = _live_until(ttl_ms + closed) > F.lit(now)
    amount = F.col("amount")
    entering = both.select(*carry, "amount", "_new", live.alias("_live"), F.when(new, seq).otherwise(low).alias("_at"),
                           *amount_parts(amount, present=live))
    swept = running_totals(entering, keys, "_at", ["_new", "seq"], PARTS, width).where("_new")
    if keys:
        swept = swept.withColumns({
            name: F.col(name) + part for name, part in zip(PARTS, amount_parts(amount, present=~F.col("_live")))})
    return window_averages(swept, carry)


def global_average_batches(ledger: BatchLedger, ttl_ms: int, clock: str = "column",
                           line_prefix: str | None = None, bucket_ms: int | None = None):
    """``foreachBatch`` function of the all-user closed-window average.

    Live rows are carried between batches; a row stays live while it can
    still count for a later arrival (``ts_ms + ttl_ms >= clock``).  Averages
    go to table ``averages``; with ``line_prefix`` also their printed lines to
    text table ``average_lines``.  Without ``bucket_ms`` the sweep buckets
    are sized from each micro-batch's row count.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if clock != "column":
            batch = _processing_clock(batch)
        both = _with_carry(ledger, batch, batch_id).persist()
        try:
            if clock != "column":
                avgs = _averages_at_one_time(both, ttl_ms, True, [], ["seq", "user_id", "ts_ms"])
            else:
                width = bucket_ms or bucket_ms_for(both.count())
                # With copies the rows are shuffled only once, for the windows and the sums before them.
                avgs = global_rolling_average_by_arrival(
                    both, ttl_ms, carry=("seq", "user_id", "ts_ms", "_new"), bucket_ms=width, copies=True
                ).filter("_new").drop("_new")
            ledger.write(avgs, "averages", batch_id)
            if line_prefix is not None:
                # What was written is read back, as finding the averages again would take far longer.
                stored = ledger.read_batch(batch.sparkSession, "averages", batch_id, avgs.schema)
                ledger.write(stored.select(average_line(F.col("user_id"), F.col("average_value"),
                                                      line_prefix).alias("value")),
                             "average_lines", batch_id, fmt="text")
            now = _max_clock(both)
            live = both.filter(_live_until(ttl_ms) >= F.lit(now))
            ledger.write(live.select(*TRANSACTION_COLUMNS), "live", batch_id)
        finally:
            both.unpersist()
    return run


def keyed_state_batches(ledger: BatchLedger, ttl_ms: int, clock: str = "column",
                        bucket_ms: int | None = None, history: DataFrame | None = None):
    """``foreachBatch`` function keeping per-user windows as tables.

    Writes ``averages`` (keyed arrival-clock result of every new row) and keeps
    two tables with one row per user: ``latest``, the user's last result, and
    ``state``, the live sum and count at the batch clock, without users whose
    window has emptied (``latest_averages`` and ``window_state`` read them).
    ``clock="processing"`` judges rows against the wall clock of the micro-batch
    instead of ``arrival_ms``.  ``history`` holds earlier valid transactions, in
    the window from the first batch on but without results of their own.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if clock != "column":
            batch = _processing_clock(batch)
        both = _with_carry(ledger, batch, batch_id, history).persist()
        try:
            if clock != "column":
                avgs = _averages_at_one_time(both, ttl_ms, False, ["user_id"], ["seq", "user_id", "ts_ms", "arrival_ms"])
            else:
                width = bucket_ms or bucket_ms_for(both.count())
                avgs = rolling_average_by_arrival(
                    both, ttl_ms, carry=("seq", "user_id", "ts_ms", "arrival_ms", "_new"),
                    bucket_ms=width).filter("_new").drop("_new")
            avgs = avgs.persist()
            ledger.write(avgs, "averages", batch_id)
            last = avgs.groupBy("user_id").agg(
                F.max_by(F.struct("seq", "ts_ms", "arrival_ms", "window_sum", "window_count",
                                  "average_value"),
                         F.struct("arrival_ms", "seq")).alias("r")).select("user_id", "r.*")
            ledger.upsert(last, "latest", batch_id, "user_id", ["arrival_ms", "seq"])
            avgs.unpersist()

            now = _max_clock(both)
            live = both.filter(_live_until(ttl_ms) > F.lit(now))
            ledger.write(live.select(*TRANSACTION_COLUMNS), "live", batch_id)
            # Whoever had a live row before is among the rows at hand, so this is the whole table.
            sums = live.groupBy("user_id").agg(*exact_sum_agg(F.col("amount"))).select(
                "user_id", finish_sum().alias("window_sum"), F.col("n").alias("window_count"))
            ledger.write(sums, "state", batch_id)
            ledger.write(batch.sparkSession.createDataFrame([(now,)], CLOCK_SCHEMA), "clock", batch_id)
        finally:
            both.unpersist()
    return run


def latest_averages(ledger: BatchLedger, spark: SparkSession) -> DataFrame:
    """Each user's last average."""
    return ledger.read_table(spark, "latest", LATEST_SCHEMA)


def window_state(ledger: BatchLedger, spark: SparkSession) -> DataFrame:
    """Each user's live window after the last batch."""
    newest = ledger.read_all(spark, "clock", CLOCK_SCHEMA).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return ledger.read_batch(spark, "state", newest, STATE_SCHEMA)


def spending_alert_batches(ledger: BatchLedger, ttl_ms: int, factor: float = 10.0,
                           bucket_ms: int | None = None):
    """``foreachBatch`` function raising an alert, in table ``alerts``, for each
    transaction of more than ``factor`` times its user's average before it.

    The average is that of the user's live rows, the transaction itself left
    out.  It must be positive; NaN, in it or as the amount, gives no alert.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        both = _with_carry(ledger, batch, batch_id).persist()
        try:
            width = bucket_ms or bucket_ms_for(both.count())
            baselines = rolling_average_by_arrival(
                both, ttl_ms, carry=("seq", "user_id", "ts_ms", "amount", "_new"), own=False, bucket_ms=width, copies=True)
            # Chosen from an array, as a plain filter would find each average again for every comparison.
            judged = F.array(F.struct("seq", "user_id", "ts_ms", "amount", F.col("window_count").alias("baseline_count"),
                                      F.col("average_value").alias("baseline_average"), "_new"))
            raised = F.filter(judged, lambda r: r["_new"] & ~F.isnan(r["amount"]) & ~F.isnan(r["baseline_average"])
                              & (r["baseline_average"] > 0) & (r["amount"] > F.lit(factor) * r["baseline_average"]))
            ledger.write(baselines.select(F.inline(raised)).drop("_new"), "alerts", batch_id)
            live = both.filter(_live_until(ttl_ms) > F.lit(_max_clock(both)))
            ledger.write(live.select(*TRANSACTION_COLUMNS), "live", batch_id)
        finally:
            both.unpersist()
    return run


def out_of_order_average_batches(ledger: BatchLedger, ttl_ms: int, lateness_ms: int):
    """``foreachBatch`` function of the keyed average over files out of arrival order.

    Rows carry ``file_no``, the order in which their files landed.  A row that
    arrived over ``lateness_ms`` before the newest arrival in earlier files is too
    late and goes to table ``too_late``.  The others wait in table ``waiting``
    until nothing older can come; their results then go to ``averages``.  How files
    share micro-batches changes nothing.  ``waiting_averages`` gives the results
    that wait still.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = ledger.read_batch(spark, "clock", batch_id - 1, CLOCK_SCHEMA)
        before = prev.first()[0] if prev is not None else None
        # One row per landing file.
        earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
        files = batch.groupBy("file_no").agg(F.max("arrival_ms").alias("top")).select(
            "file_no", F.greatest(F.max("top").over(earlier), F.lit(before).cast("long")).alias("_newest"))
        late = F.coalesce(F.col("arrival_ms") < F.col("_newest") - lateness_ms, F.lit(False))
        # Read once: all that follows looks at these rows.
        judged = batch.join(files, "file_no").withColumn("_late", late).persist()
        ledger.write(judged.where("_late").select("file_no", *TRANSACTION_COLUMNS), "too_late", batch_id)

        waiting = judged.where(~F.col("_late") & is_valid()).select(*TRANSACTION_COLUMNS)
        held = ledger.read_batch(spark, "waiting", batch_id - 1, LIVE_SCHEMA)
        if held is not None:
            waiting = waiting.unionByName(held)
        newest = judged.agg(F.greatest(F.max("arrival_ms"), F.lit(before).cast("long"))).first()[0]
        final = F.lit(newest).cast("long") - lateness_ms
        due = F.coalesce(F.col("arrival_ms") < final, F.lit(False))
        both = _with_carry(ledger, waiting.where(due), batch_id).persist()
        try:
            ledger.write(_new_averages(both, ttl_ms), "averages", batch_id)
            ledger.write(both.where(_live_until(ttl_ms) > final).select(*TRANSACTION_COLUMNS), "live", batch_id)
            ledger.write(waiting.where(~due), "waiting", batch_id)
            ledger.write(spark.createDataFrame([(newest,)], CLOCK_SCHEMA), "clock", batch_id)
        finally:
            both.unpersist()
            judged.unpersist()
    return run


def _new_averages(both: DataFrame, ttl_ms: int) -> DataFrame:
    return rolling_average_by_arrival(
        both, ttl_ms, carry=("seq", "user_id", "ts_ms", "_new"), bucket_ms=bucket_ms_for(both.count())
    ).filter("_new").drop("_new")


def waiting_averages(ledger: BatchLedger, spark: SparkSession, ttl_ms: int) -> DataFrame:
    """Results of the rows that still wait for late files, as if none came."""
    newest = ledger.read_all(spark, "clock", CLOCK_SCHEMA).agg(F.max("batch_id")).first()[0]
    waiting = ledger.read_batch(spark, "waiting", newest, LIVE_SCHEMA)
    return _new_averages(_with_carry(ledger, waiting, newest + 1), ttl_ms)


def progress_batches(ledger: BatchLedger, every: int = 10, bucket_ms: int | None = None):
    """``foreachBatch`` function of the progress log: the running count is
    carried as a one-row table."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = ledger.read_batch(spark, "count", batch_id - 1, COUNT_SCHEMA)
        before = prev.first()[0] if prev is not None else 0
        rows = batch.select("seq", "ts_ms", "arrival_ms", F.lit(1).cast("long").alias("seen")).persist()
        width = bucket_ms or bucket_ms_for(rows.count())
        counted = running_totals(rows, [], "arrival_ms", ["seq"], ["seen"], width).persist()
        try:
            marks = counted.select("seq", "ts_ms", (F.col("seen") + F.lit(before)).alias("seen"))
            ledger.write(marks.filter(F.col("seen") % F.lit(every) == 0), "marks", batch_id)
            total = before + counted.count()
            ledger.write(spark.createDataFrame([(total,)], COUNT_SCHEMA), "count", batch_id)
        finally:
            counted.unpersist()
            rows.unpersist()
    return run


def unseen_rows(ledger: BatchLedger, batch: DataFrame, batch_id: int) -> DataFrame:
    """One row for each ``seq`` of the batch that no earlier batch has had.

    However late a row arrives, it counts if its ``seq`` is new.  Earlier seqs
    are read from table ``seen``, only in the range that the batch covers; as
    seqs rise with time, column statistics skip most of the table.
    """
    rows = distinct_transactions(batch.select(*TRANSACTION_COLUMNS))
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    seen = ledger.read_all(batch.sparkSession, "seen", "seq long").where(
        (F.col("batch_id") < batch_id) & F.col("seq").between(low, high))
    ledger.write(batch.select("seq").distinct(), "seen", batch_id)
    return rows.join(seen.select("seq"), "seq", "left_anti").select(*TRANSACTION_COLUMNS)


def clean_batches(ledger: BatchLedger):
    """``foreachBatch`` function splitting payments, one per ``seq``, into clean
    rows and quarantined rows with their reason."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = unseen_rows(ledger, batch, batch_id)
        ledger.write(batch.filter(is_valid()).select(*TRANSACTION_COLUMNS), "clean", batch_id)
        ledger.write(batch.filter(~is_valid()).select(*TRANSACTION_COLUMNS,
                                                      reject_reason().alias("reason")),
                     "quarantine", batch_id)
    return run


def transaction_line_batches(ledger: BatchLedger, prefix: str = ""):
    """``foreachBatch`` function printing each valid transaction, one per
    ``seq``, as its record line to a text table, with a ``(seq, line)`` table
    beside it."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = unseen_rows(ledger, batch.filter(is_valid()), batch_id)
        lines = batch.select("seq", transaction_line(F.col("user_id"), F.col("amount"),
                                                     F.col("ts_ms"), prefix).alias("line"))
        ledger.write(lines.select(F.col("line").alias("value")), "text", batch_id, fmt="text")
        ledger.write(lines, "lines", batch_id)
    return run


def feed_parse_batches(ledger: BatchLedger):
    """``foreachBatch`` function parsing feed lines: typed rows to ``parsed``,
    unparsable lines unchanged to the text folder ``quarantine``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        ledger.write(parse_feed(batch), "parsed", batch_id)
        ledger.write(feed_rejects(batch).select(F.col("line").alias("value")), "quarantine",
                     batch_id, fmt="text")
        ledger.write(feed_rejects(batch), "rejects", batch_id)
    return run

