"""Per-user window state with timers: the keyed job as a stateful stream.

Each user's live transactions are kept in list state.  For every arriving
transaction the processor drops the rows whose ``ts_ms + ttl_ms`` the clock
has reached, adds the new row, and emits the user's window sum, count and
average; a row already stale on arrival counts in its own result and leaves
at once.  A timer at the earliest expiry evicts rows of users who stop sending,
so their state is freed and their expiries are reported without waiting for
another transaction.

Users are dealt to ``SHARDS`` parts, and the state of a part's users is read and
written together: each visit to the state store takes milliseconds, which would
otherwise be spent for every user of every micro-batch.

The clock is either the ``arrival_ms`` column (reproducible; timers follow a
watermark on the arrival clock) or the processor's wall clock when the
micro-batch runs (as a live deployment behaves).

Sums are exact: amounts are added as integer multiples of 2**-1074 and
rounded to double once, so a huge or NaN amount stops mattering once it has
left the window.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from .sources import valid_stream

# The processor runs in Python workers that may not have this package
# installed; ship this module's code with the task instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

AVERAGES_SCHEMA = ("seq long, user_id string, ts_ms long, window_sum double, "
                   "window_count long, average_value double")
EXPIRIES_SCHEMA = "seq long, user_id string, ts_ms long, amount double, expired_at_ms long"
LOG_SCHEMA = ("seq long, user_id string, ts_ms long, amount double, clock_ms long, window_sum double, "
              "window_count long, average_value double, expired boolean")
LIVE_ROW_SCHEMA = "user_id string, seq long, ts_ms long, amount double"
# Parts that users are dealt to. A stream's checkpoint holds only for the number it began with.
SHARDS = 1024
# Result rows that are handed on together.
FRAME_ROWS = 50_000

_SCALE = 1 << 1074  # every finite double is an integer multiple of 2**-1074


class ExactSum:
    """A running sum of doubles that stays exact under adds and removes."""

    def __init__(self) -> None:
        self.scaled = 0
        self.nan = self.pinf = self.ninf = 0

    def add(self, a: float, sign: int = 1) -> None:
        if math.isnan(a):
            self.nan += sign
        elif a == math.inf:
            self.pinf += sign
        elif a == -math.inf:
            self.ninf += sign
        else:
            num, den = a.as_integer_ratio()
            # Denominators are powers of two.
            self.scaled += sign * num << 1075 - den.bit_length()

    def value(self) -> float:
        if self.nan or (self.pinf and self.ninf):
            return math.nan
        if self.pinf:
            return math.inf
        if self.ninf:
            return -math.inf
        return self.scaled / _SCALE


class KeyedWindowProcessor(StatefulProcessor):
    """Keyed TTL windows over the transactions of one part of the users.

    ``emit`` is ``"averages"`` (one row per transaction), ``"expiries"`` (one row
    per transaction that has left the window) or ``"log"``: both, with the clock
    value of each; an expired transaction has zeros for its window.
    """

    def __init__(self, ttl_ms: int, emit: str = "averages", clock: str = "column") -> None:
        self.ttl_ms = int(ttl_ms)
        self.emit = emit
        self.clock = clock

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.live = handle.getListState("live", LIVE_ROW_SCHEMA)

    # State is read and written once per part and micro-batch.
    def _load(self) -> dict[str, list[tuple[int, int, int, float]]]:
        """Each user's live rows as a heap, the earliest expiry first."""
        users = defaultdict(list)
        for user, seq, ts, amt in self.live.get():
            users[user].append((int(ts) + self.ttl_ms, int(seq), int(ts), float(amt)))
        for heap in users.values():
            heapq.heapify(heap)
        return users

    def _save(self, users: dict[str, list], now: int) -> None:
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        live = [(user, seq, ts, amt) for user, heap in users.items() for _, seq, ts, amt in heap]
        if live:
            self.live.put(live)
            earliest = min(heap[0][0] for heap in users.values() if heap)
            self.handle.registerTimer(max(earliest, now) - self._delay())
        else:
            self.live.clear()

    def _delay(self) -> int:
        """How far the watermark stays behind the newest arrival, in ms."""
        return 1 if self.clock == "column" else 0

    def _now(self, timer_values) -> int:
        if self.clock == "column":
            return timer_values.getCurrentWatermarkInMs() + self._delay()
        return timer_values.getCurrentProcessingTimeInMs()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        if self.clock == "column":
            batch = batch.sort_values(["arrival_ms", "seq"], kind="stable")
            clocks = batch["arrival_ms"].to_numpy()
        else:
            batch = batch.sort_values(["seq"], kind="stable")
            now = timerValues.getCurrentProcessingTimeInMs()
            clocks = [now] * len(batch)
        users = self._load()
        totals: dict[str, ExactSum] = {}
        summed = self.emit != "expiries"
        out = []
        for user, seq, ts, amt, clock in zip(*[batch[c].to_numpy() for c in ("user_id", "seq", "ts_ms", "amount")], clocks):
            seq, ts, amt, clock = int(seq), int(ts), float(amt), int(clock)
            heap = users[user]
            total = totals.get(user)
            if summed and total is None:
                total = totals[user] = ExactSum()
                for *_, live in heap:
                    total.add(live)
            while heap and heap[0][0] <= clock:
                expires, eseq, ets, eamt = heapq.heappop(heap)
                if summed:
                    total.add(eamt, -1)
                self._left(out, eseq, user, ets, eamt, expires, clock)
            stale = ts + self.ttl_ms <= clock
            if summed:
                total.add(amt)
                count = len(heap) + 1
                s = total.value()
                window = (s, count, s / count)
                out.append((seq, user, ts, *window) if self.emit == "averages"
                           else (seq, user, ts, amt, clock, *window, False))
                if stale:
                    total.add(amt, -1)
            if stale:
                self._left(out, seq, user, ts, amt, clock, clock)
            else:
                heapq.heappush(heap, (ts + self.ttl_ms, seq, ts, amt))
            if len(out) >= FRAME_ROWS:
                yield self._frame(out)
                out = []
        self._save(users, self._now(timerValues))
        yield self._frame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = self._now(timerValues)
        users = self._load()
        out = []
        for user, heap in users.items():
            while heap and heap[0][0] <= now:
                expires, seq, ts, amt = heapq.heappop(heap)
                self._left(out, seq, user, ts, amt, expires, now)
        self._save(users, now)
        yield self._frame(out)

    def _left(self, out: list, seq: int, user: str, ts: int, amt: float, expires: int, clock: int) -> None:
        """Report a transaction that has left the window."""
        if self.emit == "expiries":
            out.append((seq, user, ts, amt, expires))
        elif self.emit == "log":
            out.append((seq, user, ts, amt, clock, 0.0, 0, 0.0, True))

    def _frame(self, out: list) -> pd.DataFrame:
        if self.emit == "averages":
            cols = ["seq", "user_id", "ts_ms", "window_sum", "window_count", "average_value"]
        elif self.emit == "log":
            cols = ["seq", "user_id", "ts_ms", "amount", "clock_ms", "window_sum", "window_count",
                    "average_value", "expired"]
        else:
            cols = ["seq", "user_id", "ts_ms", "amount", "expired_at_ms"]
        return pd.DataFrame(out, columns=cols)

    def close(self) -> None:
        pass


def use_rocksdb_state(spark) -> str | None:
    """Switch the session to the RocksDB state store (list state and timers
    need it); returns the previous setting so callers can restore it."""
    previous = spark.conf.get(STATE_PROVIDER_CONF, None)
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    return previous


def restore_state_provider(spark, previous: str | None) -> None:
    if previous is None:
        spark.conf.unset(STATE_PROVIDER_CONF)
    else:
        spark.conf.set(STATE_PROVIDER_CONF, previous)


def keyed_window_stream(stream: DataFrame, ttl_ms: int, emit: str = "averages",
                        clock: str = "column") -> DataFrame:
    """Per-user averages or expiries of a payments stream.

    ``stream`` is raw payments; invalid rows and redelivered copies are
    dropped first.  The session must use the RocksDB state store
    (``use_rocksdb_state``) when the query starts.
    """
    return keyed_windows(valid_stream(stream), ttl_ms, emit, clock)


def keyed_windows(valid: DataFrame, ttl_ms: int, emit: str = "averages", clock: str = "column") -> DataFrame:
    """As ``keyed_window_stream``, for valid transactions that come once each."""
    schema = {"averages": AVERAGES_SCHEMA, "expiries": EXPIRIES_SCHEMA, "log": LOG_SCHEMA}[emit]
    dealt = valid.withColumn("shard", F.pmod(F.xxhash64("user_id"), F.lit(SHARDS)))
    return dealt.groupBy("shard").transformWithStateInPandas(
        statefulProcessor=KeyedWindowProcessor(ttl_ms, emit, clock),
        outputStructType=schema,
        outputMode="Append",
        timeMode="EventTime" if clock == "column" else "ProcessingTime",
    )
