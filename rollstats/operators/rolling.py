"""Trailing time-to-live windows: one result row per transaction.

Two rules, each on two clocks:

* **keyed** (per user): a row counts for every later row of its user until
  the clock reaches ``ts_ms + ttl_ms`` (open boundary) or passes it (closed).
  On the arrival clock a row that is already stale still counts once, in its
  own result.
* **all users**: same window over every user; the user is only a label.  On
  the arrival clock a stale row does not even count for itself, and a row
  whose window is empty gives no result.

On the *event* clock rows are ordered by ``(ts_ms, tiebreak)`` and the clock
is the row's own ``ts_ms``; on the *arrival* clock rows are ordered by
``(arrival_ms, tiebreak)`` and the clock is ``arrival_ms``.  Among equal times
a row sees only the rows before it in that order, never later ones.

Each row becomes an *enter* delta at its position and a *leave* delta at the
first clock value where it is out; ``running_totals`` does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import PARTS, amount_parts, average, finish_sum, without_amount
from .sweep import DEFAULT_BUCKET_MS, bucket_of, bucket_totals, running_totals

# For windows up to this long, buckets are made long enough to reach over one end only.
SHORT_TTL_MS = 60_000


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def window_deltas(
    tx: DataFrame,
    *,
    ttl_ms,
    closed,
    arrival_clock,
    keyed,
    keys: Sequence[str],
    tiebreak: Sequence[str] = ("seq",),
    carry: Sequence[str] = (),
    identity: Sequence[str] = (),
    also: Sequence[str] = (),
    carried_by: int | None = None,
) -> DataFrame:
    """Enter and leave deltas of every transaction for one window rule.

    The rule parameters may be Python values or per-row columns, so one sweep
    can evaluate many window definitions at once.  Output columns: ``keys``,
    ``_t`` ``_k`` ``*tiebreak`` ``_sub`` (the sort position), the amount
    parts, ``also`` (whole numbers to add up beside them), ``_out`` (true on enter
    rows), ``carry`` (set on enter rows) and
    ``identity`` as ``_id_*`` columns on every row, so that only the deltas of
    copies of one transaction are exact repeats.

    With ``carried_by``, a row that is still in the window when its time bucket of
    that many ms ends enters once more at the start of the next.
    """
    ttl, closed_c, arrival_c, keyed_c = map(_as_col, (ttl_ms, closed, arrival_clock, keyed))
    # A key column is constant within a sweep partition, so it adds nothing
    # to the order.
    tiebreak = [c for c in tiebreak if c not in keys]
    ts, arr = F.col("ts_ms"), F.col("arrival_ms")
    enter_t = F.when(arrival_c, arr).otherwise(ts)
    # First clock value at which the row is out of the window.
    # Null beyond the largest time there is: such a row never leaves.
    expire_t = F.try_add(ts, ttl + F.when(closed_c, F.lit(1)).otherwise(F.lit(0)))
    stale = arrival_c & F.coalesce(expire_t <= arr, F.lit(False))
    counted = ~stale | keyed_c

    leaves = counted & expire_t.isNotNull()
    if carried_by is not None:
        bucket = bucket_of(enter_t, carried_by)
        next_start = F.try_multiply(bucket + 1, F.lit(carried_by))
        goes_on = counted & next_start.isNotNull() & F.coalesce(bucket_of(expire_t, carried_by) > bucket, F.lit(True))

    def row(kind: str) -> Column:
        enter = kind == "enter"
        adds = kind != "leave"
        own_pos = {"enter": F.lit(True), "leave": stale, "carried": F.lit(False)}[kind]
        if kind == "carried":
            t, k = next_start, F.lit(-1)
        else:
            t = enter_t if enter else F.when(stale, arr).otherwise(expire_t)
            k = F.lit(1) if enter else F.when(stale, F.lit(1)).otherwise(F.lit(0))
        sub = F.lit(0) if adds else F.lit(1)
        parts = [(F.col("_in_" + p) if adds else F.negate("_in_" + p)).alias(p) for p in PARTS]
        fields = [
            t.cast("long").alias("_t"),
            k.alias("_k"),
            *[F.when(own_pos, F.col(c)).alias(c) for c in tiebreak],
            sub.alias("_sub"),
            *parts,
            *[F.when(counted, F.col(c) if adds else F.negate(c)).otherwise(F.lit(0)).alias(c) for c in also],
            F.lit(enter).alias("_out"),
            (F.lit(True) if enter else leaves if not adds else goes_on).alias("_keep"),
            *[F.col(c).alias("_id_" + c) for c in identity],
            *[(F.col(c) if enter else F.lit(None).cast(tx.schema[c].dataType)).alias(c)
              for c in carry if c not in tiebreak and c not in keys],
        ]
        return F.struct(*fields)

    carry_extra = [c for c in carry if c not in tiebreak and c not in keys]
    # Both rows of a transaction share its parts.
    split = tx.withColumns({
        "_in_" + p: part for p, part in zip(PARTS, amount_parts(F.col("amount"), present=counted))})
    kinds = ["enter", "leave"] + (["carried"] if carried_by is not None else [])
    d = split.select(*keys, F.explode(F.array(*map(row, kinds))).alias("_d"))
    d = d.select(*keys, "_d.*").filter(F.col("_keep")).drop("_keep")
    return d.select(*keys, "_t", "_k", *tiebreak, "_sub", *PARTS, *also, "_out", *carry_extra,
                    *["_id_" + c for c in identity])


def trailing_window(
    tx: DataFrame,
    *,
    ttl_ms,
    closed,
    arrival_clock,
    keyed,
    keys: Sequence[str],
    tiebreak: Sequence[str] = ("seq",),
    carry: Sequence[str] = ("seq", "user_id", "ts_ms"),
    bucket_ms: int = DEFAULT_BUCKET_MS,
    copies: bool = False,
    own: bool = True,
    also: Sequence[str] = (),
) -> DataFrame:
    """Window sum, count and average for every transaction under one rule.

    Returns ``carry`` plus ``window_sum``, ``window_count`` and
    ``average_value``.  Rows whose window is empty (only possible for the
    all-user rule on the arrival clock) give no row.  ``copies=True`` accepts
    input in which a transaction may appear several times as exact copies
    (redeliveries); they count once, deduplicated inside the sweep's own
    exchange rather than by a shuffle of their own.  ``own=False`` leaves each
    row out of its own window; ``carry`` must then hold ``amount``, every row has
    to count for itself otherwise, and a row alone in its window gives no row.
    ``also`` names long columns whose sums over the window are returned too.
    """
    identity = list(dict.fromkeys([*tiebreak, *carry])) if copies else []
    # By event time a short window reaches one bucket further at most: its rows are
    # carried over, and no totals of earlier buckets are needed.
    event_clock = arrival_clock is False and isinstance(ttl_ms, int)
    if event_clock and ttl_ms <= SHORT_TTL_MS:
        bucket_ms = max(bucket_ms, 2 * ttl_ms)
    short = event_clock and ttl_ms < bucket_ms
    d = window_deltas(tx, ttl_ms=ttl_ms, closed=closed, arrival_clock=arrival_clock,
                      keyed=keyed, keys=keys, tiebreak=tiebreak, carry=carry, identity=identity, also=also,
                      carried_by=bucket_ms if short else None)
    order = ["_k", *[c for c in tiebreak if c not in keys], "_sub"]
    totals = bucket_totals if short else running_totals
    swept = totals(d, keys, "_t", order, [*PARTS, *also], bucket_ms, dedup=copies)
    if not own:
        swept = swept.filter("_out").withColumns(without_amount(F.col("amount")))
    return window_averages(swept.filter("_out"), carry, also)


def window_averages(swept: DataFrame, carry: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """Sum, count and average of every window that isn't empty, from its summed parts."""
    return swept.filter(F.col("n") > 0).select(*carry, *also, "n", finish_sum().alias("window_sum")).select(
        *carry,
        "window_sum",
        F.col("n").alias("window_count"),
        average(F.col("window_sum"), F.col("n")).alias("average_value"),
        *also,
    )


def rolling_average(tx: DataFrame, ttl_ms: int, closed: bool = False, **kw) -> DataFrame:
    """Each user's average over the trailing window ending at every transaction,
    by event time.  ``closed=True`` keeps a row aged exactly ``ttl_ms``."""
    return trailing_window(tx, ttl_ms=ttl_ms, closed=closed, arrival_clock=False,
                           keyed=True, keys=["user_id"], **kw)


def global_rolling_average(tx: DataFrame, ttl_ms: int, closed: bool = True, **kw) -> DataFrame:
    """Average over all users in the trailing window ending at every
    transaction, by event time, labelled with the transaction's user."""
    return trailing_window(tx, ttl_ms=ttl_ms, closed=closed, arrival_clock=False,
                           keyed=False, keys=[], **kw)


def rolling_average_by_arrival(tx: DataFrame, ttl_ms: int, closed: bool = False, **kw) -> DataFrame:
    """The keyed state's result at every arrival: the row itself plus the
    user's earlier arrivals whose ``ts_ms + ttl_ms`` is still ahead of the
    arrival clock."""
    return trailing_window(tx, ttl_ms=ttl_ms, closed=closed, arrival_clock=True,
                           keyed=True, keys=["user_id"], **kw)


def global_rolling_average_by_arrival(tx: DataFrame, ttl_ms: int, closed: bool = True,
                                      **kw) -> DataFrame:
    """The all-user state's result at every arrival, evicting on arrivals only.
    Stale arrivals exclude themselves; an empty window gives no row."""
    return trailing_window(tx, ttl_ms=ttl_ms, closed=closed, arrival_clock=True,
                           keyed=False, keys=[], **kw)
