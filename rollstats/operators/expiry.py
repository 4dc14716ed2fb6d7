"""Expiry logs and the state a timer leaves behind.

* ``timer_expiries``: under the keyed rule a row leaves its user's window when
  the arrival clock reaches ``ts_ms + ttl_ms``; a row already past that on
  arrival leaves at once, after counting in its own result.
* ``lazy_expiries``: under the all-user rule rows leave only when some later
  arrival (of any user) finds them older than ``ttl_ms``.  This is a forward
  as-of lookup: for every row, the first arrival at or after its expiry
  instant.
* ``state_after_expiry``: a user's window just after the timer set by each
  distinct event time fires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import PARTS, amount_parts, finish_sum, zero_parts
from .rolling import SHORT_TTL_MS
from .sweep import DEFAULT_BUCKET_MS, bucket_of, bucket_totals, running_totals

LAST_MS = 2**63 - 1


def _later(time: Column, by_ms: int) -> Column:
    """``time + by_ms``, or the largest time there is."""
    return F.coalesce(F.try_add(time, F.lit(by_ms)), F.lit(LAST_MS))


def timer_expiries(tx: DataFrame, ttl_ms: int, as_of_ms: int | None = None) -> DataFrame:
    """When each transaction leaves its user's window under the timer rule.

    ``expired_at_ms = greatest(ts_ms + ttl_ms, arrival_ms)``.  With
    ``as_of_ms`` only expiries that have happened by then are kept.  A pure
    projection: no shuffle.
    """
    out = tx.select(
        "seq", "user_id", "ts_ms", "amount",
        F.greatest(_later(F.col("ts_ms"), ttl_ms), F.col("arrival_ms")).alias("expired_at_ms"),
    )
    if as_of_ms is not None:
        out = out.filter(F.col("expired_at_ms") <= F.lit(as_of_ms))
    return out


def lazy_expiries(
    tx: DataFrame,
    ttl_ms: int,
    tiebreak: Sequence[str] = ("seq",),
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """The first arrival, of any user, that evicts each transaction.

    Arrival order is ``(arrival_ms, *tiebreak)``.  Transaction *i* is evicted
    by the first arrival *k* at or after *i* with ``arrival_ms_k - ts_ms_i >
    ttl_ms``; a row stale on arrival evicts itself.  Returns the transaction
    with ``expired_at_ms`` and ``evicted_by_seq`` (both null if never).

    Plan: every row yields an arrival and an expiry marker, placed in one
    order.  Within each time bucket a descending running ``last`` carries the
    next arrival back to each marker; markers with none left in their bucket
    take the first arrival of the next non-empty bucket from a per-bucket
    summary (one row per bucket, never per row).
    """
    tb = list(tiebreak)
    ts, arr = F.col("ts_ms"), F.col("arrival_ms")
    out_at = _later(ts, ttl_ms + 1)
    stale = out_at <= arr
    arrival = F.struct(arr.alias("_t"), *[F.col(c).alias("_tb_" + c) for c in tb],
                       F.lit(1).alias("_kind"),
                       F.struct(arr.alias("at"), F.col("seq").alias("by")).alias("_arr"))
    marker = F.struct(F.when(stale, arr).otherwise(out_at).alias("_t"),
                      *[F.when(stale, F.col(c)).alias("_tb_" + c) for c in tb],
                      F.lit(0).alias("_kind"),
                      F.lit(None).cast("struct<at:bigint,by:bigint>").alias("_arr"))
    ident = ["seq", "user_id", "ts_ms", "amount"]
    rows = (
        tx.select(*[F.col(c).alias("_i_" + c) for c in ident],
                  F.explode(F.array(arrival, marker)).alias("_d"))
        .select(*["_i_" + c for c in ident], "_d.*")
        .withColumn("_bucket", bucket_of("_t", bucket_ms))
    )
    order = [F.col(c).desc_nulls_last() for c in ["_t", *["_tb_" + c for c in tb], "_kind"]]
    later = (Window.partitionBy("_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_next", F.last("_arr", ignorenulls=True).over(later))
    markers = local.filter(F.col("_kind") == 0)

    firsts = rows.groupBy("_bucket").agg(
        F.min(F.when(F.col("_kind") == 1,
                     F.struct("_t", *["_tb_" + c for c in tb], "_arr"))).alias("_first"))
    after = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select(
        "_bucket", F.last(F.col("_first._arr"), ignorenulls=True).over(after).alias("_following"))

    # Only markers with no later arrival in their own bucket need the
    # per-bucket lookup; the rest skip the join.
    found = markers.filter(F.col("_next").isNotNull()).select(
        *[F.col("_i_" + c).alias(c) for c in ident], F.col("_next").alias("_by"))
    pending = markers.filter(F.col("_next").isNull()).join(following, "_bucket", "left").select(
        *[F.col("_i_" + c).alias(c) for c in ident], F.col("_following").alias("_by"))
    hit = found.unionByName(pending)
    return hit.select(*ident, F.col("_by.at").alias("expired_at_ms"),
                      F.col("_by.by").alias("evicted_by_seq"))


def state_after_expiry(tx: DataFrame, ttl_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS, copies: bool = False,
                       tasks: int | None = None) -> DataFrame:
    """A user's window sum and count just after each expiry timer fires.

    One timer per user and distinct ``ts_ms`` t fires at ``t + ttl_ms``; at
    that moment the window holds the user's rows with ``t < ts_ms < t +
    ttl_ms``.  Each row yields an enter delta at t, a leave delta at ``t +
    ttl_ms`` and a read-out at ``t + ttl_ms``, placed between the leaves and the
    enters of that instant.  Read-outs of one timer are exact repeats and count
    once, and so do all deltas of repeated rows with ``copies=True``; repeats meet
    in the one exchange that the sweep needs anyway, into ``tasks`` parts if given.
    """
    short = ttl_ms <= SHORT_TTL_MS
    if short:  # A window then reaches over one end of a bucket at most.
        bucket_ms = max(bucket_ms, 2 * ttl_ms)
    own = F.col("seq") if copies else F.monotonically_increasing_id()
    enter, fire = F.col("ts_ms"), _later(F.col("ts_ms"), ttl_ms)
    bucket = bucket_of(enter, bucket_ms)

    def delta(t, k, sign, keep=None):
        if sign == 0:
            parts = zero_parts()
        else:
            parts = [(F.negate("_in_" + p) if sign < 0 else F.col("_in_" + p)).alias(p) for p in PARTS]
        return F.struct(t.alias("_t"), F.lit(k).alias("_k"), F.when(F.lit(sign != 0), F.col("_own")).alias("_own"),
                        *parts, F.lit(sign == 0).alias("_out"), (F.lit(True) if keep is None else keep).alias("_keep"))

    deltas = [delta(enter, 2, 1), delta(fire, 0, -1), delta(fire, 1, 0)]
    if short:  # A row whose timer fires in the next bucket enters once more at its start.
        deltas.append(delta(F.try_multiply(bucket + 1, F.lit(bucket_ms)), -1, 1, bucket_of(fire, bucket_ms) > bucket))
    split = tx.select("user_id", "ts_ms", own.alias("_own"),
                      *[part.alias("_in_" + p) for p, part in zip(PARTS, amount_parts(F.col("amount")))])
    d = split.select("user_id", F.explode(F.array(*deltas)).alias("_d")).select("user_id", "_d.*")
    totals = bucket_totals if short else running_totals
    swept = totals(d.filter("_keep").drop("_keep"), ["user_id"], "_t", ["_k"], PARTS, bucket_ms, dedup=True, tasks=tasks)
    return swept.filter("_out").select(
        "user_id",
        F.col("_t").alias("fired_at_ms"),
        finish_sum().alias("window_sum"),
        F.col("n").alias("window_count"),
    )
