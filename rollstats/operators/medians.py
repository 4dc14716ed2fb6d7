"""The median amount of each user's trailing window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.payments import distinct_transactions
from .sweep import DEFAULT_BUCKET_MS, MAX_BUCKET_MS, running_totals
from .window_arrays import median_function

# A user with more transactions than this is spread over tasks. Fewer take at most some 100 MB per million.
USER_ROWS = 4_000_000
MEDIANS_SCHEMA = "seq long, user_id string, ts_ms long, median_amount double, amount_count long"

# Binary digits of an amount's rank that one sweep settles.
DIGIT_BITS = 4
COUNTS = [f"c{digit}" for digit in range(1 << DIGIT_BITS)]


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, their places in the order of amounts, from 0.

    Rows are sorted in ranges, so a frequent amount is spread over tasks as well.
    """
    placed = (rows.repartitionByRange("amount", "seq").sortWithinPartitions("amount", "seq")
              .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
              .checkpoint())  # ranks must not change if a task runs again
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first")).select(
        "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(earlier), "_part").select(
        *rows.columns, (F.col("_before") + F.col("_id") - F.col("_first")).alias("rank"))


def _sweep(rows: DataFrame, asked: DataFrame, ttl_ms: int, group: Column, values: dict[str, Column], bucket_ms: int) -> DataFrame:
    """``asked`` with the sums of ``values`` over the rows of its ``group`` in each window."""
    def delta(t: Column, k: int, sign: int) -> Column:
        own = F.col("seq") if sign > 0 else F.lit(None).cast("long")
        return F.struct(t.alias("_t"), F.lit(k).alias("_k"), own.alias("seq"),
                        *[(value if sign > 0 else -value).alias(name) for name, value in values.items()])

    # Null beyond the largest time there is: such a row never leaves.
    leaves = F.try_add("ts_ms", F.lit(ttl_ms))
    deltas = F.explode(F.array(delta(F.col("ts_ms"), 1, 1), delta(leaves, 0, -1)))
    d = (rows.select("user_id", group.alias("group"), deltas.alias("_d"))
         .select("user_id", "group", "_d.*", F.lit(0).alias("_asks")).where("_t IS NOT NULL"))
    questions = asked.select("*", F.col("ts_ms").alias("_t"), F.lit(1).alias("_k"), F.lit(1).alias("_asks"),
                             *[F.lit(0).alias(name) for name in values])
    swept = running_totals(d.unionByName(questions, allowMissingColumns=True),
                           ["user_id", "group"], "_t", ["_k", "seq", "_asks"], list(values), bucket_ms)
    return swept.where("_asks = 1").select(*asked.columns, *values)


def trailing_median(tx: DataFrame, ttl_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS, user_rows: int = USER_ROWS) -> DataFrame:
    """Each user's median amount over the trailing window ending at every transaction, by event time.

    Returns ``seq, user_id, ts_ms, median_amount, amount_count``.  The window is that of
    :func:`~.rolling.rolling_average`.  NaN amounts are left out; of two middle amounts the
    lower one is the median, and without any it is null.  Exact repeats of a transaction count once.

    Most users' rows fit in one task and are worked through there, after one shuffle.
    Those of users with over ``user_rows`` rows are spread (see :func:`_by_digits`).
    Needs the session's checkpoint folder.
    """
    tx = tx.select("seq", "user_id", "ts_ms", "amount")
    # At most one user for every ``user_rows`` rows.
    busy = tx.groupBy("user_id").count().where(F.col("count") > user_rows).select("user_id").checkpoint()
    # Users are dealt to about as many parts as a day has buckets, times eight.
    dealt = F.pmod(F.xxhash64("user_id"), F.lit(8 * max(1, MAX_BUCKET_MS // bucket_ms)))
    medians = (tx.join(F.broadcast(busy), "user_id", "left_anti").withColumn("part", dealt)
               .groupBy("part").applyInArrow(median_function(ttl_ms), MEDIANS_SCHEMA))
    if busy.isEmpty():
        return medians
    return medians.unionByName(_by_digits(distinct_transactions(tx.join(F.broadcast(busy), "user_id", "left_semi")), ttl_ms, bucket_ms))


def _by_digits(tx: DataFrame, ttl_ms: int, bucket_ms: int) -> DataFrame:
    """Trailing medians of users whose rows don't fit in one task.

    Amounts are ranked once.  Then every transaction looks for the rank of its median digit
    by digit, highest first: a sweep counts the window's ranks that share the digits found
    so far by their next digit.  Each sweep is spread over tasks by user, digits and time,
    so neither a busy user nor a long window meets in one task, and the number of sweeps
    grows with the logarithm of the rows.
    """
    rows = _ranked(tx.where(~F.isnan("amount")))
    levels = max(1, -(-rows.count().bit_length() // DIGIT_BITS))
    asked = tx.select("seq", "user_id", "ts_ms", F.lit(0).cast("long").alias("group"),
                      F.lit(None).cast("long").alias("place"), F.lit(None).cast("long").alias("amount_count"))
    for shift in range(DIGIT_BITS * (levels - 1), -1, -DIGIT_BITS):
        digit = F.shiftright("rank", shift).bitwiseAND(len(COUNTS) - 1)
        counted = _sweep(rows, asked, ttl_ms, F.shiftright("rank", shift + DIGIT_BITS),
                         {name: (digit == k).cast("long") for k, name in enumerate(COUNTS)}, bucket_ms)
        up_to = [sum((F.col(c) for c in COUNTS[1:k + 1]), F.col(COUNTS[0])) for k in range(len(COUNTS))]
        found = counted.select("seq", "user_id", "ts_ms", "group", F.array(*up_to).alias("up_to"),
                               F.coalesce("amount_count", up_to[-1]).alias("amount_count"), "place")
        found = found.withColumn("place", F.coalesce("place", F.floor((F.col("amount_count") + 1) / 2)))
        # Digits whose ranks all come before the median's place.
        below = F.filter("up_to", lambda count: count < F.col("place"))
        asked = found.select(
            "seq", "user_id", "ts_ms", (F.col("group") * len(COUNTS) + F.size(below)).alias("group"),
            (F.col("place") - F.coalesce(F.array_max(below), F.lit(0))).alias("place"), "amount_count").checkpoint()
    # One row has the rank that was found, so the sum is its amount.
    return _sweep(rows, asked, ttl_ms, F.col("rank"), {"amount": F.col("amount")}, bucket_ms).select(
        "seq", "user_id", "ts_ms", F.when(F.col("amount_count") > 0, F.col("amount")).alias("median_amount"), "amount_count")
