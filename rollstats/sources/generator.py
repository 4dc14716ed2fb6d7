"""Reproducible synthetic transaction sources.

Every value is a hash draw of ``(seed, profile, field, row id)``, so the same
parameters give the same rows on any cluster and partitioning, profiles draw
independently, and generation is a pure projection of ``spark.range``: no
shuffle, no state, no driver loop over rows.

Timing: ``ts(id) = start + id * G + jitter(id)`` with ``jitter`` in
``[0, J]``, ``G = gap_min + J`` and ``J = (gap_max - 1 - gap_min) // 2``, so
each step lies in ``[gap_min, gap_max)`` and event times rise strictly.
Delivery: ``arrival(id)`` is the largest ``ts(k) + delay(k)`` over the rows
``k <= id`` that can still reach it, so arrival order is seq order while every
``arrival - ts`` stays in ``[delay_min, delay_max)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("profile", "num_users", "amount_min", "amount_max", "whole_amounts",
                   "gap_min_ms", "gap_max_ms", "delay_min_ms", "delay_max_ms")


def uniform(seed: int, profile: str, field: str, row_id: Column) -> Column:
    """A uniform draw in [0, 1) with 52 random bits, a pure function of its inputs."""
    h = F.xxhash64(F.lit(seed), F.lit(profile), F.lit(field), row_id)
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(float(2 ** 52))


def generate_profile(spark: SparkSession, p: dict, n: int, seed: int, start_ms: int) -> DataFrame:
    """``n`` transactions following one profile (a dict of profile columns)."""
    return profile_rows(spark.range(n).withColumnRenamed("id", "seq"), p, seed, start_ms)


def transaction_stream(spark: SparkSession, p: dict, rows_per_batch: int, seed: int,
                       start_ms: int) -> DataFrame:
    """An unbounded stream of the same transactions, ``rows_per_batch`` per
    micro-batch: the rate source's counter mapped through the profile."""
    counter = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
               .load().select(F.col("value").alias("seq")))
    return profile_rows(counter, p, seed, start_ms)


def live_stream(spark: SparkSession, p: dict, seed: int) -> DataFrame:
    """An unbounded stream of the profile's transactions as time passes.

    ``ts_ms`` is the time at which a row falls due, less the profile's smallest
    delay; steps are even, about the middle of the profile's gaps.
    """
    shortest, longest = int(p["gap_min_ms"]), int(p["gap_max_ms"])
    per_second = max(1, -(-2000 // max(shortest + longest, 1)))
    # The source ticks once a second at least, so longer gaps skip ticks.
    ticks = max(1, -(-shortest // 1000))
    counter = (spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
               .where(F.col("value") % ticks == 0)
               .select(F.floor(F.col("value") / ticks).alias("seq"), F.unix_millis("timestamp").alias("due_ms")))
    rows = profile_rows(counter, p, seed, 0, keep=("due_ms",))
    return rows.withColumns({
        "ts_ms": F.col("due_ms") - F.lit(int(p["delay_min_ms"])), "arrival_ms": F.col("due_ms")}).drop("due_ms")


def profile_rows(ids: DataFrame, p: dict, seed: int, start_ms: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map a ``seq`` column (0, 1, 2, ...) to the profile's transactions."""
    name = p["profile"]
    seq = F.col("seq")

    users = int(p["num_users"])
    user_no = (F.floor(uniform(seed, name, "user", seq) * F.lit(users)) + F.lit(1)).cast("long")
    user_id = F.concat(F.lit("user"), F.least(user_no, F.lit(users)).cast("string"))

    lo, hi = float(p["amount_min"]), float(p["amount_max"])
    u_amount = uniform(seed, name, "amount", seq)
    if p["whole_amounts"]:
        first = F.ceil(F.lit(lo))
        count = F.greatest(F.ceil(F.lit(hi)) - first, F.lit(1))
        amount = (first + F.floor(u_amount * count)).cast("double")
    else:
        raw = F.lit(lo) + u_amount * F.lit(hi - lo)
        amount = F.when(raw < F.lit(hi), raw).otherwise(F.lit(lo))

    gmin, gmax = int(p["gap_min_ms"]), int(p["gap_max_ms"])
    jitter_span = max((gmax - 1 - gmin) // 2, 0)
    step = gmin + jitter_span

    def ts_of(k: Column) -> Column:
        jitter = F.floor(uniform(seed, name, "jitter", k) * F.lit(jitter_span + 1)).cast("long")
        return F.lit(start_ms) + k * F.lit(step) + jitter

    dmin, dmax = int(p["delay_min_ms"]), int(p["delay_max_ms"])

    def delivered(k: Column) -> Column:
        if dmax <= dmin:
            return ts_of(k) + F.lit(dmin)
        delay = F.floor(uniform(seed, name, "delay", k) * F.lit(dmax - dmin)).cast("long")
        return ts_of(k) + F.lit(dmin) + delay

    # Rows further back than this cannot be delivered after row id.
    reach = max((dmax - 1 - dmin) // max(gmin, 1) + 1, 0) if dmax > dmin else 0
    if reach == 0:
        arrival = delivered(seq)
    else:
        arrival = F.aggregate(
            F.sequence(F.lit(0).cast("long"), F.least(F.lit(reach).cast("long"), seq)),
            delivered(seq),
            lambda acc, back: F.greatest(acc, delivered(seq - back)),
        )
    return ids.select(
        F.lit(name).alias("profile"), seq, user_id.alias("user_id"), amount.alias("amount"),
        ts_of(seq).alias("ts_ms"), arrival.cast("long").alias("arrival_ms"), *keep,
    )


def generate_from_profiles(spark: SparkSession, profiles: DataFrame, n: int, seed: int,
                           start_ms: int) -> DataFrame:
    """``n`` rows for every profile of a profiles table, unioned.

    The profiles table is a small parameter table, read into the driver.
    """
    rows = [r.asDict() for r in profiles.select(*PROFILE_COLUMNS).collect()]
    parts = [generate_profile(spark, p, n, seed, start_ms) for p in sorted(rows, key=lambda r: r["profile"])]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
