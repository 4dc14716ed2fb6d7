"""Laws of the synthetic transaction generator."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rollstats.sources.generator import generate_from_profiles

PROFILES = [  # profile, users, amount range, whole, gap range, delay range
    ("whole", 3, 1.0, 5.0, True, 1000, 2000, 0, 0),
    ("real", 1, 1.0, 5.0, False, 100, 500, 100, 500),
    ("burst", 50, 1.0, 500.0, False, 10, 200, 0, 50),
    ("wide", 10000, 1.0, 5.0, True, 1, 10, 0, 0),
]
COLUMNS = ("profile string, num_users int, amount_min double, amount_max double, whole_amounts boolean, "
           "gap_min_ms int, gap_max_ms int, delay_min_ms int, delay_max_ms int")
START = 1_772_409_600_000


def profiles(spark, rows=PROFILES):
    return spark.createDataFrame(rows, COLUMNS)


def test_ranges_and_order(spark):
    df = generate_from_profiles(spark, profiles(spark), 5000, 7, START)
    assert df.count() == 20000
    p = {r[0]: r for r in PROFILES}
    w = Window.partitionBy("profile").orderBy("seq")
    checked = df.select(
        "*",
        (F.col("ts_ms") - F.lag("ts_ms").over(w)).alias("gap"),
        (F.col("arrival_ms") - F.lag("arrival_ms").over(w)).alias("arrival_step"),
        F.regexp_extract("user_id", r"^user(\d+)$", 1).cast("int").alias("user_no"),
    ).collect()
    for r in checked:
        _, users, lo, hi, whole, gmin, gmax, dmin, dmax = p[r.profile]
        assert 1 <= r.user_no <= users
        assert lo <= r.amount < hi
        if whole:
            assert r.amount == int(r.amount)
        if r.gap is None:
            assert START <= r.ts_ms < START + gmax
        else:
            assert gmin <= r.gap < gmax
            assert r.arrival_step >= 0
        delay = r.arrival_ms - r.ts_ms
        assert (delay == 0) if dmax == dmin == 0 else (dmin <= delay < dmax)
    real = [r.amount for r in checked if r.profile == "real"]
    assert sum(1 for a in real if a != int(a)) > 0.99 * len(real)


def test_reproducible_under_any_partitioning(spark):
    a = generate_from_profiles(spark, profiles(spark), 3000, 7, START)
    b = generate_from_profiles(spark, profiles(spark).repartition(3), 3000, 7, START).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profiles_draw_independently(spark):
    both = generate_from_profiles(spark, profiles(spark, PROFILES[:2]), 2000, 7, START)
    alone = generate_from_profiles(spark, profiles(spark, PROFILES[:1]), 2000, 7, START)
    assert alone.exceptAll(both.filter("profile = 'whole'")).count() == 0


def test_users_spread_evenly(spark):
    df = generate_from_profiles(spark, profiles(spark, PROFILES[:1]), 9000, 7, START)
    counts = [r["count"] for r in df.groupBy("user_id").count().collect()]
    assert len(counts) == 3 and min(counts) > 2700


def test_stream_source_equals_batch(spark, scratch):
    from rollstats.sources.generator import generate_profile, transaction_stream
    p = dict(zip(["profile", "num_users", "amount_min", "amount_max", "whole_amounts", "gap_min_ms",
                  "gap_max_ms", "delay_min_ms", "delay_max_ms"], PROFILES[2]))
    q = (transaction_stream(spark, p, 500, 7, START).writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").start())
    import time
    try:
        deadline = time.time() + 120
        while time.time() < deadline and sum(p["numInputRows"] for p in q.recentProgress) < 1500:
            time.sleep(0.5)
    finally:
        q.stop()
    got = spark.read.parquet(f"{scratch}/out")
    n = got.count()
    want = generate_profile(spark, p, n, 7, START)
    assert n >= 1500 and n % 500 == 0 and got.exceptAll(want).count() == 0
