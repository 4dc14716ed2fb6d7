"""Window sums equal the exact sum of the doubles in the window, rounded once."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from rollstats.functions.amounts import exact_sum_agg, finish_sum
from rollstats.operators.rolling import rolling_average

SPECS = "spec_id int, scope string, ttl_ms long, closed boolean, clock string"
TX = "seq long, user_id string, amount double, ts_ms long, arrival_ms long"


def transactions(spark, amounts, gap_ms=1000):
    rows = [(i, "u", a, i * gap_ms, i * gap_ms) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, TX)


def sums(df):
    return [r.window_sum for r in df.orderBy("seq").collect()]


def test_sums_of_groups_are_exact(spark):
    rng = random.Random(5)
    draws = [
        lambda: rng.uniform(1, 5), lambda: round(rng.uniform(-50, 500), 2), lambda: rng.uniform(1e15, 1e17),
        lambda: -rng.uniform(1e15, 1e17), lambda: rng.uniform(0, 1e-3), lambda: float(rng.randint(1, 4)),
        lambda: rng.uniform(1e20, 1e26),
    ]
    groups = {}
    for g in range(600):
        kinds = rng.sample(draws, rng.randint(1, 3))
        groups[g] = [rng.choice(kinds)() for _ in range(rng.randint(1, 40))]
    rows = [(g, a) for g, amounts in groups.items() for a in amounts]
    df = spark.createDataFrame(rows, "g int, amount double")
    got = df.groupBy("g").agg(*exact_sum_agg(F.col("amount"))).select("g", finish_sum().alias("s")).collect()
    assert {r.g: r.s for r in got} == {g: float(sum(map(Fraction, amounts))) for g, amounts in groups.items()}


def test_an_amount_alone_in_its_window_is_its_sum(spark):
    amounts = [2.4637123456789012, -2.4637123456789012, 3e-12, -3e-12, 5e-324, -1.7e308, 1e40, 1e22, 72057594037927936.0,
               0.1, -0.0, 2.0 ** 92, math.nextafter(2.0 ** 92, 0), 2.0 ** -65, 33554432.5]
    assert sums(rolling_average(transactions(spark, amounts), 1000)) == amounts


def test_a_huge_amount_stops_mattering_once_it_has_left(spark):
    assert sums(rolling_average(transactions(spark, [1e40, 1e22, 1e22, 0.1]), 2000)) == [1e40, 1e40, 2e22, 1e22]
    # Two overlap, so that their sum is rounded; nor may a sum beyond all doubles last.
    got = sums(rolling_average(transactions(spark, [1e30, 1.1e29, 2.0, 2.0, 1.7e308, 1.7e308, 3.0, 3.0, 3.0]), 3000))
    assert got[4:6] == [1.7e308, math.inf] and got[8] == 9.0
    got = sums(rolling_average(transactions(spark, [1e30, 1.1e29, 2.0, 2.0, 2.0]), 2000))
    assert got[0] == 1e30 and got[3:] == [4.0, 4.0]


def test_infinities_and_nan_count_while_they_are_in_the_window(spark):
    inf = math.inf
    got = sums(rolling_average(transactions(spark, [inf, 1.0, -inf, -inf, math.nan, 1.0, 2.0]), 2000))
    assert got[:4] == [inf, inf, -inf, -inf] and math.isnan(got[4]) and math.isnan(got[5]) and got[6] == 3.0
