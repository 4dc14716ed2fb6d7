"""Printed record lines and reading them back."""

import math
import random
import struct
from decimal import Decimal

import pytest


def jvm_double_text(x: float) -> str:
    """Expected rendering: shortest round-trip digits in the JVM's layout."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(digits) + exp  # position of the decimal point in ds
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            body = "0." + "0" * -point + ds
        elif point >= len(ds):
            body = ds + "0" * (point - len(ds)) + ".0"
        else:
            body = ds[:point] + "." + ds[point:]
    else:
        body = ds[0] + "." + (ds[1:] or "0") + "E" + str(point - 1)
    return ("-" if sign else "") + body


VALUES = [3.0, 2.4637, 1e16, 1e7, 9999999.999, 0.001, 0.00025, 2.5e-4, -1.25e7, 1e23, 2e-3,
          5e-324, 1.7976931348623157e308, 0.1 + 0.2, 100.0, 123456.789, -0.0, 0.0,
          float("nan"), float("inf"), float("-inf"), 4.390384160705179, 1.0884053421407622]


# Lines below are made up for the test, including the malformed ones.
GOOD = {
    "Transaction(userId=user1, amount=3.0, timestamp=2500)": ("user1", 3.0, 2500),
    "Transaction: Transaction(userId=user1, amount=1.0E16, timestamp=-5)": ("user1", 1e16, -5),
    " \tTransaction(userId=usér5, amount=-2.5E-4, timestamp=+7)\t ": ("usér5", -2.5e-4, 7),
    "Transaction(userId= user1042 , amount=NaN, timestamp=1)": (" user1042 ", math.nan, 1),
    "Transaction(userId=USER1, amount=-Infinity, timestamp=9223372036854775807)":
        ("USER1", -math.inf, 9223372036854775807),
}
BAD = [
    "", "   ", "[w01] emitter resumed", "Trans", "Transaction(userId=null, amount=1.0, timestamp=1)",
    "Transaction(userId=, amount=1.0, timestamp=1)", "Transaction(userId=u, amount=, timestamp=1)",
    "Transaction(userId=u, amount=abc, timestamp=1)", "Transaction(userId=u, amount=1.0, timestamp=)",
    "Transaction(userId=u, amount=1.0, timestamp=9223372036854775808)",
    "Transaction: Transaction: Transaction(userId=u, amount=1.0, timestamp=1)",
    "Transaction(userId=a,b, amount=1.0, timestamp=1)", "Transaction(userId=u, amount=1.0, timestamp=1)x",
    "Transaction(userId=u, amount=1.0, timestamp=1)\n", "Transaction(userId=u, amount=1e5, timestamp=1)",
    "x" * 6000,
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_format_queries_match_python_rendering(spark, tables):
    import pandas as pd
    from helpers import DATA_DIR
    from rollstats.plans.payments import format_transactions, format_user_averages, payments
    from rollstats.plans.payments import rolling
    folder = str(DATA_DIR / tables)
    tx = payments(spark, folder).toPandas()
    want = {r.seq: f"Transaction(userId={r.user_id}, amount={jvm_double_text(r.amount)}, timestamp={r.ts_ms})"
            for r in tx.itertuples()}
    got = {r.seq: r.line for r in format_transactions(spark, folder).collect()}
    assert got == want
    avgs = rolling.rolling_average_by_arrival(payments(spark, folder), 9000).toPandas()
    want = {r.seq: f"UserAverage(userId={r.user_id}, averageValue={jvm_double_text(r.average_value)})"
            for r in avgs.itertuples()}
    got = {r.seq: r.line for r in format_user_averages(spark, folder).collect()}
    assert got == want
    assert len(pd.Series(list(got))) == len(avgs)
