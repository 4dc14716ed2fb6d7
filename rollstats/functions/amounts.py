"""Exact window sums over double amounts.

A trailing window sum must stay exact while rows enter and leave: a huge
amount (1e16) that has left the window must stop mattering, and a NaN must
poison only the windows that contain it.  Summing doubles and subtracting
them again drifts, so every amount is split into *parts* that add up exactly:

* ``d0`` to ``d4``  the amount's binary digits in groups of 26 bits, as whole
  numbers: ``amount = d0 * 2**-38 + d1 * 2**-12 + ... + d4 * 2**66 + rest``,
* ``rest``  what lies below 2**-39, as a double.  An amount of 0.001 or more
  leaves at most 25 bits there, so these too add up without rounding,
* ``huge`` / ``nhuge``  the sum of the amounts from 2**92 on, as a double, and
  their number.  These may be added with rounding, but once the last one has left
  the window nothing of them counts,
* ``n``     number of rows,
* ``nan``   number of NaN amounts,
* ``pinf`` / ``ninf`` number of +Infinity / -Infinity amounts.

Parts can be negated (a row leaving) and summed with ordinary ``sum``, so a
window sum is a difference of two running sums.  The digits are summed as long
integers, which neither round nor, below 2**37 rows, overflow.  ``finish_sum``
turns summed parts back into the double nearest to the exact sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT_BITS = 26
# Weight of each group of digits, as a power of two.
EXPONENTS = tuple(range(-38, 92, DIGIT_BITS))
DIGITS = tuple(f"d{i}" for i in range(len(EXPONENTS)))
# From here on an amount has no digits and is added as it is.
LIMIT = 2.0 ** (EXPONENTS[-1] + DIGIT_BITS)

PARTS = (*DIGITS, "rest", "huge", "nhuge", "n", "nan", "pinf", "ninf")
DOUBLES = ("rest", "huge")


def amount_parts(amount: Column, sign: int = 1, present: Column | None = None) -> list[Column]:
    """Parts of one amount, multiplied by ``sign`` (+1 enters, -1 leaves).

    ``present`` (boolean column) zeroes every part where it is false, for rows
    that carry a position in the sweep but no amount.
    """
    infinity = F.lit(float("inf"))
    finite = ~F.isnan(amount) & (F.abs(amount) != infinity)
    huge = finite & (F.abs(amount) >= F.lit(LIMIT))
    a = F.when(finite & ~huge, amount).otherwise(F.lit(0.0))
    # The amount in units of each weight; scaling by powers of two is exact.
    units = [F.rint(a * F.lit(2.0 ** -e)) for e in EXPONENTS]
    above = [u * F.lit(2.0 ** DIGIT_BITS) for u in units[1:]]
    digits = [u - higher for u, higher in zip(units, above)] + [units[-1]]
    rest = a - units[0] * F.lit(2.0 ** EXPONENTS[0])
    cols = [
        *[d.cast("long") for d in digits], rest, F.when(huge, amount).otherwise(F.lit(0.0)), huge.cast("long"),
        F.lit(1).cast("long"), F.isnan(amount).cast("long"),
        (amount == infinity).cast("long"), (amount == -infinity).cast("long"),
    ]
    if sign != 1:
        cols = [F.negate(c) for c in cols]
    if present is not None:
        cols = [F.when(present, c).otherwise(zero) for c, zero in zip(cols, zero_parts())]
    return [c.alias(name) for name, c in zip(PARTS, cols)]


def zero_parts() -> list[Column]:
    """Parts of a row that holds no amount (a marker or query row)."""
    return [(F.lit(0.0) if p in DOUBLES else F.lit(0).cast("long")).alias(p) for p in PARTS]


def without_amount(amount: Column) -> dict[str, Column]:
    """Summed parts less those of one ``amount`` among them."""
    return {name: F.col(name) - part for name, part in zip(PARTS, amount_parts(amount))}


def finish_sum() -> Column:
    """The window sum as a double from summed parts.

    NaN if the window holds a NaN or both infinities, an infinity if it holds
    only that one, otherwise the exact sum, rounded once.  With amounts from 2**92
    on, which may have been rounded before, it is close to that.
    """
    base, half = 2 ** DIGIT_BITS, 2 ** (DIGIT_BITS - 1)
    # Carry what exceeds a group of digits into the next, lowest first.
    carry, digits = F.lit(0).cast("long"), []
    for name in DIGITS[:-1]:
        group = F.col(name) + carry
        carry = F.shiftright(group + F.lit(half), DIGIT_BITS)
        digits.append(group - carry * F.lit(base))
    digits.append(F.col(DIGITS[-1]) + carry)
    digits = [d.cast("double") * F.lit(2.0 ** e) for d, e in zip(digits, EXPONENTS)]
    # Two groups fill a double exactly.
    low, middle, high = digits[0] + digits[1], digits[2] + digits[3], digits[4]
    # Keep what each addition rounds away, and add it last.
    upper = high + middle
    total = upper + low
    lost = ((high - upper) + middle) + ((upper - total) + low)
    # Added rather than chosen, so that Spark computes what the terms share once.
    special = (
        F.when((F.col("nan") > 0) | ((F.col("pinf") > 0) & (F.col("ninf") > 0)), F.lit(float("nan")))
        .when(F.col("pinf") > 0, F.lit(float("inf")))
        .when(F.col("ninf") > 0, F.lit(float("-inf")))
        .otherwise(F.lit(0.0)))
    huge = F.when(F.col("nhuge") > 0, F.col("huge")).otherwise(F.lit(0.0))
    return total + (lost + F.col("rest")) + huge + special


def exact_sum_agg(amount: Column) -> list[Column]:
    """Aggregate expressions producing summed parts of ``amount`` in a groupBy."""
    return [F.sum(c).alias(name) for c, name in zip(amount_parts(amount), PARTS)]


def average(window_sum: Column, window_count: Column) -> Column:
    """``window_sum / window_count``, null for an empty window."""
    return F.when(window_count > 0, window_sum / window_count.cast("double"))
