"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group's order is cut into so many stretches, summed independently.
STRETCHES = 4096


def hash_stretch(key: Column) -> Column:
    """The stretch of a row when a group is ordered by ``xxhash64(key)``."""
    return F.shiftright(F.xxhash64(key), 52) + F.lit(STRETCHES // 2)


def running_total(
    df: DataFrame, group: Sequence[str], stretch: Column, order: Sequence[Column | str], value: str
) -> DataFrame:
    """``df`` with ``before``, the sum of ``value`` over the group's earlier rows,
    and ``group_total``.

    ``stretch`` must not fall as ``order`` rises.  Rows are summed within
    (group, stretch); one row per stretch then carries what lies before it, so
    a group that holds a third of all rows still spreads over many tasks.
    Group columns must not be null.
    """
    rows = df.withColumn("_stretch", stretch)
    totals = rows.groupBy(*group, "_stretch").agg(F.sum(value).alias("_sum"))
    by_group = Window.partitionBy(*group)
    earlier = by_group.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group,
        "_stretch",
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_sum").over(by_group).alias("group_total"),
    )
    inside = Window.partitionBy(*group, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(offsets, [*group, "_stretch"])
        .withColumn("before", F.col("_offset") + F.sum(value).over(inside) - F.col(value))
        .drop("_stretch", "_offset")
    )
