"""Running totals of signed deltas, split so that no key lands in one task.

Every trailing-window result in this package is a *sweep*: rows that enter a
window add their amount parts, rows that leave subtract them, and a row's
window is the running total of all deltas up to its own position.  That makes
the cost O(n log n) whatever the window length, where a sliding window frame
costs O(n x rows in window).

A plain ``Window.partitionBy(key).orderBy(pos)`` would put a hot key (one
user may hold a third of all rows) into a single task.  ``running_totals``
instead cuts every key's timeline into buckets of ``bucket_ms``:

1. per ``(key, bucket)`` totals by ``groupBy`` (map-side partial aggregation),
2. per key, the running total of *earlier* buckets (one row per bucket, so
   the window per key holds at most ``span / bucket_ms`` rows),
3. those offsets are unioned in front of each bucket's rows and one running
   sum over ``partitionBy(key, bucket)`` finishes the job.

Task size is then bounded by the rows of one key in one bucket, and the only
exchange over row-level data is the one that feeds the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width in ms.  One minute keeps a bucket of even a very hot
# key to a few million rows at 100 TB while the per-key offset table stays at
# ~50k rows per month of data.
DEFAULT_BUCKET_MS = 60_000
# Sizing from the input: rows one bucket task should hold at most, assuming
# the worst case that a single key holds every row within one day.
TARGET_ROWS_PER_BUCKET = 2_000_000
MIN_BUCKET_MS = 1_000
MAX_BUCKET_MS = 86_400_000

_BUCKET = "_bucket"
_IS_ROW = "_is_row"


def bucket_ms_for(rows: int) -> int:
    """Bucket width for an input of ``rows`` rows.

    If one key held all rows and they fell within one day, a bucket would
    hold at most ``TARGET_ROWS_PER_BUCKET`` of them.  Small inputs get day
    buckets (few offsets, one task per key and day); 100 TB gets one-second
    buckets.
    """
    if rows <= 0:
        return MAX_BUCKET_MS
    width = MAX_BUCKET_MS * TARGET_ROWS_PER_BUCKET // rows
    return int(min(MAX_BUCKET_MS, max(MIN_BUCKET_MS, width)))


def bucket_of(time_col: str | Column, bucket_ms: int) -> Column:
    """Bucket number of an epoch-ms time, rounding towards minus infinity."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.floor(t / F.lit(bucket_ms)).cast("long")


def by_bucket(rows: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """``rows`` shuffled by key and bucket, into ``tasks`` parts if given."""
    return rows.repartition(*([tasks] if tasks else []), *keys, _BUCKET)


def _in_buckets(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``values`` as running totals within each key and bucket."""
    within = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*[c for c in rows.columns if c not in values], *[F.sum(v).over(within).alias(v) for v in values])


def bucket_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket_ms: int = DEFAULT_BUCKET_MS,
    dedup: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """As ``running_totals``, but each bucket starts from zero.

    One exchange of the rows by ``(key, bucket)`` is all it takes.
    """
    rows = by_bucket(df.withColumn(_BUCKET, bucket_of(time_col, bucket_ms)), keys, tasks)
    return _in_buckets(rows.distinct() if dedup else rows, keys, [time_col, *order], values).drop(_BUCKET)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket_ms: int = DEFAULT_BUCKET_MS,
    dedup: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Replace ``values`` by their running totals per key in sort order.

    ``df`` holds one row per delta.  Rows are ordered within a key by
    ``(time_col, *order)``; each output row carries the sum of ``values`` over
    all rows of its key up to and including itself.  Ties in the order are
    broken arbitrarily, so callers give the order a unique tail where it
    matters.  All other columns pass through unchanged.

    Keys must not be null.  With ``dedup`` exact repeats of a row count once.  Repeats share their
    key and bucket, so they meet in the one exchange the sweep needs anyway
    and no separate deduplicating shuffle is required.  ``tasks`` is the number of
    parts that the rows are shuffled into, Spark's own number if it isn't given.

    Plan: one exchange of the rows by ``(key, bucket)``; running sums and
    bucket totals both come from that partitioning; the per-key offsets (one
    row per bucket) are shuffled on their own and joined back.
    """
    keys = list(keys)
    order = [time_col, *order]
    source = df.withColumn(_BUCKET, bucket_of(time_col, bucket_ms))
    rows = by_bucket(source, keys, tasks)
    if dedup:
        rows = rows.distinct()

    local = _in_buckets(rows, keys, order, values)

    # Without copies to drop, totals are combined before they are shuffled.
    totals = (rows if dedup else source).groupBy(*keys, _BUCKET).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias("_o_" + k) for k in keys], F.col(_BUCKET).alias("_o_b"),
                            *[F.sum(v).over(earlier).alias("_o_" + v) for v in values])

    cond = [local[_BUCKET] == offsets["_o_b"]] + [local[k] == offsets["_o_" + k] for k in keys]
    joined = local.join(offsets, cond, "left")
    return joined.select(
        *[c for c in local.columns if c not in values and c != _BUCKET],
        *[(F.col(v) + F.coalesce(F.col("_o_" + v), F.lit(0))).alias(v) for v in values],
    )
