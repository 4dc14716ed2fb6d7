"""Event-time averages kept right while files land late and out of order.

The table is stored in stretches of event time.  A landing file recomputes the
stretches its rows fall into, and the next one where a window reaches over, and
writes these as new versions; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rolling import rolling_average
from ..operators.sweep import bucket_of
from ..sources.payments import is_valid
from .ledger import BatchLedger

STRETCH_MS = 900_000
STORED_SCHEMA = ("seq long, user_id string, ts_ms long, amount double, window_sum double, window_count long, "
                 "average_value double, file_no long, revised_file_no long")


def corrected_average_batches(ledger: BatchLedger, ttl_ms: int, stretch_ms: int = STRETCH_MS):
    """``foreachBatch`` function that adds landing files to table ``averages``.

    Every valid row counts, however late it lands: rows whose window it falls into
    are corrected, and ``revised_file_no`` names the last file that changed each row.
    Files carry ``file_no`` and a batch should hold few of them, as each is counted
    on its own.  A file that is applied again changes nothing.
    """
    if ttl_ms > stretch_ms:
        raise ValueError("a window must not be longer than a stretch of the table")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.where(is_valid()).select("seq", "user_id", "ts_ms", "amount", "file_no").dropDuplicates(["seq"]).persist()
        try:
            files = [row[0] for row in landed.select("file_no").distinct().collect()]
            reach = F.coalesce(F.try_add("ts_ms", F.lit(ttl_ms - 1)), F.col("ts_ms"))
            # One number for each stretch that the files touch.
            touched = [row[0] for row in landed.select(F.explode(F.array(
                bucket_of("ts_ms", stretch_ms), bucket_of(reach, stretch_ms)))).distinct().collect()]
            before = {number - 1 for number in touched}
            stored = ledger.read_table(spark, "averages", STORED_SCHEMA, batch_id, sorted({*touched, *before})).select(
                *landed.columns, "revised_file_no")
            new = landed.join(stored.select("seq"), "seq", "left_anti").withColumn("revised_file_no", F.col("file_no"))
            rows = stored.unionByName(new).withColumn("arrival_ms", F.col("ts_ms")).withColumns(
                {f"_of_{number}": (F.col("file_no") == number).cast("long") for number in files})
            windows = rolling_average(rows, ttl_ms, carry=("seq", "user_id", "ts_ms", "amount", "file_no", "revised_file_no"),
                                      also=[f"_of_{number}" for number in files])
            changed = F.greatest("revised_file_no", F.lit(None).cast("long"),
                                 *[F.when(F.col(f"_of_{number}") > 0, F.lit(number)) for number in files])
            corrected = (windows.withColumn("revised_file_no", changed).drop(*[f"_of_{number}" for number in files])
                         .withColumn("bucket", bucket_of("ts_ms", stretch_ms)).where(_among(F.col("bucket"), touched)))
            # Few files for each stretch: Spark parts only those that are large.
            ledger.write_buckets(corrected.hint("rebalance", F.col("bucket")), "averages", batch_id)
        finally:
            landed.unpersist()
    return run


def _among(value: Column, numbers: list[int]) -> Column:
    return value.isin(numbers) if numbers else F.lit(False)


def corrected_averages(ledger: BatchLedger, spark: SparkSession) -> DataFrame:
    """The table after the last batch."""
    return ledger.read_table(spark, "averages", STORED_SCHEMA).drop("amount")
