"""Jobs over a busy feed that lands as many small files, out of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rolling
from ..sources.payments import TRANSACTION_COLUMNS, is_valid
from ..streaming.corrections import corrected_average_batches, corrected_averages
from ..streaming.ledger import BatchLedger
from .common import bucket_ms, job_folder, read_table

TTL_MS = 9_000
# Landing files that are applied together.
FILES_AT_ONCE = 6


def hot_user_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's average over the open 9 s arrival-clock window, one user holding a third of the rows.

    The feed has no redelivered copies, so none are looked for.
    """
    landed = read_table(spark, tables_dir, "payment_landings").where(is_valid()).select(*TRANSACTION_COLUMNS)
    return rolling.rolling_average_by_arrival(landed, TTL_MS,
                                              bucket_ms=bucket_ms(spark, tables_dir, "payment_landings"))


def corrected_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's open 9 s event-time averages, corrected by late rows as the landing files are applied."""
    landed = read_table(spark, tables_dir, "payment_landings")
    # One number for each file.
    files = sorted(row[0] for row in landed.select("file_no").distinct().collect())
    ledger = BatchLedger(f"{job_folder(spark, 'corrected_averages', fresh=True)}/out")
    step = corrected_average_batches(ledger, TTL_MS)
    for number, start in enumerate(range(0, len(files), FILES_AT_ONCE)):
        some = files[start:start + FILES_AT_ONCE]
        step(landed.where(F.col("file_no").between(some[0], some[-1])), number)
    return corrected_averages(ledger, spark)
