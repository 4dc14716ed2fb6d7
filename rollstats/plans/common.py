"""Locating input tables and the shared output folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.sweep import bucket_ms_for
from ..sources.events import events_as_transactions
from ..sources.payments import TRANSACTION_COLUMNS, is_valid, read_payments, valid_transactions

# Rows of a table that one task of a sweep gets; each becomes three or four wide ones there.
ROWS_PER_TASK = 100_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def bucket_ms(spark: SparkSession, tables_dir: str, name: str = "payments") -> int:
    """Sweep bucket width sized to a table's row count (a metadata-only count)."""
    return bucket_ms_for(read_table(spark, tables_dir, name).count())


def task_count(spark: SparkSession, tables_dir: str, name: str = "payments") -> int | None:
    """Parts to shuffle a table's rows into, so that a task's memory stays the same however many there are.

    None where Spark's own number of parts is enough.
    """
    tasks = read_table(spark, tables_dir, name).count() // ROWS_PER_TASK
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments, one per seq."""
    return valid_transactions(read_payments(spark, table_path(tables_dir, "payments")))


def payments_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payments with redelivered copies still in, for the sweeps that
    drop copies inside their own exchange (``copies=True``)."""
    raw = read_payments(spark, table_path(tables_dir, "payments"))
    return raw.filter(is_valid()).select(*TRANSACTION_COLUMNS)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table as transactions."""
    return events_as_transactions(read_table(spark, tables_dir, "events"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs.

    It is the one that ``spark.checkpoint.dir`` names.  Jobs write their tables,
    stream checkpoints and carried state below it, so executors on any node can
    read them and a lost executor loses nothing.  Where it is unset, a session
    that runs in one process gets a new temporary folder; on a cluster that
    would be one machine's disk, so there it is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollstats-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's outputs; ``fresh`` gives a new one per run."""
    base = f"{shared_folder(spark)}/rollstats/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
