"""Per-micro-batch tables that make ``foreachBatch`` sinks exactly-once.

A ``foreachBatch`` function may run again for the same batch id after a
failure or restart.  Everything it writes therefore goes to a folder named by
the batch id, replaced as a whole, and anything carried from one batch to the
next is read from the previous batch id's folder.  A retried batch reads the
same input and carry and rewrites the same folders, so it leaves no duplicate
and loses nothing.  Every batch writes its carry, if only an empty one; a carry
that is missing is an error, never an empty start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Parts of a table that is kept by key; a batch rewrites those it changes.
BUCKETS = 64


class BatchLedger:
    """Tables under ``root``, each with a folder for every ``batch_id``."""

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int, fmt: str = "parquet") -> None:
        """Replace what table ``name`` holds for ``batch_id`` by ``df``."""
        df.write.mode("overwrite").format(fmt).save(f"{self.path(name)}/batch_id={batch_id}")

    def read_batch(self, spark: SparkSession, name: str, batch_id: int, schema) -> DataFrame | None:
        """What table ``name`` holds for ``batch_id``; None before the first batch."""
        if batch_id < 0:
            return None
        return spark.read.schema(schema).parquet(f"{self.path(name)}/batch_id={batch_id}")

    def read_all(self, spark: SparkSession, name: str, schema) -> DataFrame:
        """Every batch's rows of parquet table ``name`` (empty if none were written)."""
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            return spark.createDataFrame([], full)

    def upsert(self, rows: DataFrame, name: str, batch_id: int, key: str, newest: list[str]) -> None:
        """Merge ``rows`` into the table ``name``, which holds one row per ``key``.

        The row with the largest ``newest`` columns stays.  Only the buckets of
        keys that ``rows`` touch are written, as a new version beside the old one.
        """
        bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        stored = self.read_table(rows.sparkSession, name, rows.schema, batch_id, touched)
        others = [c for c in rows.columns if c != key]
        merged = stored.unionByName(rows).groupBy(key).agg(
            F.max_by(F.struct(*others), F.struct(*newest)).alias("r")).select(key, "r.*")
        self.write_buckets(merged.withColumn("bucket", bucket).repartition("bucket"), name, batch_id)

    def write_buckets(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write new versions of the buckets, named by column ``bucket``, that ``rows`` holds.

        Table ``<name>_versions`` notes them, so that nobody has to list all files
        of all versions to find the newest.
        """
        folder = f"{self.path(name)}/batch_id={batch_id}"
        rows.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        written = rows.sparkSession.read.schema("bucket long").parquet(folder).distinct()
        self.write(written.coalesce(1), f"{name}_versions", batch_id)

    def read_table(self, spark: SparkSession, name: str, schema, before: int | None = None,
                   buckets: list[int] | None = None) -> DataFrame:
        """A table kept in buckets, as ``upsert`` does: the newest version of each.

        ``before`` leaves out the versions from that batch on, ``buckets`` all
        other buckets.
        """
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        if before == 0:
            return spark.createDataFrame([], schema)
        versions = spark.read.schema("bucket long, batch_id long").parquet(self.path(f"{name}_versions"))
        if before is not None:
            versions = versions.where(F.col("batch_id") < before)
        if buckets is not None:
            versions = versions.where(F.col("bucket").isin(buckets))
        # One row per bucket comes to the driver.
        newest = versions.groupBy("bucket").agg(F.max("batch_id")).collect()
        paths = [f"{self.path(name)}/batch_id={batch}/bucket={bucket}" for bucket, batch in newest]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
