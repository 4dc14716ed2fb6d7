"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import shared_folder


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back.

    Cuts the lineage: what follows reads the table, whichever executors are
    lost meanwhile.  Each call writes a folder of its own.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_places(table: DataFrame) -> DataFrame:
    """``table`` with ``place``: its rows numbered from 0 in the order they were written in.

    A column ``place`` that it has already is replaced.
    ``table`` must come straight from a Parquet folder that Spark wrote.  There,
    the numbers in the file names follow the order, as do the rows of each file.
    """
    rows = table.select(
        F.struct(*(c for c in table.columns if c != "place")).alias("row"),
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index"),
    )
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    # File numbers beyond five digits make the name longer.
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "file").select("row.*", (F.col("start") + F.col("index")).alias("place"))
