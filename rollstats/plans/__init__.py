"""Ready-made jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``payments.parquet``, ``payment_feed.parquet``, ``events.parquet`` and the
small control tables) and returns the job's result as a DataFrame.  Jobs that
write tables put them under the session's checkpoint folder
(``spark.checkpoint.dir``), the shared location the cluster names.
"""
