"""Shared test helpers."""

import os
from pathlib import Path

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])

TX_SCHEMA = "seq long, user_id string, amount double, ts_ms long, arrival_ms long"


def tx_frame(spark, rows):
    """Transactions from tuples (seq, user_id, amount, ts_ms[, arrival_ms])."""
    full = [r if len(r) == 5 else (*r, r[3]) for r in rows]
    return spark.createDataFrame(full, TX_SCHEMA)


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}
