"""Larger tables are shuffled into more parts."""

import pytest
from helpers import DATA_DIR

from rollstats.plans import common, events, payments


@pytest.mark.parametrize("query, table", [
    (payments.state_after_expiry, "payments"),
    (events.events_state_after_expiry, "events")])
def test_parts_grow_with_the_table(spark, monkeypatch, query, table):
    folder = str(DATA_DIR / "sf0.001")
    assert common.task_count(spark, folder, table) is None
    want = query(spark, folder).count()
    monkeypatch.setattr(common, "ROWS_PER_TASK", 50)
    tasks = common.task_count(spark, folder, table)
    assert tasks == spark.read.parquet(f"{folder}/{table}.parquet").count() // 50 > 8
    found = query(spark, folder)
    assert f", {tasks})" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == want
