"""Averages corrected by late files: hand-worked rows, and files applied again."""

from pyspark.sql import functions as F

from rollstats.streaming.corrections import corrected_average_batches, corrected_averages
from rollstats.streaming.ledger import BatchLedger

# Made-up landings: seq 3 lands two files late, at the edge of a stretch; seq 5 lacks its user.
LANDED = [
    (1, "a", 1.0, 895_000, 1), (2, "a", 2.0, 903_000, 1), (4, "b", 8.0, 903_000, 2), (5, None, 1.0, 903_000, 2),
    (3, "a", 4.0, 899_999, 3), (6, "a", 16.0, 912_000, 3),
]


def applied(spark, folder, batches):
    rows = spark.createDataFrame(LANDED, "seq long, user_id string, amount double, ts_ms long, file_no long")
    ledger = BatchLedger(str(folder))
    step = corrected_average_batches(ledger, 9000)
    seen = []
    for number, files in enumerate(batches):
        step(rows.where(F.col("file_no").isin(files)), number)
        seen.append(sorted((r.seq, r.window_sum, r.window_count, r.file_no, r.revised_file_no)
                           for r in corrected_averages(ledger, spark).collect()))
    return seen


def test_late_rows_correct_stored_averages(spark, tmp_path):
    first, second, third, again, older = applied(spark, tmp_path, [[1], [2], [3], [3], [1, 2]])
    assert first == [(1, 1.0, 1, 1, 1), (2, 3.0, 2, 1, 1)]
    assert second == [*first, (4, 8.0, 1, 2, 2)]
    assert third == [(1, 1.0, 1, 1, 1), (2, 7.0, 3, 1, 3), (3, 5.0, 2, 3, 3), (4, 8.0, 1, 2, 2), (6, 16.0, 1, 3, 3)]
    assert again == older == third


def test_files_may_share_a_batch(spark, tmp_path):
    apart, together = applied(spark, tmp_path / "one", [[1], [2], [3]])[-1], applied(spark, tmp_path / "two", [[], [1, 2, 3]])
    assert together == [[], apart]


def test_each_batch_notes_the_stretches_it_wrote(spark, tmp_path):
    applied(spark, tmp_path, [[1], [2], [3]])
    versions = spark.read.parquet(f"{tmp_path}/averages_versions")
    assert sorted(tuple(r) for r in versions.select("batch_id", "bucket").collect()) == [(0, 0), (0, 1), (1, 1), (2, 0), (2, 1)]
