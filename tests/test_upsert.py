"""Latest-value tables across repeated and interrupted batches."""

from __future__ import annotations

from voltaic.streaming.upsert import merge_latest, read_current


def merge(spark, target, batch, rows):
    merge_latest(spark.createDataFrame(rows, "k string, ts long, v double"), batch, target, ["k"], ["ts"], ["v"])


def table(spark, target):
    return sorted((r.k, r.ts, r.v) for r in read_current(spark, target).collect())


def test_batches_may_repeat(spark, tmp_path):
    target = str(tmp_path / "latest")
    assert read_current(spark, target) is None
    merge(spark, target, 0, [("a", 5, 1.0), ("b", 5, 2.0)])
    for _ in range(2):
        merge(spark, target, 1, [("a", 4, 9.0), ("b", 6, 3.0), ("c", 1, 4.0)])
        assert table(spark, target) == [("a", 5, 1.0), ("b", 6, 3.0), ("c", 1, 4.0)]


def test_unfinished_version_is_not_current(spark, tmp_path):
    target = str(tmp_path / "latest")
    merge(spark, target, 0, [("a", 5, 1.0)])
    # What a crash leaves behind: a written version that was never listed.
    spark.createDataFrame([("x", 1, 1.0)], "k string, ts long, v double").write.parquet(f"{target}/v=1")
    assert table(spark, target) == [("a", 5, 1.0)]
    merge(spark, target, 1, [("b", 1, 2.0)])
    assert table(spark, target) == [("a", 5, 1.0), ("b", 1, 2.0)]
