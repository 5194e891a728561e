"""Raw tables are dealt out by their rows, so that tasks stay small as tables grow."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from voltaic.plans import remote
from voltaic.sources.spread import spread

EXPORTS = "line_id long, site_id string, polled_at timestamp, selector string, line string"


def shares(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_large_row_group_is_dealt_over_many_tasks(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(3000).select("id", F.concat(F.lit("line "), "id").alias("line")).coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    dealt = spread(stored, rows_per_task=50)
    assert dealt.rdd.getNumPartitions() == 60
    assert max(shares(dealt)) < 150
    assert dealt.exceptAll(stored).isEmpty() and dealt.count() == 3000


def test_row_groups_fewer_than_splits_are_dealt_out(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("line")).coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        assert max(shares(spread(stored, rows_per_task=400_000))) < 400_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rows_are_kept_by_condition(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(100).write.parquet(path)
    assert spread(spark.read.parquet(path), where=F.col("id") < 7).count() == 7


def test_sorted_shares_follow_the_number_of_exports(spark, tmp_path, monkeypatch):
    # Invented exports of one server.
    now = datetime.datetime(2026, 3, 20)
    line = '{"metric":{"__name__":"node_disk_read_bytes_total","instance":"a","device":"sda"},"values":[%d],"timestamps":[%d]}'
    rows = [(i, "s", now, "disk", line % (i, 1_774_000_000_000 + i * 60_000)) for i in range(300)]
    spark.createDataFrame(rows, EXPORTS).write.parquet(f"{tmp_path}/export_lines.parquet")
    spark.createDataFrame([("s", "UTC")], "site_id string, store_time_zone string").write.parquet(f"{tmp_path}/sites.parquet")
    monkeypatch.setattr(remote, "EXPORTS_PER_SORT", 5)
    samples = remote.export_samples(spark, str(tmp_path)).withColumn("instance", F.col("tags")["instance"])
    dealt = remote.by_series(spark, str(tmp_path), samples, ["instance"])
    assert dealt.rdd.getNumPartitions() == 60
    assert remote.disk_bytes_interval_totals(spark, str(tmp_path)).count() == 299
