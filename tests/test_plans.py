"""Physical-plan properties that matter at scale, read from EXPLAIN FORMATTED."""

from __future__ import annotations

import pytest

from voltaic.plans import  remote

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


def test_series_linking_partitions_by_series_and_day(spark, sf001):
    text = plan_text(spark, remote.server_energy_kwh(spark, sf001))
    args = [ln for ln in text.splitlines() if "hashpartitioning(_series" in ln]
    assert any("_bucket" in ln for ln in args), args


def test_dimensions_are_broadcast_after_the_size_check(spark, sf001):
    text = plan_text(spark, remote.remote_cpu_busy(spark, sf001))
    assert "BroadcastHashJoin" in text
