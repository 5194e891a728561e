"""Container scrape jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.reference_sql import reference_sql
from voltaic.plans import containers

WITH_SQL = ["container_cpu_busy", "lookup_pod_labels", "load_pod_labels"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sf01(spark, sf01, name):
    got = getattr(containers, name)(spark, sf01)
    ref = duck(sf01).execute(reference_sql(name)).fetchdf()
    assert_same_rows(got, ref)


def test_pod_rows_are_busy_rows_with_known_pods(spark, sf001):
    busy = containers.container_cpu_busy(spark, sf001)
    by_pod = containers.container_cpu_by_pod(spark, sf001)
    pods = {r.pod_id: r.labels for r in containers.load_pod_labels(spark, sf001).collect()}
    rows = by_pod.collect()
    assert rows, "expected samples of known pods"
    busy_keys = {(r.server_id, r.id, r.cpu, r.ts_ns) for r in busy.collect()}
    for r in rows:
        assert (r.server_id, r.id, r.cpu, r.ts_ns) in busy_keys
        assert r.pod_id in pods
        for k, v in pods[r.pod_id].items():
            assert r.labels[k] == v
