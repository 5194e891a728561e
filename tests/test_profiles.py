"""Whole-deployment profiles are the union of their jobs, stamped with identity."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from voltaic.plans import containers, facility, host, profiles, remote


def test_host_profile_is_union_of_jobs(spark, sf001):
    out = profiles.host_profile(spark, sf001)
    jobs = [host.host_power_and_fans, host.host_cpu_power, host.host_gpu, host.host_cpu_busy, host.host_network,
            host.host_disk, containers.container_cpu_busy, facility.facility_power, facility.grid_carbon]
    assert out.count() == sum(j(spark, sf001).count() for j in jobs)
    server = out.filter(F.col("measurement") == "server")
    assert server.filter(F.col("tags")["server_id"].isNull()).count() == 0
    assert server.filter(F.col("tags")["facility_id"].isNull()).count() == 0


def test_remote_profile_stamps_site_tags(spark, sf001):
    out = profiles.remote_profile(spark, sf001)
    jobs = [remote.remote_power_and_fans, remote.remote_cpu_busy, remote.remote_network, remote.remote_disk]
    assert out.count() == sum(j(spark, sf001).count() for j in jobs)
    assert out.filter(F.col("tags")["country_code"].isNull() | F.col("tags")["server_id"].isNull()).count() == 0


def test_profile_delivery_covers_every_sample(spark, sf001):
    out = profiles.host_profile(spark, sf001)
    batches = profiles.deliver_profile(out, tempfile.mkdtemp(prefix="profile-store-")).collect()
    assert all(1 <= b.points <= 1000 for b in batches)
    assert sum(b.points for b in batches) == out.filter(F.col("tags")["facility_id"].isNotNull()).count()
