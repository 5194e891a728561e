"""Path-level readers agree with the jobs that use them."""

from __future__ import annotations

from voltaic.plans import containers, facility, lines, remote
from voltaic.sources import readers


def test_readers_match_loaders(spark, sf001):
    def t(name):
        return f"{sf001}/{name}.parquet"

    assert readers.read_line_protocol(spark, t("agent_lines")).rows.count() == lines.load_line_protocol(spark, sf001).count()
    assert (readers.read_series_export(spark, t("export_lines"), t("sites")).rows.count()
            == remote.load_series_export(spark, sf001).count())
    assert (readers.read_metric_scrapes(spark, t("metric_scrapes"), t("agents")).rows.count()
            == containers.load_metric_scrapes(spark, sf001).count())
    assert readers.read_facility_items(spark, t("facility_polls")).rows.count() == facility.load_facility_items(spark, sf001).count()
    assert readers.read_grid_history(spark, t("grid_responses")).rows.count() == facility.load_grid_history(spark, sf001).count()
    assert readers.read_pod_labels(spark, t("container_listings")).count() == containers.load_pod_labels(spark, sf001).count()
    assert readers.read_server_map(spark, t("server_maps")).rows.count() == remote.load_server_map(spark, sf001).count()
    carbon = readers.read_grid_history(spark, t("grid_responses"), "carbon-intensity").rows
    assert {r.field for r in carbon.select("field").distinct().collect()} <= {"grid_emission_factor_grams"}
