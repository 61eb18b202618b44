import os

import pytest

from meterline.plans import dashboard
from compare import assert_same_rows
from conftest import data_root

REPORTS = [
    "kpi_summary",
    "trips_by_hour",
    "revenue_by_hour",
    "revenue_per_minute_by_hour",
    "revenue_by_weekday",
    "borough_metrics",
    "zone_metrics",
    "zone_map_values",
    "metric_by_rate_code",
    "metric_by_vendor",
    "metric_by_payment",
    "measure_correlation",
    "net_revenue",
    "amount_histogram",
    "amount_density",
    "top_zones_by_revenue",
    "avg_revenue_by_borough",
    "avg_tip_by_borough",
    "trips_by_payment",
    "avg_tip_by_payment",
    "borough_flows",
    "trips_by_rate_code",
    "feature_correlation",
    "zone_hour_demand",
    "borough_flow_matrix",
]


def test_implausible_trips_match_reference_sql(spark, sf001):
    for tables in (sf001, os.path.join(data_root(), "sf0.1")):
        df = dashboard.implausible_trips(spark, tables).drop("id")
        assert_same_rows(df, dashboard.IMPLAUSIBLE_TRIPS_SQL, tables)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, sf001, name):
    df = getattr(dashboard, name)(spark, sf001)
    assert_same_rows(df, getattr(dashboard, f"{name.upper()}_SQL"), sf001)


def test_refresh_stores_the_same_results_as_the_reports(spark, sf001):
    stored = {r.result: r for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    assert len(stored) == 13
    for name in ("borough_metrics", "zone_metrics", "zone_map_values", "kpi_summary"):
        assert_same_rows(spark.read.parquet(stored[name].path), getattr(dashboard, f"{name.upper()}_SQL"), sf001)
        assert stored[name].rows == spark.read.parquet(stored[name].path).count()
