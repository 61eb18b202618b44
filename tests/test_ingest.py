import pytest

from compare import assert_same_rows
from meterline.plans import ingest, warehouse

INGEST_JOBS = [
    "read_trip_months",
    "ingest_clean_trips",
    "rejected_trips",
    "rule_failure_counts",
    "cleaning_report",
    "late_rows_report",
    "charge_audit",
    "duplicate_trip_groups",
    "filter_outliers",
    "column_profile",
    "code_value_counts",
    "write_clean_partitioned",
]

WAREHOUSE_JOBS = ["build_dim_time", "dim_location_rows", "trips_by_month", "audit_foreign_keys"]


@pytest.mark.parametrize("name", INGEST_JOBS)
def test_ingest_job_matches_reference_sql(spark, sf001, name):
    df = getattr(ingest, name)(spark, sf001)
    assert_same_rows(df, getattr(ingest, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_warehouse_job_matches_reference_sql(spark, sf001, name):
    df = getattr(warehouse, name)(spark, sf001)
    assert_same_rows(df, getattr(warehouse, f"{name.upper()}_SQL"), sf001)


def test_primary_key_audit_is_empty_on_built_warehouse(spark, sf001):
    assert warehouse.audit_primary_keys(spark, sf001).count() == 0
