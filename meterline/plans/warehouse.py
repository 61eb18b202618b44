"""Warehouse jobs: load, calendar, locations, key audits and calendar reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import catalog
from meterline.operators import reports, warehouse


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the clean trips, remove exact repeats, key them, replace fact and calendar."""
    loaded = catalog.write_warehouse(spark, catalog.trip_paths(tables_dir), catalog.warehouse_root(spark, tables_dir))
    _ = loaded.dim_time  # reading the calendar writes it
    return loaded.fact


def build_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.warehouse(spark, tables_dir).dim_time


def dim_location_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.dim_location(spark, tables_dir)


def audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = catalog.warehouse(spark, tables_dir)
    tables = warehouse.warehouse_tables(wh.fact, wh.dim_time, catalog.dim_location(spark, tables_dir))
    return warehouse.audit_primary_keys(warehouse.warehouse_keys(tables))


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = catalog.warehouse(spark, tables_dir)
    tables = warehouse.warehouse_tables(wh.fact, wh.dim_time, catalog.dim_location(spark, tables_dir))
    return warehouse.audit_foreign_keys(warehouse.warehouse_references(tables))


def trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trips_by_month(catalog.fact(spark, tables_dir))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_fare_quantiles(catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_routes(
        catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir)
    )


# Reference SQL for the jobs above (DuckDB dialect over the input tables).
_SQL = catalog.WAREHOUSE_SQL

BUILD_DIM_TIME_SQL = _SQL + """
, instants AS (
  SELECT tpep_pickup_datetime AS t FROM fact UNION SELECT tpep_dropoff_datetime FROM fact
)
SELECT t AS full_datetime, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(quarter(t) AS INTEGER) AS quarter
FROM instants WHERE t IS NOT NULL
"""

DIM_LOCATION_ROWS_SQL = _SQL + "SELECT * FROM dim_location"

TRIPS_BY_MONTH_SQL = _SQL + """
, dim_time AS (
  SELECT DISTINCT t AS full_datetime, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
         CAST(quarter(t) AS INTEGER) AS quarter
  FROM (SELECT tpep_pickup_datetime AS t FROM fact UNION SELECT tpep_dropoff_datetime FROM fact)
)
SELECT d.year, d.quarter, d.month, count(*) AS trips, sum(f.total_amount) AS revenue,
       avg(f.trip_distance) AS avg_distance
FROM fact f JOIN dim_time d ON f.tpep_pickup_datetime = d.full_datetime
GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

AUDIT_FOREIGN_KEYS_SQL = _SQL + """
, dim_time AS (SELECT tpep_pickup_datetime AS t FROM fact UNION SELECT tpep_dropoff_datetime FROM fact)
SELECT 'fact.VendorID' AS reference, CAST(VendorID AS VARCHAR) AS child_value, count(*) AS rows
FROM fact WHERE VendorID IS NOT NULL AND VendorID NOT IN (SELECT vendorID FROM vendor) GROUP BY 1, 2
UNION ALL SELECT 'fact.RatecodeID', CAST(RatecodeID AS VARCHAR), count(*) FROM fact
  WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (SELECT RatecodeID FROM dim_ratecode) GROUP BY 1, 2
UNION ALL SELECT 'fact.payment_type', CAST(payment_type AS VARCHAR), count(*) FROM fact
  WHERE payment_type IS NOT NULL AND payment_type NOT IN (SELECT payment_id FROM dim_payment) GROUP BY 1, 2
UNION ALL SELECT 'fact.PULocationID', CAST(PULocationID AS VARCHAR), count(*) FROM fact
  WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT location_id FROM dim_location) GROUP BY 1, 2
UNION ALL SELECT 'fact.DOLocationID', CAST(DOLocationID AS VARCHAR), count(*) FROM fact
  WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT location_id FROM dim_location) GROUP BY 1, 2
UNION ALL SELECT 'fact.pickup', CAST(tpep_pickup_datetime AS VARCHAR), count(*) FROM fact
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime NOT IN (SELECT t FROM dim_time) GROUP BY 1, 2
UNION ALL SELECT 'fact.dropoff', CAST(tpep_dropoff_datetime AS VARCHAR), count(*) FROM fact
  WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime NOT IN (SELECT t FROM dim_time) GROUP BY 1, 2
UNION ALL SELECT 'dim_location.borough_id', CAST(borough_id AS VARCHAR), count(*) FROM dim_location
  WHERE borough_id IS NOT NULL AND borough_id NOT IN (SELECT borough_id FROM dim_borough) GROUP BY 1, 2
"""
