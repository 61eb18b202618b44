"""Streaming jobs over a folder of input tables.

Streams, checkpoints and outputs live under the shared work folder, named after
the input paths; calling a job again resumes from its checkpoint and adds
nothing that was already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import catalog
from meterline.schemas import FACT_SCHEMA
from meterline.session import dataset_name, is_file, work_dir
from meterline.streaming import trips


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    base = work_dir(spark, "stream", dataset_name(spark, catalog.trip_paths(tables_dir)))
    # A table may be one file of the folder or a folder of files.
    feeds = [(tables_dir, f"{name}.parquet") if is_file(spark, path) else (path, "*")
             for name, path in zip(catalog.TRIP_TABLES, catalog.trip_paths(tables_dir), strict=True)]
    trips.run_trip_ingest(spark, feeds, base, f"{base}/checkpoint")
    return base


def stream_ingest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = trips.streamed_fact(spark, _ingest(spark, tables_dir))
    return fact if fact is not None else spark.createDataFrame([], FACT_SCHEMA)


def stream_hourly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = trips.running_hourly_trip_counts(spark, _ingest(spark, tables_dir))
    if result is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, trips bigint, revenue double")
    return result


def stream_zone_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = trips.running_zone_day_revenue(spark, _ingest(spark, tables_dir))
    if result is None:
        return spark.createDataFrame([], "PULocationID int, pickup_date date, trips bigint, revenue double, tips double")
    return result


# Reference SQL for the final state of the running aggregates (DuckDB dialect).
STREAM_HOURLY_TRIP_COUNTS_SQL = catalog.WAREHOUSE_SQL + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS trips, sum(total_amount) AS revenue
FROM fact GROUP BY 1
"""

STREAM_ZONE_DAY_REVENUE_SQL = catalog.WAREHOUSE_SQL + """
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM fact GROUP BY 1, 2
"""
