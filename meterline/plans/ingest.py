"""Ingest jobs: read the drifting monthly files, clean, quarantine and profile them.

Every job here reads the raw trip files of a folder of input tables and
returns a lazy DataFrame; jobs that must persist a dataset write it under
the shared work folder, named after the input paths, and return it read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import catalog
from meterline.operators import cleaning
from meterline.schemas import RAW_TRIP_SCHEMA
from meterline.session import dataset_name, full_path, is_file, work_dir
from meterline.sources import trips as trip_files
from meterline.sources.landing import land_files
from meterline.sources.trips import write_partitions_dynamic

log = logging.getLogger("meterline")


def _dataset(spark: SparkSession, tables_dir: str) -> str:
    return dataset_name(spark, catalog.trip_paths(tables_dir))


def read_trip_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.raw_trips(spark, tables_dir)


def run_ingest(spark: SparkSession, trip_paths: list[str], clean_path: str) -> tuple[DataFrame, int, int]:
    """Clean every monthly file and replace the clean dataset at ``clean_path``.

    Row counts before and after cleaning are collected by observations on
    the write itself, so counting costs no extra pass over the data.
    """
    raw_obs, clean_obs = Observation("raw"), Observation("clean")
    raw = trip_files.read_trip_months(spark, trip_paths).observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    clean = cleaning.clean_trips(raw).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    clean.write.mode("overwrite").parquet(clean_path)
    raw_rows, clean_rows = raw_obs.get["rows"], clean_obs.get["rows"]
    log.info("ingest: %d rows read, %d rows kept, written to %s", raw_rows, clean_rows, clean_path)
    return spark.read.parquet(clean_path), raw_rows, clean_rows


def ingest_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = work_dir(spark, "clean_trips", _dataset(spark, tables_dir))
    df, _, _ = run_ingest(spark, catalog.trip_paths(tables_dir), target)
    return df


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the cleaning drops, with the rules they break, written to a quarantine area."""
    target = work_dir(spark, "quarantine", _dataset(spark, tables_dir))
    cleaning.rejected_trips(catalog.raw_trips(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rule_failure_counts(catalog.raw_trips(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_report(catalog.raw_trips(spark, tables_dir))


def charge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in trip totals that their listed charges don't explain, per monthly file and payment type."""
    schema = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("cbd_congestion_fee", T.DoubleType())])
    return cleaning.charge_audit(trip_files.read_trip_months(spark, catalog.trip_paths(tables_dir), schema))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.late_rows_report(catalog.raw_trips(spark, tables_dir))


def duplicate_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_trip_groups(catalog.clean_trip_rows(spark, tables_dir))


def filter_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_outliers(catalog.clean_trip_rows(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.column_profile(catalog.raw_trips(spark, tables_dir))


def code_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.code_value_counts(catalog.raw_trips(spark, tables_dir))


def with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pickup_year": F.year("tpep_pickup_datetime").cast("int"),
            "pickup_month": F.month("tpep_pickup_datetime").cast("int"),
        }
    )


def write_clean_by_month(clean: DataFrame, path: str) -> None:
    """Write clean trips partitioned by pickup year and month, replacing only those present."""
    write_partitions_dynamic(with_pickup_month(clean), path, ["pickup_year", "pickup_month"])


def write_clean_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = work_dir(spark, "clean_by_month", _dataset(spark, tables_dir))
    write_clean_by_month(catalog.clean_trip_rows(spark, tables_dir), target)
    return spark.read.parquet(target)


# Reference SQL for the jobs above (DuckDB dialect over the input tables).
_SQL = catalog.WAREHOUSE_SQL
_TRIP_COLUMNS_SQL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)


def _fails(test: str) -> str:
    return f"NOT coalesce({test}, false)"


# Each cleaning rule as a DuckDB predicate that is true when the row passes.
_RULES_SQL = [
    ("dropoff_after_pickup", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    ("passengers_positive", "passenger_count > 0"),
    ("distance_positive", f"trip_distance > 0 AND {catalog.not_nan_sql('trip_distance')}"),
    ("fare_positive", f"fare_amount > 0 AND {catalog.not_nan_sql('fare_amount')}"),
    ("total_positive", f"total_amount > 0 AND {catalog.not_nan_sql('total_amount')}"),
    ("pickup_zone_range", "PULocationID BETWEEN 1 AND 265"),
    ("dropoff_zone_range", "DOLocationID BETWEEN 1 AND 265"),
    ("vendor_known", "VendorID IN (1, 2, 6, 7)"),
    ("ratecode_known", "RatecodeID IN (1, 2, 3, 4, 5, 6, 99)"),
    ("payment_known", "payment_type BETWEEN 0 AND 6"),
]

READ_TRIP_MONTHS_SQL = _SQL + "SELECT * FROM raw"

INGEST_CLEAN_TRIPS_SQL = _SQL + "SELECT * FROM clean"

REJECTED_TRIPS_SQL = _SQL + """
, flagged AS (
  SELECT *, list_filter([""" + ", ".join(
    f"CASE WHEN {_fails(t)} THEN '{n}' END" for n, t in _RULES_SQL
) + """], lambda x: x IS NOT NULL) AS failed_rules FROM raw
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount, source_file, failed_rules
FROM flagged WHERE len(failed_rules) > 0
"""

RULE_FAILURE_COUNTS_SQL = _SQL + "\nUNION ALL ".join(
    f"SELECT '{n}' AS rule, count_if({_fails(t)}) AS failed_rows, count(*) AS raw_rows FROM raw"
    for n, t in _RULES_SQL
)

CLEANING_REPORT_SQL = _SQL + f"""
, per_file AS (
  SELECT r.source_file, count(*) AS raw_rows FROM raw r GROUP BY 1
), kept AS (
  SELECT source_file, count(*) AS clean_rows FROM clean GROUP BY 1
), uniq AS (
  SELECT source_file, count(*) AS distinct_clean_rows
  FROM (SELECT DISTINCT {_TRIP_COLUMNS_SQL}, source_file FROM clean) GROUP BY 1
)
SELECT p.source_file, p.raw_rows, coalesce(k.clean_rows, 0) AS clean_rows,
       coalesce(u.distinct_clean_rows, 0) AS distinct_clean_rows
FROM per_file p LEFT JOIN kept k USING (source_file) LEFT JOIN uniq u USING (source_file)
UNION ALL
SELECT 'ALL', (SELECT count(*) FROM raw), (SELECT count(*) FROM clean), (SELECT count(*) FROM fact)
"""

LATE_ROWS_REPORT_SQL = _SQL + """
, framed AS (
  SELECT source_file, tpep_pickup_datetime AS p,
         make_timestamp(CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS BIGINT),
                        CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS BIGINT), 1, 0, 0, 0) AS s
  FROM raw
)
SELECT source_file, count(*) AS rows,
       count_if(p >= s AND p < s + INTERVAL 1 MONTH) AS in_month_rows,
       count_if(p < s) AS earlier_rows, count_if(p >= s + INTERVAL 1 MONTH) AS later_rows,
       min(p) AS min_pickup, max(p) AS max_pickup
FROM framed GROUP BY 1
"""

_LISTED = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "fee", "cbd"]

CHARGE_AUDIT_SQL = f"""
WITH listed AS (
  SELECT source_file, payment_type, total_amount, {", ".join(_LISTED[:-2])}, Airport_fee AS fee, 0.0::DOUBLE AS cbd FROM trip_records
  UNION ALL
  SELECT source_file, payment_type, total_amount, {", ".join(_LISTED[:-2])}, airport_fee, cbd_congestion_fee FROM trip_records_v2
), gaps AS (
  SELECT source_file, payment_type,
         CASE WHEN {" AND ".join(f"isfinite(coalesce({c}, 0))" for c in _LISTED)} AND isfinite(total_amount)
              THEN total_amount - ({" + ".join(f"coalesce({c}, 0)" for c in _LISTED)}) END AS gap
  FROM listed
)
SELECT source_file, payment_type, count(*) AS trips, count(*) - count(gap) AS unknown,
       count_if(gap > 0.005 OR gap < -0.005) AS unexplained,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS missing_charges,
       coalesce(-sum(gap) FILTER (gap < -0.005), 0) AS excess_charges
FROM gaps GROUP BY 1, 2
"""

DUPLICATE_TRIP_GROUPS_SQL = _SQL + f"""
SELECT {_TRIP_COLUMNS_SQL}, count(*) AS copies, list_sort(list_distinct(list(source_file))) AS files
FROM clean GROUP BY ALL HAVING count(*) > 1
"""

FILTER_OUTLIERS_SQL = _SQL + f"""
SELECT * FROM clean
WHERE trip_distance > 0 AND trip_distance < 50 AND {catalog.not_nan_sql('trip_distance')}
  AND total_amount > 0 AND {catalog.not_nan_sql('total_amount')}
  AND tpep_dropoff_datetime > tpep_pickup_datetime AND PULocationID < 264 AND DOLocationID < 264
  AND fare_amount > 2.5 AND fare_amount < 150 AND {catalog.not_nan_sql('fare_amount')}
  AND passenger_count > 0 AND passenger_count < 7
"""

_RAW_COLUMNS = [*_TRIP_COLUMNS_SQL.split(", "), "source_file"]
_DOUBLE_COLUMNS = {
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
}

COLUMN_PROFILE_SQL = _SQL + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS null_count, "
    + (f"count_if({c} IS NOT NULL AND NOT {catalog.not_nan_sql(c)})" if c in _DOUBLE_COLUMNS else "CAST(0 AS BIGINT)")
    + " AS nan_count FROM raw"
    for c in _RAW_COLUMNS
)

CODE_VALUE_COUNTS_SQL = _SQL + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM raw GROUP BY 1, 2"
    for c in cleaning.CODE_COLUMNS
)

WRITE_CLEAN_PARTITIONED_SQL = _SQL + """
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM clean
"""


def land_month_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the trip feed files of ``tables_dir`` into the raw landing area, one outcome per file.

    A table that is a folder is landed file by file, under the same folder name.
    """
    target = full_path(spark, work_dir(spark, "landing", _dataset(spark, tables_dir)))
    rows = []
    for name in catalog.TRIP_TABLES:
        path = catalog.table_path(tables_dir, name)
        whole = is_file(spark, path)
        for source in trip_files.data_files(spark, path):
            file = f"{name}.parquet" if whole else f"{name}.parquet/{source.rsplit('/', 1)[-1]}"
            rows.append((file, source, f"{target}/{file}"))
    return land_files(spark.createDataFrame(rows, "file string, source string, target string"))
