"""Refresh a warehouse from the monthly files of a source: land, clean, load, check, publish."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.hashing import content_key
from meterline.operators.cleaning import clean_trips
from meterline.operators.warehouse import FACT_FIELDS, build_dim_time, dim_location_rows, fact_type_columns, warehouse_tables
from meterline.plans.builds import publish_build
from meterline.schemas import RAW_TRIP_SCHEMA, SOURCE_FILE, TRIP_COLUMNS
from meterline.session import full_path, is_file, path_exists
from meterline.sources.landing import land_files, month_manifest
from meterline.sources.trips import data_files, read_trip_months
from meterline.sources.zones import read_zone_lookup


def _landed(spark: SparkSession, manifest: list, folder: str) -> dict[str, bool]:
    """Copy the files of ``manifest`` and tell for each month whether it arrived whole.

    A month that is a folder is copied file by file. One without any file is
    asked for all the same, so that the outcome tells why it is missing.
    """
    copies = []
    for month in manifest:
        if path_exists(spark, month.source) and not is_file(spark, month.source):
            copies += [(month.file, part, f"{month.target}/{part.rsplit('/', 1)[-1]}") for part in data_files(spark, month.source)]
        else:
            copies.append((month.file, month.source, month.target))
    land_files(spark.createDataFrame(copies, "file string, source string, target string")).write.parquet(folder)
    whole = spark.read.parquet(folder).groupBy("file").agg(F.every(F.col("status") == "landed").alias("whole"))
    return {r.file: r.whole for r in whole.collect()}


def refresh_months(spark: SparkSession, source: str, zone_list: str, first_month: str, last_month: str, root: str,
                   prefix: str = "taxi_trips") -> DataFrame:
    """Replace the warehouse at ``root`` by one of the months from ``first_month`` to ``last_month`` (YYYY-MM).

    Monthly files ``<prefix>_YYYY-MM.parquet`` are copied from the folder
    ``source``; ``zone_list`` is the zone list as CSV. A file that cannot be
    copied is left out and doesn't stop the others. The clean trips, the fact
    and all dimensions come into service together, and only if every key and
    reference holds. Returns one row per month asked for: ``source_file``,
    ``status`` ('landed' or 'failed'), ``raw_rows``, ``clean_rows`` and
    ``new_trips``, the distinct clean trips that no earlier one of these months
    holds; the counts of failed months are null.
    """
    run = f"{full_path(spark, root)}/runs/{uuid.uuid4().hex}"
    manifest = month_manifest(spark, prefix, first_month, last_month, full_path(spark, source), f"{run}/raw").orderBy("file").collect()
    arrived = _landed(spark, manifest, f"{run}/landing")
    landed = [m.target for m in manifest if arrived[m.file]]
    raw = read_trip_months(spark, landed) if landed else spark.createDataFrame([], RAW_TRIP_SCHEMA)

    clean_trips(raw).write.parquet(f"{run}/clean_trips")
    clean = spark.read.parquet(f"{run}/clean_trips")
    # Each trip once, with the earliest file that holds it.
    trips = clean.select(SOURCE_FILE, *fact_type_columns()).groupBy(*TRIP_COLUMNS).agg(F.min(SOURCE_FILE).alias("first_file"))
    trips.select(content_key(FACT_FIELDS).alias("id"), *TRIP_COLUMNS, "first_file").write.parquet(f"{run}/fact_trips")
    fact = spark.read.parquet(f"{run}/fact_trips")
    tables = warehouse_tables(fact, build_dim_time(fact), dim_location_rows(read_zone_lookup(spark, zone_list)))
    verdict = publish_build(spark, root, tables | {"fact": f"{run}/fact_trips", "clean_trips": f"{run}/clean_trips"})
    if not verdict.accepted:
        raise RuntimeError(f"the refreshed warehouse has faults: { {check: n for check, n in verdict.faults.items() if n} }")

    asked = spark.createDataFrame([(m.file, "landed" if arrived[m.file] else "failed") for m in manifest], f"{SOURCE_FILE} string, status string")
    counts = [raw.groupBy(SOURCE_FILE).agg(F.count("*").alias("raw_rows")), clean.groupBy(SOURCE_FILE).agg(F.count("*").alias("clean_rows")),
              fact.groupBy(F.col("first_file").alias(SOURCE_FILE)).agg(F.count("*").alias("new_trips"))]
    for count in counts:
        asked = asked.join(count, SOURCE_FILE, "left")
    known = lambda c: F.when(F.col("status") == "landed", F.coalesce(c, F.lit(0))).alias(c)
    return asked.select(SOURCE_FILE, "status", known("raw_rows"), known("clean_rows"), known("new_trips"))
