"""Incremental monthly load: add only files not loaded before, safely across stops.

State lives in one folder:

- ``loaded_files``: one row per loaded monthly file with the batch that
  loaded it. Appending these rows is the commit point of a batch.
- ``fact_trips/batch_id=<n>/pickup_month=<YYYY-MM>`` and
  ``dim_time/batch_id=<n>``: rows a batch added.

A run picks the files absent from the log, cleans and types their rows,
removes trips already committed (by content key, so a trip re-sent in a later
file is added once), writes them under the next batch number, and then logs
the files. Readers only see batches named in the log, so a run stopped before
its commit leaves nothing visible, and the rerun rewrites that same batch
folder. After all files are loaded, in any order and over any number of
runs, the fact holds the same rows and keys as a full load.

The check against committed trips joins on (pickup month, key). A trip's
pickup month is part of its content, so a re-sent trip always meets its
earlier copy there; the committed side is pruned to the partitions of the
months the new rows fall in (a few month names, listed first), so a run
reads those months instead of the whole history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import catalog
from meterline.operators.cleaning import clean_trips
from meterline.operators.warehouse import FACT_COLUMNS, build_dim_time, build_fact
from meterline.schemas import FACT_SCHEMA, SOURCE_FILE
from meterline.session import dataset_name, path_exists, work_dir
from meterline.sources.trips import read_trip_months

log = logging.getLogger("meterline")


def _pickup_month():
    return F.date_format("tpep_pickup_datetime", "yyyy-MM")


def _log_path(state: str) -> str:
    return f"{state}/loaded_files"


def loaded_files(spark: SparkSession, state: str) -> DataFrame:
    path = _log_path(state)
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{SOURCE_FILE} string, batch_id int")
    return spark.read.parquet(path)


def committed_batches(spark: SparkSession, state: str) -> list[int]:
    return sorted({r["batch_id"] for r in loaded_files(spark, state).select("batch_id").distinct().collect()})


def _committed(spark: SparkSession, state: str, table: str, columns: list[str]) -> DataFrame | None:
    batches = committed_batches(spark, state)
    if not batches or not path_exists(spark, f"{state}/{table}"):
        return None
    stored = spark.read.option("basePath", f"{state}/{table}").parquet(f"{state}/{table}")
    return stored.where(F.col("batch_id").isin(batches)).select(*columns)


def committed_fact(spark: SparkSession, state: str) -> DataFrame | None:
    return _committed(spark, state, "fact_trips", FACT_COLUMNS)


def committed_dim_time(spark: SparkSession, state: str) -> DataFrame | None:
    return _committed(spark, state, "dim_time", ["full_datetime", "hour", "day", "month", "year", "quarter"])


def pending_files(spark: SparkSession, raw: DataFrame, state: str) -> list[str]:
    """Monthly files present in the input but absent from the log (names only)."""
    seen = loaded_files(spark, state).select(SOURCE_FILE)
    names = raw.select(SOURCE_FILE).distinct().join(seen, SOURCE_FILE, "left_anti")
    return sorted(r[SOURCE_FILE] for r in names.collect())


def load_batch(spark: SparkSession, raw: DataFrame, files: list[str], state: str) -> int:
    """Load ``files`` as one batch; returns the number of new trips."""
    batches = committed_batches(spark, state)
    batch_id = (max(batches) + 1) if batches else 0
    clean = clean_trips(raw.where(F.col(SOURCE_FILE).isin(files)))
    new = build_fact(clean).withColumn("pickup_month", _pickup_month())
    existing = _committed(spark, state, "fact_trips", ["pickup_month", "id"])
    if existing is not None:
        months = [r[0] for r in clean.select(_pickup_month()).distinct().collect()]
        existing = existing.where(F.col("pickup_month").isin(months))
        new = new.join(existing, ["pickup_month", "id"], "left_anti")
    fact_dir = f"{state}/fact_trips/batch_id={batch_id}"
    new.write.mode("overwrite").partitionBy("pickup_month").parquet(fact_dir)
    added = spark.read.parquet(fact_dir).select(*FACT_COLUMNS)
    instants = build_dim_time(added)
    known = committed_dim_time(spark, state)
    if known is not None:
        instants = instants.join(known.select("full_datetime"), "full_datetime", "left_anti")
    instants.write.mode("overwrite").parquet(f"{state}/dim_time/batch_id={batch_id}")
    entries = spark.createDataFrame([(f, batch_id) for f in files], f"{SOURCE_FILE} string, batch_id int")
    entries.coalesce(1).write.mode("append").parquet(_log_path(state))
    count = added.count()
    log.info("incremental load: batch %d, %d files, %d new trips", batch_id, len(files), count)
    return count


def load_new_months(
    spark: SparkSession, trip_paths: list[str], state: str, files_per_run: int | None = None
) -> list[str]:
    """One run: load up to ``files_per_run`` pending files (all if None); returns the files loaded."""
    raw = read_trip_months(spark, trip_paths)
    pending = pending_files(spark, raw, state)
    chosen = pending if files_per_run is None else pending[:files_per_run]
    if chosen:
        load_batch(spark, raw, chosen, state)
    return chosen


def incremental_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run: load every monthly file not loaded before; return the fact.

    Rerunning adds nothing; files arriving later are picked up by the next run.
    """
    state = work_dir(spark, "incremental", dataset_name(spark, catalog.trip_paths(tables_dir)))
    load_new_months(spark, catalog.trip_paths(tables_dir), state)
    fact = committed_fact(spark, state)
    if fact is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return fact
