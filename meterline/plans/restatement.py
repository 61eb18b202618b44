"""A warehouse that follows its monthly files, also when one is published again with corrections.

For every file the distinct clean trips it holds are kept. A trip belongs to
the fact as long as any file holds it. When files arrive or are replaced, only
their own trips are compared with what they held before; of all other files only
the trip keys of the same pickup months are read. The fact is stored by pickup month
and the calendar by month, so only months with a change are written again. All
of it comes into service as one release.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.hashing import content_key
from meterline.operators.warehouse import FACT_COLUMNS, FACT_FIELDS, build_dim_time, fact_type_columns
from meterline.releases import Release, current_release, publish
from meterline.schemas import DIM_TIME_SCHEMA, FACT_SCHEMA, SOURCE_FILE, TRIP_COLUMNS
from meterline.session import path_exists

log = logging.getLogger("meterline")

_MONTH = "pickup_month"
_HELD_SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields), f"{_MONTH} int"])


def _month_of(instant: str) -> Column:
    """Year and month as one number, such as 202510."""
    return (F.year(instant) * 100 + F.month(instant)).cast("int")


def _distinct(df: DataFrame, column: str) -> list[int]:
    """The few different months of a table."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def _written(spark: SparkSession, folder: str, column: str, months: list[int]) -> dict[str, str]:
    """Folders of the months that have rows."""
    paths = {str(m): f"{folder}/{column}={m}" for m in months}
    return {month: path for month, path in paths.items() if path_exists(spark, path)}


def trips_by_file(clean: DataFrame, files: list[str]) -> DataFrame:
    """The distinct trips of each listed file, with their keys and the file's place in the list."""
    place = F.array_position(F.array(*[F.lit(f) for f in files]), F.col(SOURCE_FILE)) - 1
    own = clean.where(F.col(SOURCE_FILE).isin(files)).withColumn("file", place.cast("int"))
    typed = own.select("file", *fact_type_columns()).dropDuplicates(["file", *TRIP_COLUMNS])
    return typed.select("file", content_key(FACT_FIELDS).alias("id"), *TRIP_COLUMNS, _month_of("tpep_pickup_datetime").alias(_MONTH))


def changed_trips(before: DataFrame, after: DataFrame, others: DataFrame, repeats: bool = True) -> DataFrame:
    """Trips that only one of ``before`` and ``after`` holds and none of ``others``: 'removed' or 'added' as ``change``.

    Each of the three may hold a trip several times; every trip is listed once.
    Without ``repeats``, ``before`` and ``after`` hold each trip once, which
    saves sorting whole trips by key.
    """
    def only(one: DataFrame, other: DataFrame, change: str) -> DataFrame:
        left = one.join(other.select("id"), "id", "left_anti").join(others.select("id"), "id", "left_anti")
        return (left.dropDuplicates(["id"]) if repeats else left).select(F.lit(change).alias("change"), *FACT_COLUMNS, _MONTH)

    return only(before, after, "removed").unionByName(only(after, before, "added"))


def replace_files(spark: SparkSession, root: str, clean: DataFrame, files: list[str]) -> DataFrame:
    """Bring the warehouse at ``root`` in line with what the monthly ``files`` hold now.

    ``clean`` has the clean trips of these files (``source_file`` tells them
    apart; rows of other files are ignored). A file not seen before is added,
    one that has no clean trip any more gives up those it had. Returns the
    trips that the fact lost and gained: ``change``, the key and the trip's
    nineteen columns. Applying the same files again changes nothing.
    """
    was = current_release(spark, root)
    run = f"{root}/data/{uuid.uuid4().hex}"
    trips_by_file(clean, files).sortWithinPartitions("file", _MONTH).write.option("compression", "zstd").partitionBy("file").parquet(f"{run}/held")
    paths = {name: f"{run}/held/file={i}" for i, name in enumerate(files)}
    held = {name: path for name, path in paths.items() if path_exists(spark, path)}
    now = Release(tables={"held": held})

    before, after = was.read(spark, "held", _HELD_SCHEMA, set(files)), now.read(spark, "held", _HELD_SCHEMA)
    others = was.read(spark, "held", _HELD_SCHEMA, set(was.parts("held")) - set(files)).select("id", _MONTH)
    if was.number:
        # Within a file trips lie by month, so a filter on months skips nearly all of the other files.
        others = others.where(F.col(_MONTH).isin(_distinct(before.select(_MONTH).union(after.select(_MONTH)), _MONTH)))
    changed_trips(before, after, others, repeats=len(set(files)) > 1).write.option("compression", "zstd").parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")

    months = _distinct(changes, _MONTH)
    gone, come = (changes.where(F.col("change") == c) for c in ("removed", "added"))
    stay = was.read(spark, "fact_trips", FACT_SCHEMA, {str(m) for m in months}).join(gone.select("id"), "id", "left_anti")
    fact = stay.select(*FACT_COLUMNS).unionByName(come.select(*FACT_COLUMNS)).withColumn(_MONTH, _month_of("tpep_pickup_datetime"))
    fact.write.option("compression", "zstd").partitionBy(_MONTH).parquet(f"{run}/fact_trips")
    kept = {m: path for m, path in was.parts("fact_trips").items() if int(m) not in months}
    fact_parts = kept | _written(spark, f"{run}/fact_trips", _MONTH, months)

    instants = changes.select(F.explode(F.array("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("t"))
    times = _distinct(instants.select(_month_of("t").alias("m")), "m")
    whole = Release(tables={"fact_trips": fact_parts}).read(spark, "fact_trips", FACT_SCHEMA)
    calendar = build_dim_time(_touching(whole, times) if was.number else whole)
    calendar = calendar.withColumn("time_month", _month_of("full_datetime")).where(F.col("time_month").isin(times))
    calendar.write.partitionBy("time_month").parquet(f"{run}/dim_time")
    kept = {m: path for m, path in was.parts("dim_time").items() if int(m) not in times}
    time_parts = kept | _written(spark, f"{run}/dim_time", "time_month", times)

    held = {name: path for name, path in was.parts("held").items() if name not in files} | held
    release = publish(spark, root, {"held": held, "fact_trips": fact_parts, "dim_time": time_parts}, was)
    log.info("release %d: %d files replaced, %d months of trips written", release.number, len(files), len(months))
    return changes.drop(_MONTH)


def _touching(fact: DataFrame, months: list[int]) -> DataFrame:
    """Trips that begin or end in one of ``months``, by ranges that reach the Parquet scan."""
    inside = F.lit(False)
    for month in months:
        first = F.make_timestamp_ntz(F.lit(month // 100), F.lit(month % 100), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        following = F.make_timestamp_ntz(F.lit(month // 100 + month % 100 // 12), F.lit(month % 100 % 12 + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        for instant in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            inside = inside | ((F.col(instant) >= first) & (F.col(instant) < following))
    return fact.where(inside)


def restated_fact(spark: SparkSession, root: str) -> DataFrame:
    return current_release(spark, root).read(spark, "fact_trips", FACT_SCHEMA).select(*FACT_COLUMNS)


def restated_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return current_release(spark, root).read(spark, "dim_time", DIM_TIME_SCHEMA)
