"""Hourly pickup forecasts per zone from the same hours of the weeks before."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = 168
# Weeks to learn from, and how many more weeks the typical week of all zones counts for.
WEEKS = 4
TYPICAL_WEEKS = 4


def _counts(fact: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Trips per pickup zone and hour of the week; the first hour is that of ``start``."""
    pickup = F.col("tpep_pickup_datetime")
    inside = fact.where((pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz")))
    hour = F.timestamp_diff("HOUR", F.lit(start).cast("timestamp_ntz"), pickup) % HOURS
    return inside.groupBy(F.col("PULocationID").alias("location_id"), hour.cast("int").alias("hour")).agg(F.count("*").alias("n"))


def forecast_week(fact: DataFrame, zones: DataFrame, start: datetime) -> DataFrame:
    """Expected pickups for every zone of ``zones`` (``location_id``) and hour of the week from ``start``.

    Learned from the ``WEEKS`` weeks before ``start`` only. A zone's own count
    for the hour is averaged with what its weekly total gives when spread like
    the trips of all zones, which steadies quiet zones. Trips are counted per
    zone and hour first; all else runs on those few thousand rows.
    """
    hours = zones.select("location_id").distinct().select("location_id", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))
    past = _counts(fact, start - timedelta(weeks=WEEKS), start)
    grid = hours.join(past, ["location_id", "hour"], "left").na.fill(0, ["n"])
    # An hour's share of a week, over all zones: 168 rows.
    share = grid.groupBy("hour").agg(F.sum("n").alias("here"))
    share = share.select("hour", F.coalesce(F.try_divide("here", F.sum("here").over(Window.partitionBy())), F.lit(0.0)).alias("share"))
    typical = F.sum("n").over(Window.partitionBy("location_id")) / WEEKS * F.col("share")
    return grid.join(share, "hour").select(
        F.col("location_id").cast("int").alias("location_id"),
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        "hour", ((F.col("n") + TYPICAL_WEEKS * typical) / (WEEKS + TYPICAL_WEEKS)).alias("forecast"))


def forecast_zone_demand(fact: DataFrame, zones: DataFrame, coming: datetime) -> DataFrame:
    """Forecasts for the week from ``coming`` and for the week before it, there beside the trips that were made."""
    known = coming - timedelta(weeks=1)
    made = _counts(fact, known, coming)
    before = forecast_week(fact, zones, known).join(made, ["location_id", "hour"], "left").na.fill(0, ["n"])
    after = forecast_week(fact, zones, coming).withColumn("n", F.lit(None).cast("bigint"))
    return before.unionByName(after).select("location_id", "hour_start", F.col("n").alias("trips"), "forecast")
