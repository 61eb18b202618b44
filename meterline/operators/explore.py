"""Exploration and profiling reports over the warehouse."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.stats import correlation_matrix
from meterline.functions.timecols import weekday_name
from meterline.operators.warehouse import (
    PAYMENT_MEMBERS,
    RATECODE_MEMBERS,
    VENDOR_MEMBERS,
    dim_payment,
    dim_ratecode,
)

HISTOGRAM_BINS = 50
AMOUNT_CEILING = 1000.0
DENSITY_POINTS = 200


def amount_values(fact: DataFrame, ceiling: float = AMOUNT_CEILING) -> DataFrame:
    """Non-null, non-NaN totals below ``ceiling``, as column ``x``."""
    x = F.col("total_amount")
    return fact.where(x.isNotNull() & ~F.isnan(x) & (x < ceiling)).select(x.alias("x"))


def amount_histogram(fact: DataFrame, bins: int = HISTOGRAM_BINS, ceiling: float = AMOUNT_CEILING) -> DataFrame:
    """Equal-width bins of totals; the maximum lands in the last bin.

    Bounds come from one global aggregate (a single row, cross-joined as a
    broadcast), so binning and counting run in one more pass with partial
    aggregation.
    """
    values = amount_values(fact, ceiling)
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        "lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("width")
    )
    framed = values.crossJoin(F.broadcast(bounds))
    raw_bin = F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1
    bin_no = F.when(F.col("width") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = framed.groupBy(bin_no.alias("bin"), "lo", "width").agg(F.count(F.lit(1)).alias("trips"))
    start = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    return counted.select(
        "bin", start.alias("bin_start"), (start + F.col("width")).alias("bin_end"), "trips"
    ).orderBy("bin")


def amount_density(fact: DataFrame, points: int = DENSITY_POINTS, ceiling: float = AMOUNT_CEILING) -> DataFrame:
    """Gaussian kernel density of totals on an evenly spaced grid (Scott's bandwidth).

    Values are first counted per distinct amount (money has few distinct
    values), so the kernel sum costs distinct values x grid points, not rows
    x grid points. The grid has a fixed number of rows and is broadcast.
    """
    spark = fact.sparkSession
    values = amount_values(fact, ceiling)
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    ).select("n", "lo", "hi", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    stats = stats.where((F.col("n") >= 2) & (F.col("h") > 0))
    grid = (
        spark.range(points)
        .select(F.col("id").cast("int").alias("point"))
        .crossJoin(stats)
        .select(
            "point",
            "n",
            "h",
            (
                F.col("lo")
                - 3 * F.col("h")
                + F.col("point") * (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(float(points - 1))
            ).alias("amount"),
        )
    )
    weights = values.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    kernel = F.col("w") * F.exp(-F.pow(F.col("amount") - F.col("x"), 2) / (2 * F.col("h") * F.col("h")))
    return (
        weights.crossJoin(F.broadcast(grid))
        .groupBy("point", "amount", "n", "h")
        .agg(F.sum(kernel).alias("k"))
        .select("point", "amount", (F.col("k") / norm).alias("density"))
        .orderBy("point")
    )


def top_zones_by_revenue(fact: DataFrame, dim_location: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pickup zone names with the largest summed total (ids sharing a name merge)."""
    per_zone = fact.groupBy(F.col("PULocationID").alias("location_id")).agg(F.sum("total_amount").alias("s"))
    named = per_zone.join(dim_location.select("location_id", "zone_name"), "location_id", "inner")
    by_name = named.groupBy("zone_name").agg(F.sum("s").alias("total_revenue"))
    order = Window.orderBy(F.desc_nulls_last("total_revenue"), "zone_name")
    return (
        by_name.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "zone_name", "total_revenue")
        .orderBy("rank")
    )


def _pickup_borough_partials(fact: DataFrame, zones: DataFrame) -> DataFrame:
    per_zone = fact.groupBy(F.col("PULocationID").alias("location_id")).agg(
        F.count("total_amount").alias("n_total"),
        F.sum("total_amount").alias("s_total"),
        F.count("tip_amount").alias("n_tip"),
        F.sum("tip_amount").alias("s_tip"),
    )
    joined = per_zone.join(zones.select("location_id", "borough_name"), "location_id", "inner")
    return joined.groupBy("borough_name").agg(*[F.sum(c).alias(c) for c in ("n_total", "s_total", "n_tip", "s_tip")])


def avg_revenue_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        _pickup_borough_partials(fact, zones)
        .select("borough_name", F.try_divide("s_total", "n_total").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), "borough_name")
    )


def avg_tip_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        _pickup_borough_partials(fact, zones)
        .select("borough_name", F.try_divide("s_tip", "n_tip").alias("tips"))
        .orderBy(F.desc_nulls_last("tips"), "borough_name")
    )


def _by_payment(fact: DataFrame) -> DataFrame:
    per_code = fact.groupBy(F.col("payment_type").alias("payment_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.count("tip_amount").alias("n_tip"), F.sum("tip_amount").alias("s_tip")
    )
    return per_code.join(dim_payment(fact.sparkSession), "payment_id", "inner")


def trips_by_payment(fact: DataFrame) -> DataFrame:
    return (
        _by_payment(fact)
        .groupBy("payment_type")
        .agg(F.sum("trips").cast("bigint").alias("total_trips"))
        .orderBy(F.desc("total_trips"), "payment_type")
    )


def avg_tip_by_payment(fact: DataFrame) -> DataFrame:
    return (
        _by_payment(fact)
        .groupBy("payment_type")
        .agg(F.try_divide(F.sum("s_tip"), F.sum("n_tip")).alias("tips"))
        .orderBy(F.desc_nulls_last("tips"), "payment_type")
    )


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and dropoff boroughs; zone pairs are counted before any join."""
    pairs = fact.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    names = zones.select("location_id", "borough_name")
    origin = names.select(F.col("location_id").alias("PULocationID"), F.col("borough_name").alias("origin"))
    destination = names.select(
        F.col("location_id").alias("DOLocationID"), F.col("borough_name").alias("destination")
    )
    return (
        pairs.join(origin, "PULocationID", "inner")
        .join(destination, "DOLocationID", "inner")
        .groupBy("origin", "destination")
        .agg(F.sum("n").cast("bigint").alias("trip_count"))
        .orderBy(F.desc("trip_count"), "origin", "destination")
    )


def borough_flow_matrix(flows: DataFrame, boroughs: list[str]) -> DataFrame:
    """Origin x destination pivot of ``borough_flows``, gaps filled with 0."""
    return flows.groupBy("origin").pivot("destination", boroughs).agg(F.sum("trip_count")).fillna(0)


def trips_by_rate_code(fact: DataFrame) -> DataFrame:
    per_code = fact.groupBy(F.col("RatecodeID")).agg(F.count(F.lit(1)).alias("tot"))
    return (
        per_code.join(dim_ratecode(fact.sparkSession).select("RatecodeID"), "RatecodeID", "inner")
        .select(F.col("RatecodeID").cast("int").alias("ratecodeid"), F.col("tot").cast("bigint"))
        .orderBy(F.desc("tot"), "ratecodeid")
    )


# Measures correlated among the fare model's training rows.
FEATURE_MEASURES = ["trip_distance", "duration", "RatecodeID", "passenger_count", "hour"]


def feature_correlation(features: DataFrame) -> DataFrame:
    return correlation_matrix(features, FEATURE_MEASURES)


def _label_map(members):
    return F.create_map(*[v for code, name in members for v in (F.lit(code), F.lit(name))])


def decoded_trips(fact: DataFrame) -> DataFrame:
    """Codes shown as their labels; the code tables are literal maps, so no join runs."""
    return fact.select(
        "id",
        F.try_element_at(_label_map(RATECODE_MEMBERS), F.col("RatecodeID")).alias("rate_name"),
        F.try_element_at(_label_map(VENDOR_MEMBERS), F.col("VendorID")).alias("vendor_name"),
        F.try_element_at(_label_map(PAYMENT_MEMBERS), F.col("payment_type")).alias("payment_name"),
        weekday_name("tpep_pickup_datetime").alias("day_name"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def zone_hour_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean total per pickup zone and hour of day, with each hour's share.

    The fact is grouped by (zone, hour) first, at most 265 x 24 groups; the
    share window then runs over that small table, never over trips.
    """
    per_cell = fact.groupBy(
        F.col("PULocationID").alias("location_id"), F.hour("tpep_pickup_datetime").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_total"),
    )
    labelled = per_cell.join(zones.select("location_id", "zone_name", "borough_name"), "location_id", "inner")
    zone_total = F.sum("trips").over(Window.partitionBy("location_id"))
    return labelled.select(
        F.col("location_id").cast("int"),
        "zone_name",
        "borough_name",
        "hour",
        "trips",
        "revenue",
        "avg_total",
        (F.col("trips") / zone_total).alias("share"),
    )


# Bounds beyond which a taxi trip's distance or meter times cannot be right.
MAX_PLAUSIBLE_MPH = 80.0
MAX_PLAUSIBLE_MINUTES = 24 * 60.0
MAX_PLAUSIBLE_MILES = 500.0


def implausible_trips(
    fact: DataFrame,
    max_mph: float = MAX_PLAUSIBLE_MPH,
    max_minutes: float = MAX_PLAUSIBLE_MINUTES,
    max_miles: float = MAX_PLAUSIBLE_MILES,
) -> DataFrame:
    """Warehouse trips with an implausible speed, duration or distance, naming each reason.

    A map-only filter over the fact: no shuffle, whatever its size.
    """
    minutes = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / F.lit(
        60_000_000.0
    )
    mph = F.col("trip_distance") / (minutes / F.lit(60.0))
    framed = fact.select(
        "id", "PULocationID", "DOLocationID", "trip_distance", minutes.alias("minutes"), mph.alias("mph")
    )
    checks = [
        ("speed_over_limit", F.col("mph") > max_mph),
        ("longer_than_a_day", F.col("minutes") > max_minutes),
        ("distance_over_limit", F.col("trip_distance") > max_miles),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return framed.withColumn("reasons", reasons).where(F.size("reasons") > 0)
