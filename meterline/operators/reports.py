"""Dashboard reports over the warehouse.

Every report first aggregates the fact by the small key it needs (hour, zone
or code), with map-side partial aggregation, and joins dimensions only to
that aggregate. Joining a dimension to the fact before grouping, or putting
the fact on the preserved side of an outer join, would move the whole fact
through a shuffle; here only a few hundred rows move after the first stage.
Joins between such aggregates are left to adaptive execution, which
broadcasts a side only once its measured size is below the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.stats import correlation_matrix
from meterline.functions.timecols import WEEKDAY_NAMES, hour_of, minutes_between, weekday_name
from meterline.operators.joins import broadcast_if_small
from meterline.operators.warehouse import dim_payment, dim_ratecode, dim_vendor

# The five selectable dashboard metrics, in menu order.
METRIC_NAMES = ["count_total", "sum_total", "avg_total", "sum_tip", "avg_tip"]

METRICS: dict[str, Callable[[], Column]] = {
    "count_total": lambda: F.count("total_amount"),
    "sum_total": lambda: F.sum("total_amount"),
    "avg_total": lambda: F.avg("total_amount"),
    "sum_tip": lambda: F.sum("tip_amount"),
    "avg_tip": lambda: F.avg("tip_amount"),
}

ROLES = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


def metric(name: str | Column) -> Column:
    """A dashboard metric by name; any aggregate Column is accepted as is."""
    if isinstance(name, Column):
        return name
    return METRICS[name]()


def _partials() -> list[Column]:
    """Mergeable per-group sums from which all five metrics are derived."""
    return [
        F.count(F.lit(1)).alias("trips"),
        F.count("total_amount").alias("n_total"),
        F.sum("total_amount").alias("s_total"),
        F.count("tip_amount").alias("n_tip"),
        F.sum("tip_amount").alias("s_tip"),
    ]


def _merge_partials() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("trips", "n_total", "s_total", "n_tip", "s_tip")]


def _five_metrics() -> list[Column]:
    return [
        F.col("n_total").cast("bigint").alias("count_total"),
        F.col("s_total").alias("sum_total"),
        F.try_divide(F.col("s_total"), F.col("n_total")).alias("avg_total"),
        F.col("s_tip").alias("sum_tip"),
        F.try_divide(F.col("s_tip"), F.col("n_tip")).alias("avg_tip"),
    ]


def kpi_summary(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def trips_by_hour(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(hour_of("tpep_pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("nb_trips"))
        .orderBy("hour")
    )


def revenue_by_hour(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(hour_of("tpep_pickup_datetime").alias("hour"))
        .agg(F.sum("total_amount").alias("revenue"))
        .orderBy("hour")
    )


def revenue_per_minute_by_hour(fact: DataFrame) -> DataFrame:
    """Mean of per-trip revenue per minute (a mean of ratios), by pickup hour."""
    minutes = minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return (
        fact.where((F.col("total_amount") > 0) & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")))
        .groupBy(hour_of("tpep_pickup_datetime").alias("hour"))
        .agg(F.avg(F.col("total_amount") / minutes).alias("renta"))
        .orderBy("hour")
    )


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    """Mean total per pickup weekday, Monday first."""
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("day_name"))
    return (
        fact.groupBy(weekday_name("tpep_pickup_datetime").alias("day_name"))
        .agg(F.avg("total_amount").alias("total_revenue"))
        .orderBy(order)
    )


def zone_partials(fact: DataFrame) -> DataFrame:
    """(role, location_id) partial sums, both roles from one scan of the fact.

    At most two roles x zones rows; borough figures, zone figures and map
    values all derive from it, so a refresh can scan the fact once for all.
    """
    return _by_zone_and_role(fact)


def _by_zone_and_role(fact: DataFrame) -> DataFrame:
    roles = F.array(
        *[F.struct(F.lit(r).alias("role"), F.col(c).alias("location_id")) for r, c in ROLES.items()]
    )
    return (
        fact.select(F.inline(roles), "total_amount", "tip_amount")
        .groupBy("role", "location_id")
        .agg(*_partials())
    )


def borough_metrics(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Volume and the five metrics per (role, borough); ``zones`` from location_with_borough."""
    return borough_metrics_from_partials(_by_zone_and_role(fact), zones)


def borough_metrics_from_partials(per_zone: DataFrame, zones: DataFrame) -> DataFrame:
    joined = per_zone.join(zones.select("location_id", "borough_name"), "location_id", "inner")
    merged = joined.groupBy("role", "borough_name").agg(*_merge_partials())
    return merged.select(
        "role", "borough_name", F.col("trips").cast("bigint").alias("volume"), *_five_metrics()
    ).orderBy("role", F.desc("volume"), "borough_name")


def zone_metrics(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (role, zone): trips, revenue, mean tip and the five metrics, with zone labels."""
    return zone_metrics_from_partials(_by_zone_and_role(fact), zones)


def zone_metrics_from_partials(per_zone: DataFrame, zones: DataFrame) -> DataFrame:
    labels = zones.select("location_id", "zone_name", "borough_name", "borough_id")
    joined = per_zone.join(labels, "location_id", "inner")
    five = _five_metrics()
    return joined.select(
        "role",
        F.col("location_id").cast("int"),
        "zone_name",
        "borough_name",
        F.col("borough_id").cast("int"),
        F.col("trips").cast("bigint").alias("nb_trajets"),
        F.col("s_total").alias("rev_total"),
        F.try_divide(F.col("s_tip"), F.col("n_tip")).alias("tip_avg"),
        *five,
    )


def _log_scale(c: Column) -> Column:
    arg = c + F.lit(1.0)
    return F.when(arg > 0, F.log10(arg))


def zone_map_values(zone_figures: DataFrame) -> DataFrame:
    """Map colouring values: zone metric, its borough sum (even for averages), log scales.

    The window runs over the zone table (at most two roles x zones x five
    metrics rows), never over trips.
    """
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_NAMES]
    )
    long = zone_figures.select("role", "location_id", "borough_name", F.inline(cells))
    borough = Window.partitionBy("role", "borough_name", "metric")
    with_sum = long.withColumn("borough_value", F.sum("value").over(borough))
    return with_sum.select(
        "role",
        "location_id",
        "metric",
        "borough_name",
        "value",
        "borough_value",
        _log_scale(F.col("value")).alias("color_scale"),
        _log_scale(F.col("borough_value")).alias("borough_color_scale"),
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _metrics_by_member(fact: DataFrame, members: DataFrame, fact_col: str, key: str, label: str) -> DataFrame:
    """All members (left side), with 0 where a member has no trips; fact rows outside members ignored."""
    per_code = fact.groupBy(F.col(fact_col).alias(key)).agg(*_partials())
    joined = members.join(per_code, key, "left")
    five = _five_metrics()
    return joined.select(
        F.col(key).cast("int").alias(key),
        F.col(label),
        _zero(F.col("trips")).cast("bigint").alias("trips"),
        _zero(five[0]).cast("bigint").alias("count_total"),
        _zero(five[1]).cast("double").alias("sum_total"),
        _zero(five[2]).cast("double").alias("avg_total"),
        _zero(five[3]).cast("double").alias("sum_tip"),
        _zero(five[4]).cast("double").alias("avg_tip"),
    )


def metric_by_rate_code(fact: DataFrame) -> DataFrame:
    members = dim_ratecode(fact.sparkSession)
    return _metrics_by_member(fact, members, "RatecodeID", "RatecodeID", "description").orderBy(
        F.desc("trips"), "RatecodeID"
    )


def metric_by_vendor(fact: DataFrame) -> DataFrame:
    members = dim_vendor(fact.sparkSession)
    return _metrics_by_member(fact, members, "VendorID", "vendorID", "vendor_name").orderBy(
        F.desc("trips"), "vendorID"
    )


def metric_by_payment(fact: DataFrame) -> DataFrame:
    members = dim_payment(fact.sparkSession)
    return _metrics_by_member(fact, members, "payment_type", "payment_id", "payment_type").orderBy(
        F.desc("trips"), "payment_id"
    )


# Trip measures correlated on the dashboard.
TRIP_MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


def trip_measures(fact: DataFrame, columns: list[str] = TRIP_MEASURES) -> DataFrame:
    """The numeric measures behind price charts."""
    return fact.select(*columns)


def measure_correlation(fact: DataFrame) -> DataFrame:
    """Pearson matrix over all trips."""
    return correlation_matrix(fact, TRIP_MEASURES)


def net_revenue(fact: DataFrame) -> DataFrame:
    """Mean gross and mean net-of-fees total; a NULL fee drops the trip from the net mean only."""
    fees = F.col("mta_tax") + F.col("improvement_surcharge") + F.col("congestion_surcharge") + F.col("Airport_fee")
    row = fact.agg(
        F.avg("total_amount").alias("tot"),
        F.avg(F.col("total_amount") - fees).alias("benefice_moyen"),
    )
    margin = F.when(F.col("tot") != 0, F.lit(100.0) * F.col("benefice_moyen") / F.col("tot"))
    return row.select("tot", "benefice_moyen", margin.alias("taux_marge")).withColumn(
        "fee_share", F.lit(100.0) - F.col("taux_marge")
    )


def trips_by_month(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per calendar month of pickup.

    The calendar dimension holds exactly the fact's instants with parts
    computed by the same functions, so its join on the pickup instant is
    replaced by computing year, quarter and month from the pickup itself:
    the answer is identical and the fact is never shuffled to meet it.
    """
    ts = F.col("tpep_pickup_datetime")
    return (
        fact.groupBy(
            F.year(ts).cast("int").alias("year"),
            F.quarter(ts).cast("int").alias("quarter"),
            F.month(ts).cast("int").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("trip_distance").alias("avg_distance"),
        )
        .orderBy("year", "month")
    )


def _pickup_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    labels = zones.select(F.col("location_id").alias("PULocationID"), "borough_name")
    return fact.join(broadcast_if_small(labels), "PULocationID", "inner")


QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles(fact: DataFrame, zones: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50/90/99th percentiles of fare and total per pickup borough.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at
    most n / accuracy), so a borough holding most trips is summarised in
    parallel and never gathered in one task. The zone list is broadcast to
    the fact after a check of its size.
    """
    qs = [0.5, 0.9, 0.99]
    joined = _pickup_borough(fact, zones)
    agg = joined.groupBy("borough_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", qs, accuracy).alias("f"),
        F.percentile_approx("total_amount", qs, accuracy).alias("t"),
    )
    return agg.select(
        "borough_name",
        "trips",
        *[F.col("f")[i].alias(f"fare_p{int(q * 100)}") for i, q in enumerate(qs)],
        *[F.col("t")[i].alias(f"total_p{int(q * 100)}") for i, q in enumerate(qs)],
    )


def approx_distinct_routes(fact: DataFrame, zones: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct zone pairs and pickup days per pickup borough."""
    joined = _pickup_borough(fact, zones)
    return joined.groupBy("borough_name").agg(
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("zone_pairs"),
        F.approx_count_distinct(F.to_date("tpep_pickup_datetime"), rsd).alias("pickup_days"),
    )


def _with_zone(fact: DataFrame, zones: DataFrame, role: str) -> DataFrame:
    key = ROLES[role]
    labels = zones.select(F.col("location_id").alias(key), "location_id", "zone_name", "borough_name", "borough_id")
    return fact.join(broadcast_if_small(labels), key, "inner")


def borough_metric(fact: DataFrame, zones: DataFrame, role: str = "pickup", selected: str | Column = "count_total") -> DataFrame:
    """Trip volume and one selected metric per borough of the pickup or dropoff zone.

    ``selected`` is a metric name or any aggregate Column. The zone list is
    broadcast to the fact after a size check, so the fact is not shuffled for
    the join; the grouping has a partial step per borough.
    """
    return (
        _with_zone(fact, zones, role)
        .groupBy("borough_name")
        .agg(F.count(F.lit(1)).alias("volume"), metric(selected).alias("selected_metric"))
        .orderBy(F.desc("volume"), "borough_name")
    )


def zone_metric(fact: DataFrame, zones: DataFrame, role: str = "pickup", selected: str | Column = "count_total") -> DataFrame:
    """Map figures per zone with one selected metric as the colouring value."""
    return _with_zone(fact, zones, role).groupBy("location_id", "zone_name", "borough_name", "borough_id").agg(
        F.count(F.lit(1)).alias("nb_trajets"),
        F.sum("total_amount").alias("rev_total"),
        F.avg("tip_amount").alias("tip_avg"),
        metric(selected).alias("metric_couleur"),
    )
