"""Quoting jobs: zone shapes, point location, routes, request checks and fare quotes."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import catalog
from meterline.operators import features, geo, model, routing
from meterline.plans.modeling import load_fare_model, trained_model_dir
from meterline.session import dataset_name, is_complete_table, reliable_checkpoint, work_dir

log = logging.getLogger("meterline")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.read_table(spark, tables_dir, "fare_requests")


def _shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.read_table(spark, tables_dir, "zone_shapes")


def zone_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of every usable zone feature; features without usable geometry are logged."""
    shapes = _shapes(spark, tables_dir)
    for p in geo.zone_shape_problems(shapes).collect():
        log.warning("zone feature %s (%s): %s", p["feature_index"], p["locationid"], p["problem"])
    return geo.zone_polygons(shapes)


def zone_shape_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.zone_shape_problems(_shapes(spark, tables_dir))


def locate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.locate_zones(_requests(spark, tables_dir), _shapes(spark, tables_dir))


def route_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_features(catalog.read_table(spark, tables_dir, "route_responses"))


def zone_pair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median trip distance and minutes per zone pair, stored once per warehouse version.

    Quoting reads the stored table, so a batch of quotes never re-sorts the
    whole fact.
    """
    wh = catalog.warehouse(spark, tables_dir)
    target = work_dir(spark, "zone_pair_history", wh.version)
    if not is_complete_table(spark, target):
        routing.zone_pair_history(wh.fact).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def route_all_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and distance between all zones that past trips connect, directly or by way of others."""
    return routing.chained_routes(zone_pair_history(spark, tables_dir))


def estimate_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.estimate_routes(
        _requests(spark, tables_dir),
        route_features(spark, tables_dir),
        locate_zones(spark, tables_dir),
        zone_pair_history(spark, tables_dir),
    )


def validate_fare_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.validate_fare_requests(_requests(spark, tables_dir))


def quote_requests(requests: DataFrame, zones: DataFrame, routes: DataFrame, fitted_model: PipelineModel) -> DataFrame:
    """Validated features and a predicted fare for each distinct request.

    ``zones`` comes from ``locate_zones`` and ``routes`` from ``estimate_routes``.
    Every request is validated; only valid ones keep a prediction.
    """
    distinct = features.distinct_requests(requests)
    checked = features.validate_fare_requests(distinct).select("request_id", "hour", "day", "errors")
    frame = (
        distinct.select("request_id", "passenger_count", "RatecodeID", "VendorID")
        .join(checked, "request_id")
        .join(zones.select("request_id", "pu_location_id", "do_location_id"), "request_id", "left")
        .join(routes.select("request_id", "trip_distance", "duration"), "request_id", "left")
    )
    no_route = F.col("trip_distance").isNull() | F.col("duration").isNull()
    errors = F.concat(F.col("errors"), F.when(no_route, F.array(F.lit("no_route"))).otherwise(F.array()))
    rows = frame.select(
        "request_id",
        F.col("hour").cast("int"),
        F.col("day").cast("int"),
        F.col("duration").cast("double"),
        F.col("pu_location_id").cast("int").alias("PULocationID"),
        F.col("do_location_id").cast("int").alias("DOLocationID"),
        F.col("passenger_count").cast("int"),
        features.fold_rare_rate_code(F.col("RatecodeID")).cast("int").alias("RatecodeID"),
        F.col("VendorID").cast("int"),
        F.col("trip_distance").cast("double"),
        errors.cast("array<string>").alias("errors"),
    ).withColumn("is_valid", F.size("errors") == 0)
    scored = model.predict(fitted_model, rows, rows.columns)
    return scored.select(
        "request_id",
        "PULocationID",
        "DOLocationID",
        "trip_distance",
        "duration",
        "errors",
        "is_valid",
        F.when(F.col("is_valid"), F.col("predicted")).alias("predicted_fare"),
    )


def quote_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = load_fare_model(f"{trained_model_dir(spark, tables_dir)}/model")
    # Both the routes and the features need the zones, so points are located once and the result is stored.
    requests, zones = _requests(spark, tables_dir), reliable_checkpoint(locate_zones(spark, tables_dir))
    routes = routing.estimate_routes(requests, route_features(spark, tables_dir), zones, zone_pair_history(spark, tables_dir))
    return quote_requests(requests, zones, routes, fitted)


def paid_fares(charges: DataFrame) -> DataFrame:
    """What was paid before tips for each request; reversed charges cancel, repeated rows count once."""
    fare = F.col("total_amount") - F.col("tip_amount")
    known = charges.distinct().where(fare.isNotNull() & ~F.isnan(fare))
    return known.groupBy("request_id").agg(F.sum(fare).alias("paid_fare")).where(F.col("paid_fare") > 0.005)


def quote_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted against paid fare of every request that became a trip; the errors per day are stored beside it."""
    quotes = quote_fares(spark, tables_dir).where("predicted_fare is not null")
    asked = _requests(spark, tables_dir).groupBy("request_id").agg(F.to_date(F.min("requested_at")).alias("requested_on"))
    paid = paid_fares(catalog.read_table(spark, tables_dir, "request_trips"))
    found = quotes.join(paid, "request_id").join(asked, "request_id").select(
        "request_id", "requested_on", F.col("predicted_fare").alias("quoted_fare"), "paid_fare",
        (F.col("predicted_fare") - F.col("paid_fare")).alias("error"))
    found = reliable_checkpoint(found)
    by_day = found.groupBy("requested_on").agg(
        F.count("*").alias("requests"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    by_day.write.mode("overwrite").parquet(quote_errors_dir(spark, tables_dir))
    return found


def quote_errors_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where :func:`quote_accuracy` keeps its errors per day."""
    return work_dir(spark, "quote_errors", dataset_name(spark, [catalog.table_path(tables_dir, "fare_requests")]))


# Reference SQL for the jobs above (DuckDB dialect over the input tables).
_SQL = catalog.WAREHOUSE_SQL


def _finite_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND isfinite({c}))"


def _manual_ok_sql(c: str) -> str:
    return f"(NOT coalesce(manual_mode, false) OR ({c} >= 0 AND {catalog.not_nan_sql(c)}))"


_REQUEST_CHECKS_SQL = [
    ("hour_range", "hour BETWEEN 0 AND 23"),
    ("day_range", "day BETWEEN 0 AND 6"),
    ("passengers_range", "passenger_count BETWEEN 1 AND 7"),
    ("vendor_allowed", "VendorID IN (1, 2)"),
    ("ratecode_allowed", "RatecodeID IN (1, 2, 3, 4, 5, 99)"),
    ("pickup_point", f"{_finite_sql('pickup_lon')} AND {_finite_sql('pickup_lat')}"),
    ("dropoff_point", f"{_finite_sql('dropoff_lon')} AND {_finite_sql('dropoff_lat')}"),
    ("distance_nonnegative", _manual_ok_sql("manual_distance")),
    ("duration_nonnegative", _manual_ok_sql("manual_duration")),
]

VALIDATE_FARE_REQUESTS_SQL = """
WITH r AS (
  SELECT *, CAST(hour(pickup_time) AS INTEGER) AS hour, CAST(isodow(pickup_time) - 1 AS INTEGER) AS day
  FROM fare_requests
), checked AS (
  SELECT request_id, hour, day, list_filter([""" + ", ".join(
    f"CASE WHEN NOT coalesce({t}, false) THEN '{n}' END" for n, t in _REQUEST_CHECKS_SQL
) + """], lambda x: x IS NOT NULL) AS errors
  FROM r
)
SELECT request_id, hour, day, errors, len(errors) = 0 AS is_valid FROM checked
"""

ROUTE_FEATURES_SQL = """
WITH j AS (
  SELECT request_id, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS jb FROM route_responses
), r AS (
  SELECT request_id, fetched_at, jb, json_extract_string(jb, '$.code') AS code,
         coalesce(http_status = 200 AND json_extract_string(jb, '$.code') = 'Ok'
                  AND json_array_length(jb, '$.routes') > 0, false) AS usable
  FROM j
), v AS (
  SELECT request_id, fetched_at, code,
         CASE WHEN usable THEN CAST(json_extract(jb, '$.routes[0].distance') AS DOUBLE) / 1609.34 END AS miles,
         CASE WHEN usable THEN CAST(json_extract(jb, '$.routes[0].duration') AS DOUBLE) / 60 END AS minutes
  FROM r
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY fetched_at DESC, (miles IS NOT NULL AND minutes IS NOT NULL) DESC) AS rn
  FROM v
)
SELECT request_id, code, miles, minutes FROM ranked WHERE rn = 1
"""

ZONE_PAIR_HISTORY_SQL = _SQL + """
SELECT PULocationID, DOLocationID, count(*) AS trips, median(trip_distance) AS median_distance,
       median((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6) AS median_minutes
FROM fact GROUP BY 1, 2
"""

ZONE_POLYGONS_SQL = """
WITH f AS (
  SELECT feature_index, CAST(trunc(TRY_CAST(trim(locationid) AS DOUBLE)) AS INTEGER) AS location_id,
         geometry_type, coordinates
  FROM zone_shapes
  WHERE geometry_type IN ('Polygon', 'MultiPolygon') AND coordinates IS NOT NULL AND json_valid(coordinates)
), parts AS (
  SELECT feature_index, location_id, 0 AS part, CAST(coordinates AS JSON) AS p FROM f WHERE geometry_type = 'Polygon'
  UNION ALL
  SELECT feature_index, location_id, CAST(e.key AS INTEGER), e.value
  FROM f, json_each(f.coordinates) e WHERE geometry_type = 'MultiPolygon'
)
SELECT CAST(feature_index AS INTEGER) AS feature_index, location_id, CAST(part AS INTEGER) AS part,
       CAST(r.key AS INTEGER) AS ring, CAST(r.key AS INTEGER) > 0 AS is_hole,
       CAST(json_array_length(r.value) AS INTEGER) AS n_points
FROM parts, json_each(parts.p) r
"""

ZONE_SHAPE_PROBLEMS_SQL = """
SELECT feature_index, locationid, zone,
       CASE WHEN geometry_type IS NULL OR coordinates IS NULL THEN 'missing geometry'
            WHEN geometry_type NOT IN ('Polygon', 'MultiPolygon') THEN 'unsupported geometry type'
            WHEN NOT json_valid(coordinates) THEN 'malformed coordinates' END AS problem
FROM zone_shapes
WHERE geometry_type IS NULL OR coordinates IS NULL OR geometry_type NOT IN ('Polygon', 'MultiPolygon')
   OR NOT json_valid(coordinates)
"""

# Point-in-polygon by the crossing-number rule over every ring edge, with the
# on-edge test; one copy per request id (latest requested_at, ties by the other
# fields); the lowest feature index strictly containing a point wins.
LOCATE_ZONES_SQL = """
WITH f AS (
  SELECT feature_index, CAST(trunc(TRY_CAST(trim(locationid) AS DOUBLE)) AS INTEGER) AS location_id, zone, borough,
         geometry_type, coordinates
  FROM zone_shapes
  WHERE geometry_type IN ('Polygon', 'MultiPolygon') AND coordinates IS NOT NULL AND json_valid(coordinates)
), parts AS (
  SELECT feature_index, location_id, zone, borough, 0 AS part, CAST(coordinates AS JSON) AS p
  FROM f WHERE geometry_type = 'Polygon'
  UNION ALL
  SELECT feature_index, location_id, zone, borough, CAST(e.key AS INTEGER), e.value
  FROM f, json_each(f.coordinates) e WHERE geometry_type = 'MultiPolygon'
), rings AS (
  SELECT feature_index, location_id, zone, borough, part, CAST(r.key AS INTEGER) AS ring,
         CAST(r.value AS DOUBLE[][]) AS pts
  FROM parts, json_each(parts.p) r
), good AS (
  SELECT * FROM rings WHERE len(pts) >= 3
), edges AS (
  SELECT feature_index, location_id, zone, borough, part, ring,
         pts[i][1] AS x1, pts[i][2] AS y1, pts[(i % len(pts)) + 1][1] AS x2, pts[(i % len(pts)) + 1][2] AS y2
  FROM good, LATERAL (SELECT unnest(range(1, len(pts) + 1)) AS i)
), req AS (
  SELECT * FROM fare_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at DESC NULLS LAST,
    pickup_time DESC NULLS LAST, pickup_lon DESC NULLS LAST, pickup_lat DESC NULLS LAST,
    dropoff_lon DESC NULLS LAST, dropoff_lat DESC NULLS LAST, passenger_count DESC NULLS LAST,
    RatecodeID DESC NULLS LAST, VendorID DESC NULLS LAST, manual_mode DESC NULLS LAST,
    manual_distance DESC NULLS LAST, manual_duration DESC NULLS LAST) = 1
), pts AS (
  SELECT request_id, 'pu' AS role, pickup_lon AS x, pickup_lat AS y FROM req
  UNION ALL
  SELECT request_id, 'do', dropoff_lon, dropoff_lat FROM req
), usable AS (
  SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), per_ring AS (
  SELECT p.request_id, p.role, e.feature_index, e.location_id, e.zone, e.borough, e.part, e.ring,
         sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
                   AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
         bool_or((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) = 0
                 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM usable p CROSS JOIN edges e
  GROUP BY ALL
), per_part AS (
  SELECT request_id, role, feature_index, location_id, zone, borough, part,
         bool_or(ring = 0 AND inside) AND NOT bool_or(ring > 0 AND inside) AS in_part,
         bool_or(on_edge) AS on_edge
  FROM per_ring GROUP BY ALL
), per_feature AS (
  SELECT request_id, role, feature_index, location_id, zone, borough
  FROM per_part GROUP BY ALL HAVING bool_or(in_part) AND NOT bool_or(on_edge)
), best AS (
  SELECT request_id, role, arg_min(location_id, feature_index) AS location_id, arg_min(zone, feature_index) AS zone,
         arg_min(borough, feature_index) AS borough
  FROM per_feature GROUP BY ALL
), ids AS (SELECT DISTINCT request_id FROM fare_requests)
SELECT i.request_id,
       coalesce(pu.location_id, 264) AS pu_location_id, coalesce(pu.zone, 'Unknown') AS pu_zone,
       coalesce(pu.borough, 'Unknown') AS pu_borough,
       coalesce(d.location_id, 264) AS do_location_id, coalesce(d.zone, 'Unknown') AS do_zone,
       coalesce(d.borough, 'Unknown') AS do_borough
FROM ids i
LEFT JOIN best pu ON pu.request_id = i.request_id AND pu.role = 'pu'
LEFT JOIN best d ON d.request_id = i.request_id AND d.role = 'do'
"""

# Manual values, else the latest usable router reply, else the zone pair's medians.
ESTIMATE_ROUTES_SQL = _SQL + f"""
, located AS ({LOCATE_ZONES_SQL}
), routed AS ({ROUTE_FEATURES_SQL}
), history AS (
  SELECT PULocationID, DOLocationID, median(trip_distance) AS median_distance, median(minutes) AS median_minutes
  FROM (SELECT PULocationID, DOLocationID, trip_distance,
               (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes FROM fact)
  GROUP BY 1, 2
), one_copy AS (
  SELECT * FROM fare_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at DESC NULLS LAST,
    pickup_time DESC NULLS LAST, pickup_lon DESC NULLS LAST, pickup_lat DESC NULLS LAST,
    dropoff_lon DESC NULLS LAST, dropoff_lat DESC NULLS LAST, passenger_count DESC NULLS LAST,
    RatecodeID DESC NULLS LAST, VendorID DESC NULLS LAST, manual_mode DESC NULLS LAST,
    manual_distance DESC NULLS LAST, manual_duration DESC NULLS LAST) = 1
), flagged AS (
  SELECT q.request_id, q.manual_distance, q.manual_duration, r.miles, r.minutes, h.median_distance, h.median_minutes,
         coalesce(q.manual_mode, false)
           AND q.manual_distance IS NOT NULL AND isfinite(q.manual_distance) AND q.manual_distance >= 0
           AND q.manual_duration IS NOT NULL AND isfinite(q.manual_duration) AND q.manual_duration >= 0 AS manual,
         r.miles IS NOT NULL AND r.minutes IS NOT NULL AS has_route,
         h.median_distance IS NOT NULL AND h.median_minutes IS NOT NULL AS known
  FROM one_copy q
  LEFT JOIN routed r ON r.request_id = q.request_id
  LEFT JOIN located l ON l.request_id = q.request_id
  LEFT JOIN history h ON h.PULocationID = l.pu_location_id AND h.DOLocationID = l.do_location_id
)
SELECT request_id,
       CASE WHEN manual THEN manual_distance WHEN has_route THEN miles WHEN known THEN median_distance END
         AS trip_distance,
       CASE WHEN manual THEN manual_duration WHEN has_route THEN minutes WHEN known THEN median_minutes END
         AS duration,
       CASE WHEN manual THEN 'manual' WHEN has_route THEN 'route' WHEN known THEN 'history' END AS source
FROM flagged
"""
