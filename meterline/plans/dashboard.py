"""Dashboard and exploration jobs over the warehouse of a folder of input tables.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame. The warehouse is built from the raw trip files the
first time it is needed and read from the shared work folder afterwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline import catalog
from meterline.operators import distributions, explore, forecast, reports
from meterline.operators.features import fare_features as build_fare_features
from meterline.session import dataset_name, is_complete_table, work_dir


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_summary(catalog.fact(spark, tables_dir))


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trips_by_hour(catalog.fact(spark, tables_dir))


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_hour(catalog.fact(spark, tables_dir))


def revenue_per_minute_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_per_minute_by_hour(catalog.fact(spark, tables_dir))


def revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(catalog.fact(spark, tables_dir))


def borough_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_metrics(catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir))


def zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_metrics(catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir))


def zone_map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_map_values(zone_metrics(spark, tables_dir))


def metric_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.metric_by_rate_code(catalog.fact(spark, tables_dir))


def metric_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.metric_by_vendor(catalog.fact(spark, tables_dir))


def metric_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.metric_by_payment(catalog.fact(spark, tables_dir))


def measure_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.measure_correlation(catalog.fact(spark, tables_dir))


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.net_revenue(catalog.fact(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.amount_histogram(catalog.fact(spark, tables_dir))


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.amount_density(catalog.fact(spark, tables_dir))


def top_zones_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.top_zones_by_revenue(catalog.fact(spark, tables_dir), catalog.dim_location(spark, tables_dir))


def avg_revenue_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.avg_revenue_by_borough(
        catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir)
    )


def avg_tip_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.avg_tip_by_borough(catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir))


def trips_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.trips_by_payment(catalog.fact(spark, tables_dir))


def avg_tip_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.avg_tip_by_payment(catalog.fact(spark, tables_dir))


def borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.borough_flows(catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir))


def trips_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.trips_by_rate_code(catalog.fact(spark, tables_dir))


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.feature_correlation(build_fare_features(catalog.clean_trip_rows(spark, tables_dir)))


def decoded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.decoded_trips(catalog.fact(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every dashboard result and store it where the dashboard reads it.

    Each result is written as its own Parquet table under
    ``<work>/dashboard/<dataset>/<name>``, replacing any earlier
    copy. The per-(role, zone) partial sums are computed once and stored
    first; borough figures, zone figures and map values are derived from
    that small table instead of scanning the fact three more times. Returns
    one row per stored result with its row count.
    """
    wh = catalog.warehouse(spark, tables_dir)
    target = work_dir(spark, "dashboard", dataset_name(spark, catalog.trip_paths(tables_dir)))
    zones = catalog.zones_with_borough(spark, tables_dir)
    reports.zone_partials(wh.fact).write.mode("overwrite").parquet(f"{target}/_zone_partials")
    per_zone = spark.read.parquet(f"{target}/_zone_partials")
    zone_figures = reports.zone_metrics_from_partials(per_zone, zones)
    results = {
        "kpi_summary": reports.kpi_summary(wh.fact),
        "trips_by_hour": reports.trips_by_hour(wh.fact),
        "revenue_by_hour": reports.revenue_by_hour(wh.fact),
        "revenue_per_minute_by_hour": reports.revenue_per_minute_by_hour(wh.fact),
        "revenue_by_weekday": reports.revenue_by_weekday(wh.fact),
        "borough_metrics": reports.borough_metrics_from_partials(per_zone, zones),
        "zone_metrics": zone_figures,
        "zone_map_values": reports.zone_map_values(zone_figures),
        "metric_by_rate_code": reports.metric_by_rate_code(wh.fact),
        "metric_by_vendor": reports.metric_by_vendor(wh.fact),
        "metric_by_payment": reports.metric_by_payment(wh.fact),
        "measure_correlation": reports.measure_correlation(wh.fact),
        "net_revenue": reports.net_revenue(wh.fact),
    }
    rows = []
    for name, df in results.items():
        path = f"{target}/{name}"
        written = Observation(name)
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        rows.append((name, path, written.get["rows"]))
    return spark.createDataFrame(rows, "result string, path string, rows bigint").orderBy(F.col("result"))


# Reference SQL for the reports above (DuckDB dialect over the input tables).
_SQL = catalog.WAREHOUSE_SQL

KPI_SUMMARY_SQL = _SQL + """
SELECT count(*) AS total_trips, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance FROM fact
"""

TRIPS_BY_HOUR_SQL = _SQL + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS nb_trips
FROM fact GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_HOUR_SQL = _SQL + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, sum(total_amount) AS revenue
FROM fact GROUP BY 1 ORDER BY 1
"""

REVENUE_PER_MINUTE_BY_HOUR_SQL = _SQL + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       avg(total_amount / (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) * 60e6) AS renta
FROM fact WHERE total_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_WEEKDAY_SQL = _SQL + """
SELECT dayname(tpep_pickup_datetime) AS day_name, avg(total_amount) AS total_revenue FROM fact GROUP BY 1
"""

_ROLE_ROWS = """
, by_role AS (
  SELECT 'pickup' AS role, PULocationID AS location_id, total_amount, tip_amount FROM fact
  UNION ALL
  SELECT 'dropoff', DOLocationID, total_amount, tip_amount FROM fact
)
"""

BOROUGH_METRICS_SQL = _SQL + _ROLE_ROWS + """
SELECT r.role, z.borough_name, count(*) AS volume, count(r.total_amount) AS count_total,
       sum(r.total_amount) AS sum_total, avg(r.total_amount) AS avg_total,
       sum(r.tip_amount) AS sum_tip, avg(r.tip_amount) AS avg_tip
FROM by_role r JOIN zones z ON r.location_id = z.location_id
GROUP BY 1, 2 ORDER BY 1, 3 DESC
"""

ZONE_METRICS_SQL = _SQL + _ROLE_ROWS + """
SELECT r.role, z.location_id, z.zone_name, z.borough_name, z.borough_id, count(*) AS nb_trajets,
       sum(r.total_amount) AS rev_total, avg(r.tip_amount) AS tip_avg, count(r.total_amount) AS count_total,
       sum(r.total_amount) AS sum_total, avg(r.total_amount) AS avg_total,
       sum(r.tip_amount) AS sum_tip, avg(r.tip_amount) AS avg_tip
FROM by_role r JOIN zones z ON r.location_id = z.location_id
GROUP BY 1, 2, 3, 4, 5
"""

ZONE_MAP_VALUES_SQL = ZONE_METRICS_SQL.replace(
    "SELECT r.role, z.location_id", ", zm AS (SELECT r.role, z.location_id", 1
).rstrip() + """
), cells AS (
  SELECT role, location_id, borough_name, 'count_total' AS metric, CAST(count_total AS DOUBLE) AS value FROM zm
  UNION ALL SELECT role, location_id, borough_name, 'sum_total', sum_total FROM zm
  UNION ALL SELECT role, location_id, borough_name, 'avg_total', avg_total FROM zm
  UNION ALL SELECT role, location_id, borough_name, 'sum_tip', sum_tip FROM zm
  UNION ALL SELECT role, location_id, borough_name, 'avg_tip', avg_tip FROM zm
), summed AS (
  SELECT *, sum(value) OVER (PARTITION BY role, borough_name, metric) AS borough_value FROM cells
)
SELECT role, location_id, metric, borough_name, value, borough_value,
       CASE WHEN value + 1 > 0 THEN log10(value + 1) END AS color_scale,
       CASE WHEN borough_value + 1 > 0 THEN log10(borough_value + 1) END AS borough_color_scale
FROM summed
"""


def _member_sql(members: str, key: str, label: str, fact_col: str) -> str:
    return _SQL + f"""
SELECT m.{key} AS {key}, m.{label} AS {label}, count(f.{fact_col}) AS trips,
       count(f.total_amount) AS count_total, COALESCE(sum(f.total_amount), 0) AS sum_total,
       COALESCE(avg(f.total_amount), 0) AS avg_total, COALESCE(sum(f.tip_amount), 0) AS sum_tip,
       COALESCE(avg(f.tip_amount), 0) AS avg_tip
FROM {members} m LEFT JOIN fact f ON f.{fact_col} = m.{key}
GROUP BY 1, 2 ORDER BY 3 DESC, 1
"""


METRIC_BY_RATE_CODE_SQL = _member_sql("dim_ratecode", "RatecodeID", "description", "RatecodeID")
METRIC_BY_VENDOR_SQL = _member_sql("vendor", "vendorID", "vendor_name", "VendorID")
METRIC_BY_PAYMENT_SQL = _member_sql("dim_payment", "payment_id", "payment_type", "payment_type")


def _correlation_sql(source: str, measures: list[str]) -> str:
    cells = []
    for x in measures:
        for y in measures:
            r = (
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN {'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END"
            )
            cells.append(f"SELECT '{x}' AS x, '{y}' AS y, (SELECT {r} FROM {source}) AS r")
    return "\nUNION ALL ".join(cells)


MEASURE_CORRELATION_SQL = _SQL + ", m AS (SELECT " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in reports.TRIP_MEASURES
) + " FROM fact)\n" + _correlation_sql("m", reports.TRIP_MEASURES)

NET_REVENUE_SQL = _SQL + """
, agg AS (
  SELECT avg(total_amount) AS tot,
         avg(total_amount - (mta_tax + improvement_surcharge + congestion_surcharge + Airport_fee)) AS benefice_moyen
  FROM fact
)
SELECT tot, benefice_moyen, CASE WHEN tot <> 0 THEN 100 * benefice_moyen / tot END AS taux_marge,
       100 - CASE WHEN tot <> 0 THEN 100 * benefice_moyen / tot END AS fee_share
FROM agg
"""

_AMOUNTS = """
, vals AS (SELECT total_amount AS x FROM fact WHERE total_amount IS NOT NULL AND total_amount = total_amount
                                             AND total_amount < 1000)
, b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 50.0 AS width, max(x) AS hi, count(*) AS n,
               stddev_samp(x) AS s FROM vals)
"""

AMOUNT_HISTOGRAM_SQL = _SQL + _AMOUNTS + """
, binned AS (
  SELECT CAST(CASE WHEN width = 0 THEN 1 ELSE least(floor((x - lo) / width) + 1, 50) END AS INTEGER) AS bin,
         lo, width
  FROM vals, b
)
SELECT bin, lo + (bin - 1) * width AS bin_start, lo + (bin - 1) * width + width AS bin_end, count(*) AS trips
FROM binned GROUP BY bin, lo, width ORDER BY bin
"""

AMOUNT_DENSITY_SQL = _SQL + _AMOUNTS + """
, h AS (SELECT n, lo, hi, s * pow(n, -0.2) AS h FROM b WHERE n >= 2 AND s * pow(n, -0.2) > 0)
, grid AS (
  SELECT CAST(i AS INTEGER) AS point, lo - 3 * h + i * (hi - lo + 6 * h) / 199.0 AS amount, n, h
  FROM h, range(200) t(i)
)
SELECT point, amount, sum(exp(-pow(amount - x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, vals GROUP BY point, amount, n, h ORDER BY point
"""

TOP_ZONES_BY_REVENUE_SQL = _SQL + """
, named AS (
  SELECT l.zone_name, sum(f.total_amount) AS total_revenue
  FROM fact f JOIN dim_location l ON f.PULocationID = l.location_id GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, zone_name) AS INTEGER) AS rank,
       zone_name, total_revenue
FROM named ORDER BY rank LIMIT 20
"""

AVG_REVENUE_BY_BOROUGH_SQL = _SQL + """
SELECT z.borough_name, avg(f.total_amount) AS total_revenue
FROM fact f JOIN zones z ON f.PULocationID = z.location_id GROUP BY 1 ORDER BY 2 DESC
"""

AVG_TIP_BY_BOROUGH_SQL = _SQL + """
SELECT z.borough_name, avg(f.tip_amount) AS tips
FROM fact f JOIN zones z ON f.PULocationID = z.location_id GROUP BY 1 ORDER BY 2 DESC
"""

TRIPS_BY_PAYMENT_SQL = _SQL + """
SELECT p.payment_type, count(*) AS total_trips
FROM fact f JOIN dim_payment p ON f.payment_type = p.payment_id GROUP BY 1 ORDER BY 2 DESC
"""

AVG_TIP_BY_PAYMENT_SQL = _SQL + """
SELECT p.payment_type, avg(f.tip_amount) AS tips
FROM fact f JOIN dim_payment p ON f.payment_type = p.payment_id GROUP BY 1 ORDER BY 2 DESC
"""

BOROUGH_FLOWS_SQL = _SQL + """
SELECT o.borough_name AS origin, d.borough_name AS destination, count(*) AS trip_count
FROM fact f JOIN zones o ON f.PULocationID = o.location_id JOIN zones d ON f.DOLocationID = d.location_id
GROUP BY 1, 2
"""

TRIPS_BY_RATE_CODE_SQL = _SQL + """
SELECT CAST(r.RatecodeID AS INTEGER) AS ratecodeid, count(*) AS tot
FROM fact f JOIN dim_ratecode r ON f.RatecodeID = r.RatecodeID GROUP BY 1 ORDER BY 2 DESC
"""

FEATURE_CORRELATION_SQL = _SQL + """
, m AS (
  SELECT CAST(trip_distance AS DOUBLE) AS trip_distance,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS duration,
         CAST(CASE WHEN RatecodeID = 6 THEN 99 ELSE RatecodeID END AS DOUBLE) AS RatecodeID,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(hour(tpep_pickup_datetime) AS DOUBLE) AS hour
  FROM clean
)
""" + _correlation_sql("m", explore.FEATURE_MEASURES)


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin x destination trip counts as a matrix, one column per borough, gaps 0."""
    from meterline.operators.warehouse import BOROUGH_MEMBERS

    return explore.borough_flow_matrix(
        borough_flows(spark, tables_dir), [name for _, name in BOROUGH_MEMBERS]
    ).orderBy("origin")


def zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.zone_hour_demand(catalog.fact(spark, tables_dir), catalog.zones_with_borough(spark, tables_dir))


def forecast_zone_demand(spark: SparkSession, tables_dir: str, coming: datetime = datetime(2026, 1, 1)) -> DataFrame:
    """Expected pickups per zone and hour for the week from ``coming``, and for the week before as a check."""
    return forecast.forecast_zone_demand(catalog.fact(spark, tables_dir), catalog.dim_location(spark, tables_dir), coming)


def implausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.implausible_trips(catalog.fact(spark, tables_dir))


def measure_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two of the five trip measures against each other, over all trips."""
    return distributions.measure_scatter(catalog.fact(spark, tables_dir))


def zone_fares_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and extreme trip totals per pickup zone for any span of months.

    Monthly sketches are stored once per warehouse version; spans are merged from these.
    """
    wh = catalog.warehouse(spark, tables_dir)
    target = work_dir(spark, "fare_sketches", wh.version)
    if not is_complete_table(spark, target):
        distributions.monthly_fare_sketches(wh.fact).write.mode("overwrite").parquet(target)
    return distributions.fares_by_span(spark.read.parquet(target))


MEASURE_SCATTER_SQL = _SQL + f"""
, long AS (
  SELECT id, m, v FROM (
    SELECT row_number() OVER () AS id, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in distributions.SCATTER_MEASURES)} FROM fact
  ) UNPIVOT (v FOR m IN ({", ".join(distributions.SCATTER_MEASURES)}))
  WHERE {catalog.not_nan_sql("v")}
), counted AS (
  SELECT m, v, count(*) OVER (PARTITION BY m ORDER BY v) AS upto, count(*) OVER (PARTITION BY m) AS n FROM long
), tops AS (SELECT m, min(v) AS top FROM counted WHERE 100 * upto >= 99 * n GROUP BY m
), cells AS (
  SELECT id, m, top, list_position({distributions.SCATTER_MEASURES}, m) AS place,
         CAST(CASE WHEN top <= 0 THEN 0 WHEN v >= top THEN 50 ELSE greatest(0, floor(50 * v / top)) END AS INTEGER) AS cell
  FROM long JOIN tops USING (m)
)
SELECT a.m AS x, b.m AS y, a.cell AS x_cell, b.cell AS y_cell, a.cell * a.top / 50 AS x_start, b.cell * b.top / 50 AS y_start, count(*) AS trips
FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place GROUP BY ALL
"""

ZONE_HOUR_DEMAND_SQL = _SQL + """
, cells AS (
  SELECT PULocationID AS location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
         sum(total_amount) AS revenue, avg(total_amount) AS avg_total
  FROM fact GROUP BY 1, 2
)
SELECT c.location_id, z.zone_name, z.borough_name, c.hour, c.trips, c.revenue, c.avg_total,
       c.trips / sum(c.trips) OVER (PARTITION BY c.location_id) AS share
FROM cells c JOIN zones z ON c.location_id = z.location_id
"""

IMPLAUSIBLE_TRIPS_SQL = _SQL + """
, timed AS (
  SELECT PULocationID, DOLocationID, trip_distance,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes
  FROM fact
), flagged AS (
  SELECT *, trip_distance / (minutes / 60) AS mph,
         list_filter([CASE WHEN trip_distance / (minutes / 60) > 80 THEN 'speed_over_limit' END,
                      CASE WHEN minutes > 1440 THEN 'longer_than_a_day' END,
                      CASE WHEN trip_distance > 500 THEN 'distance_over_limit' END], lambda x: x IS NOT NULL) AS reasons
  FROM timed
)
SELECT PULocationID, DOLocationID, trip_distance, minutes, mph, reasons FROM flagged WHERE len(reasons) > 0
"""


def _borough_flow_matrix_sql() -> str:
    from meterline.operators.warehouse import BOROUGH_MEMBERS

    cells = ", ".join(
        f"CAST(coalesce(sum(CASE WHEN destination = '{name}' THEN trip_count END), 0) AS BIGINT) AS \"{name}\""
        for _, name in BOROUGH_MEMBERS
    )
    return BOROUGH_FLOWS_SQL.replace("SELECT o.borough_name AS origin", ", flows AS (SELECT o.borough_name AS origin", 1).rstrip() + f"""
)
SELECT origin, {cells} FROM flows GROUP BY origin
"""


BOROUGH_FLOW_MATRIX_SQL = _borough_flow_matrix_sql()
