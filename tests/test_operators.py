import math
from datetime import datetime

from pyspark.sql import functions as F

from meterline.operators import cleaning, explore, reports, warehouse
from meterline.schemas import TRIP_COLUMNS
from rows import BASE, minutes, trip, trips_df


def test_cleaning_drops_nulls_nan_and_keeps_edge_zones(spark):
    rows = [
        trip(PULocationID=1, DOLocationID=265),
        trip(passenger_count=None),
        trip(fare_amount=float("nan")),
        trip(total_amount=None),
        trip(RatecodeID=7),
        trip(VendorID=3),
        trip(payment_type=9),
        trip(PULocationID=0),
        trip(DOLocationID=266),
        trip(tpep_dropoff_datetime=BASE["tpep_pickup_datetime"]),
        trip(trip_distance=0.0),
    ]
    raw = trips_df(spark, rows)
    kept = cleaning.clean_trips(raw).collect()
    assert len(kept) == 1 and kept[0].PULocationID == 1 and kept[0].DOLocationID == 265
    rejected = cleaning.rejected_trips(raw).collect()
    assert len(rejected) == len(rows) - 1
    rules = {tuple(r.failed_rules) for r in rejected}
    assert ("passengers_positive",) in rules and ("fare_positive",) in rules
    assert ("dropoff_after_pickup",) in rules and ("ratecode_known",) in rules
    counts = {r.rule: (r.failed_rows, r.raw_rows) for r in cleaning.rule_failure_counts(raw).collect()}
    assert len(counts) == 10 and counts["vendor_known"] == (1, len(rows))


def test_failed_rules_lists_every_rule_in_order(spark):
    raw = trips_df(spark, [trip(passenger_count=0, PULocationID=0, payment_type=None)])
    (row,) = cleaning.rejected_trips(raw).collect()
    assert row.failed_rules == ["passengers_positive", "pickup_zone_range", "payment_known"]


def test_outlier_bounds_are_strict(spark):
    rows = [trip(fare_amount=2.5), trip(fare_amount=150.0), trip(trip_distance=50.0), trip(PULocationID=264), trip()]
    kept = cleaning.filter_outliers(trips_df(spark, rows)).collect()
    assert len(kept) == 1


def test_fact_removes_exact_repeats_across_files_and_keys_are_stable(spark):
    rows = [trip(), trip(source_file="taxi_trips_2025-08.parquet"), trip(), trip(tip_amount=3.0)]
    fact = warehouse.build_fact(cleaning.clean_trips(trips_df(spark, rows)))
    got = fact.collect()
    assert len(got) == 2
    assert len({r.id for r in got}) == 2
    again = warehouse.build_fact(cleaning.clean_trips(trips_df(spark, list(reversed(rows)))))
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in got)
    groups = cleaning.duplicate_trip_groups(trips_df(spark, rows)).collect()
    assert len(groups) == 1 and groups[0].copies == 3
    assert groups[0].files == ["taxi_trips_2025-07.parquet", "taxi_trips_2025-08.parquet"]


def test_null_values_group_together_in_the_fact(spark):
    rows = [trip(congestion_surcharge=None), trip(congestion_surcharge=None)]
    assert warehouse.build_fact(trips_df(spark, rows)).count() == 1


def test_dim_time_shares_instants_and_spans_new_year(spark):
    t = datetime(2025, 12, 31, 23, 50)
    rows = [
        trip(tpep_pickup_datetime=t, tpep_dropoff_datetime=t + minutes(20)),
        trip(tpep_pickup_datetime=t + minutes(20), tpep_dropoff_datetime=t + minutes(30), tip_amount=1.0),
    ]
    dim = warehouse.build_dim_time(warehouse.build_fact(trips_df(spark, rows))).orderBy("full_datetime").collect()
    assert len(dim) == 3
    assert {(r.year, r.quarter) for r in dim} == {(2025, 4), (2026, 1)}


def test_key_audits_report_planted_faults(spark):
    fact = warehouse.build_fact(trips_df(spark, [trip(), trip(tip_amount=1.0)]))
    doubled = fact.unionByName(fact.limit(1)).unionByName(
        fact.limit(1).withColumn("id", F.lit(None).cast("string"))
    )
    dim_time = warehouse.build_dim_time(fact)
    location = spark.createDataFrame([(100, "A", "Boro Zone", 4), (101, "B", "Boro Zone", 9)],
                                     "location_id int, zone_name string, service_zone string, borough_id int")
    keys = warehouse.warehouse_keys(warehouse.warehouse_tables(doubled, dim_time, location))
    offenders = {(r.table_name, r.key_value) for r in warehouse.audit_primary_keys(keys).collect()}
    assert ("fact", None) in offenders and len(offenders) == 2
    orphan = fact.withColumn("VendorID", F.lit(5)).unionByName(fact.withColumn("RatecodeID", F.lit(None).cast("int")))
    refs = warehouse.warehouse_references(warehouse.warehouse_tables(orphan, dim_time, location))
    found = {(r.reference, r.child_value) for r in warehouse.audit_foreign_keys(refs).collect()}
    assert found == {("fact.VendorID", "5"), ("dim_location.borough_id", "9")}


def test_kpi_of_no_trips(spark):
    empty = warehouse.build_fact(trips_df(spark, []))
    (row,) = reports.kpi_summary(empty).collect()
    assert row.total_trips == 0 and row.avg_fare is None and row.avg_distance is None


def test_revenue_per_minute_is_a_mean_of_ratios(spark):
    t = BASE["tpep_pickup_datetime"]
    rows = [
        trip(total_amount=10.0, tpep_dropoff_datetime=t + minutes(5)),
        trip(total_amount=10.0, tpep_dropoff_datetime=t + minutes(20)),
    ]
    (row,) = reports.revenue_per_minute_by_hour(warehouse.build_fact(trips_df(spark, rows))).collect()
    assert math.isclose(row.renta, 1.25)


def test_correlation_with_nan_is_nan_and_not_one(spark):
    rows = [trip(trip_distance=float(i), tip_amount=tip) for i, tip in enumerate([1.0, float("nan"), 3.0], start=1)]
    m = {(r.x, r.y): r.r for r in reports.measure_correlation(warehouse.build_fact(trips_df(spark, rows))).collect()}
    assert math.isnan(m["tip_amount", "trip_distance"]) and math.isnan(m["tip_amount", "tip_amount"])
    assert m["trip_distance", "trip_distance"] == 1.0 and m["fare_amount", "trip_distance"] is None


def test_correlation_of_a_constant_is_null(spark):
    rows = [trip(passenger_count=1, fare_amount=float(i + 1), total_amount=float(i + 5)) for i in range(5)]
    m = {(r.x, r.y): r.r for r in reports.measure_correlation(warehouse.build_fact(trips_df(spark, rows))).collect()}
    assert len(m) == 25
    assert m[("passenger_count", "fare_amount")] is None
    assert math.isclose(m[("fare_amount", "total_amount")], 1.0)
    assert m[("fare_amount", "fare_amount")] == 1.0


def test_net_revenue_drops_a_trip_with_a_null_fee_from_the_net_mean_only(spark):
    rows = [
        trip(total_amount=10.0, mta_tax=0.5, improvement_surcharge=1.0, congestion_surcharge=0.5, Airport_fee=0.0),
        trip(total_amount=30.0, Airport_fee=None),
    ]
    (row,) = reports.net_revenue(warehouse.build_fact(trips_df(spark, rows))).collect()
    assert math.isclose(row.tot, 20.0) and math.isclose(row.benefice_moyen, 8.0)
    assert math.isclose(row.taux_marge, 40.0) and math.isclose(row.fee_share, 60.0)


def test_borough_value_sums_zone_averages(spark):
    figures = spark.createDataFrame(
        [("pickup", 1, "Queens", 1, 10.0, 10.0, 10.0, 1.0, 10.0), ("pickup", 2, "Queens", 1, 20.0, 20.0, 20.0, 1.0, 20.0)],
        "role string, location_id int, borough_name string, count_total bigint, sum_total double, "
        "avg_total double, sum_tip double, avg_tip double, x double",
    )
    rows = reports.zone_map_values(figures).where("metric = 'avg_total'").collect()
    assert {r.borough_value for r in rows} == {30.0}
    assert math.isclose(rows[0].borough_color_scale, math.log10(31.0))


def test_histogram_edges(spark):
    rows = [trip(total_amount=v, tip_amount=float(i)) for i, v in enumerate([1.0, 2.0, 999.0, 1000.0, 51.0])]
    bins = {r.bin: r.trips for r in explore.amount_histogram(warehouse.build_fact(trips_df(spark, rows))).collect()}
    assert sum(bins.values()) == 4 and bins[50] == 1 and bins[1] == 2
    same = [trip(total_amount=7.0, tip_amount=float(i)) for i in range(3)]
    (row,) = explore.amount_histogram(warehouse.build_fact(trips_df(spark, same))).collect()
    assert row.bin == 1 and row.trips == 3 and row.bin_start == row.bin_end == 7.0
    assert explore.amount_density(warehouse.build_fact(trips_df(spark, same))).count() == 0


def test_drifted_months_conform_to_one_schema(spark, tmp_dir):
    from meterline.sources.trips import read_trip_months

    old = trips_df(spark, [trip()])
    old.write.parquet(f"{tmp_dir}/m7")
    new = (
        old.withColumn("passenger_count", F.lit(2.0))
        .withColumn("RatecodeID", F.lit(1.5))
        .withColumnRenamed("Airport_fee", "airport_fee")
        .withColumn("cbd_congestion_fee", F.lit(0.75))
    )
    new.write.parquet(f"{tmp_dir}/m8")
    got = read_trip_months(spark, [f"{tmp_dir}/m7", f"{tmp_dir}/m8"])
    assert got.columns == [*TRIP_COLUMNS, "source_file"]
    rows = sorted(got.collect(), key=lambda r: r.passenger_count)
    assert [r.passenger_count for r in rows] == [1, 2]
    assert rows[1].RatecodeID is None and rows[1].Airport_fee == 0.0
    assert dict(got.dtypes)["passenger_count"] == "bigint"


def test_one_folder_with_drifted_months_reads_as_one_table(spark, tmp_dir):
    from meterline.sources.trips import read_trip_months

    old = trips_df(spark, [trip(), trip(tip_amount=1.0)])
    old.coalesce(1).write.parquet(f"{tmp_dir}/landing/taxi_trips_2025-07")
    new = old.withColumn("passenger_count", F.lit(3.0)).withColumnRenamed("Airport_fee", "airport_fee")
    new.coalesce(1).write.parquet(f"{tmp_dir}/landing/taxi_trips_2025-11")
    got = read_trip_months(spark, [f"{tmp_dir}/landing"])
    assert got.count() == 4
    assert sorted(r.passenger_count for r in got.collect()) == [1, 1, 3, 3]
