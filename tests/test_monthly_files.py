"""Warehouses that follow their monthly files, on a few trips made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from rows import BASE, minutes, trip, trips_df

from meterline.operators.cleaning import clean_trips
from meterline.operators.warehouse import FACT_COLUMNS, build_dim_time, build_fact, dim_location_rows, warehouse_tables
from meterline.plans.builds import publish_build, table_in_service
from meterline.plans.dashboard_history import load_figures, record_load
from meterline.plans.refresh import refresh_months
from meterline.plans import restatement
from meterline.plans.restatement import replace_files, restated_dim_time, restated_fact

JULY, AUGUST = "taxi_trips_2025-07.parquet", "taxi_trips_2025-08.parquet"


def ride(file, start, **changes):
    at = BASE["tpep_pickup_datetime"] + minutes(start)
    return trip(source_file=file, tpep_pickup_datetime=at, tpep_dropoff_datetime=at + minutes(10), **changes)


def same(one, other):
    return sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


def assert_in_step(spark, root, rows):
    """The stored warehouse is what a full load of ``rows`` gives."""
    fact = build_fact(clean_trips(trips_df(spark, rows)))
    assert same(restated_fact(spark, root), fact.select(*FACT_COLUMNS))
    assert same(restated_dim_time(spark, root), build_dim_time(fact))


def test_a_trip_goes_when_its_last_file_drops_it(spark, tmp_dir):
    root = f"{tmp_dir}/warehouse"
    month = 60 * 24 * 31
    july = [ride(JULY, 0), ride(JULY, 0), ride(JULY, 5), ride(JULY, 9), ride(JULY, month - 5)]
    august = [ride(AUGUST, 5), ride(AUGUST, month)]
    replace_files(spark, root, clean_trips(trips_df(spark, july + august)), [JULY, AUGUST])
    assert_in_step(spark, root, july + august)

    # The trip at minute 5 stays, as August holds it too; the one at 9 has another vendor now, and one equals August's.
    again = [ride(JULY, 0), ride(JULY, 9, VendorID=2), ride(JULY, month)]
    changes = replace_files(spark, root, clean_trips(trips_df(spark, again)), [JULY])
    found = {(r.change, r.tpep_pickup_datetime, r.VendorID) for r in changes.collect()}
    at = lambda start: BASE["tpep_pickup_datetime"] + minutes(start)
    assert found == {("removed", at(9), 1), ("removed", at(month - 5), 1), ("added", at(9), 2)}
    assert_in_step(spark, root, again + august)
    assert replace_files(spark, root, clean_trips(trips_df(spark, again)), [JULY]).collect() == []
    assert_in_step(spark, root, again + august)

    replace_files(spark, root, clean_trips(trips_df(spark, august)), [JULY])  # July has no row any more
    assert_in_step(spark, root, august)
    replace_files(spark, root, clean_trips(trips_df(spark, july)), [AUGUST])
    assert restated_fact(spark, root).collect() == [] and restated_dim_time(spark, root).collect() == []


def test_figures_of_every_load_equal_a_full_computation(spark, tmp_dir):
    root = f"{tmp_dir}/figures"
    july = [ride(JULY, i, tip_amount=tip, total_amount=total) for i, (tip, total) in enumerate(
        [(0.1, 10.1), (float("nan"), 20.2), (None, float("inf")), (0.3, 1e12)])]
    arrivals = [(JULY, july), (AUGUST, [ride(AUGUST, 0, tip_amount=0.1, total_amount=10.1), ride(AUGUST, 100, PULocationID=7)]), (JULY, july[:2])]
    in_place = {}
    for load, (file, rows) in enumerate(arrivals, start=1):
        record_load(spark, root, load, replace_files(spark, root, clean_trips(trips_df(spark, rows)), [file]))
        in_place[file] = rows
        fact = build_fact(clean_trips(trips_df(spark, sum(in_place.values(), []))))
        money = lambda c: F.sum(F.when(F.isnan(c), 0.0).otherwise(F.coalesce(c, F.lit(0.0))))
        expected = {str(r[0]): tuple(r)[1:] for r in fact.groupBy("PULocationID").agg(F.count("*"), money("total_amount"), money("tip_amount")).collect()}
        stored = load_figures(spark, root).where((F.col("load") == load) & (F.col("report") == "pickup_zone"))
        assert {r.member: (r.trips, r.revenue, r.tips) for r in stored.collect()} == {k: pytest.approx(v) for k, v in expected.items()}
    assert load_figures(spark, root).where("load = 1 and report = 'all'").first().revenue == float("inf")
    assert {r.report for r in load_figures(spark, root).collect()} == {
        "all", "hour", "weekday", "pickup_zone", "dropoff_zone", "vendor", "rate", "payment"}
    assert load_figures(spark, f"{tmp_dir}/nothing").collect() == []


def locations(spark):
    zones = [(100, "Manhattan", "A", "Yellow Zone"), (101, "Queens", "B", "Boro Zone")]
    return spark.createDataFrame(zones, "LocationID int, Borough string, Zone string, service_zone string")


def test_a_faulty_build_leaves_the_old_one_in_service(spark, tmp_dir):
    root = f"{tmp_dir}/service"
    fact = build_fact(clean_trips(trips_df(spark, [ride(JULY, 0), ride(JULY, 5)])))
    tables = warehouse_tables(fact, build_dim_time(fact), dim_location_rows(locations(spark)))
    assert table_in_service(spark, root, "fact") is None
    assert publish_build(spark, root, tables).accepted
    more = build_fact(clean_trips(trips_df(spark, [ride(JULY, i) for i in range(4)])))
    spoilt = tables | {"fact": more.unionByName(more.limit(1)), "dim_time": build_dim_time(more), "vendor": tables["vendor"].where("vendorID <> 1")}
    verdict = publish_build(spark, root, spoilt)
    assert not verdict.accepted and len(verdict.faults) == 15
    assert {check: n for check, n in verdict.faults.items() if n} == {"key.fact": 1, "fact.VendorID": 1}
    assert same(table_in_service(spark, root, "fact"), fact) and table_in_service(spark, root, "vendor").count() == 4
    assert publish_build(spark, root, spoilt | {"fact": more, "vendor": tables["vendor"]}).accepted
    assert same(table_in_service(spark, root, "fact"), more)


def test_refresh_reports_every_month_and_loads_those_that_landed(spark, tmp_dir):
    source, root = f"{tmp_dir}/source", f"{tmp_dir}/warehouse"
    trips_df(spark, [ride(JULY, 0), ride(JULY, 0), ride(JULY, 1, fare_amount=-1.0)]).drop("source_file").write.parquet(f"{source}/{JULY}")
    october = "taxi_trips_2025-10.parquet"
    trips_df(spark, [ride(october, 0), ride(october, 7)]).drop("source_file").coalesce(1).write.parquet(f"{tmp_dir}/part")
    part = next(name for name in os.listdir(f"{tmp_dir}/part") if name.endswith(".parquet"))
    os.link(f"{tmp_dir}/part/{part}", f"{source}/{october}")  # one month is a folder, the other a single file
    trips_df(spark, [ride(AUGUST, 3)]).write.parquet(f"{source}/taxi_trips_2025-11.parquet")  # not asked for
    locations(spark).write.option("header", "true").csv(f"{tmp_dir}/zones")
    for _ in range(2):
        found = refresh_months(spark, source, f"{tmp_dir}/zones", "2025-07", "2025-10", root)
        assert [tuple(r) for r in found.orderBy("source_file").collect()] == [
            (JULY, "landed", 3, 2, 1), (AUGUST, "failed", None, None, None),
            ("taxi_trips_2025-09.parquet", "failed", None, None, None), (october, "landed", 2, 2, 1)]
        assert table_in_service(spark, root, "fact").count() == 2
        assert table_in_service(spark, root, "dim_location").count() == 2
        assert table_in_service(spark, root, "clean_trips").count() == 4


def test_trips_of_a_single_file_are_not_sorted_by_key_to_find_repeats(spark):
    rows = trips_df(spark, [trip(), trip(), trip(PULocationID=7)])
    after = restatement.trips_by_file(rows, ["taxi_trips_2025-07.parquet"]).localCheckpoint()
    none = after.limit(0).localCheckpoint()
    once, several = (restatement.changed_trips(none, after, none, repeats=r) for r in (False, True))
    assert once.count() == several.count() == 2 and once.exceptAll(several).isEmpty()
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString()
