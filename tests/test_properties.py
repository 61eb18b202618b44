from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.operators import cleaning, reports, warehouse
from rows import trip, trips_df

def _maybe(s):
    return st.one_of(st.none(), s)

trip_rows = st.lists(
    st.builds(
        lambda minute, secs, pax, dist, pu, do, pay, fare, tip, vendor, rate: trip(
            tpep_pickup_datetime=datetime(2025, 7, 1) + timedelta(minutes=minute),
            tpep_dropoff_datetime=datetime(2025, 7, 1) + timedelta(minutes=minute, seconds=secs),
            passenger_count=pax,
            trip_distance=dist,
            PULocationID=pu,
            DOLocationID=do,
            payment_type=pay,
            fare_amount=fare,
            total_amount=None if fare is None else fare + 3.5,
            tip_amount=tip,
            VendorID=vendor,
            RatecodeID=rate,
        ),
        st.integers(0, 60 * 24 * 3),
        st.integers(-60, 3600),
        _maybe(st.integers(0, 8)),
        _maybe(st.sampled_from([0.0, 0.5, 2.0, 12.5, float("nan")])),
        st.sampled_from([0, 1, 100, 161, 264, 265, 266]),
        st.sampled_from([1, 161, 265]),
        _maybe(st.integers(0, 9)),
        _maybe(st.sampled_from([-5.0, 0.0, 7.5, 20.0])),
        _maybe(st.sampled_from([0.0, 1.5])),
        st.sampled_from([1, 2, 3, 6, 7]),
        _maybe(st.sampled_from([1, 2, 6, 7, 99])),
    ),
    max_size=40,
).flatmap(lambda rows: st.just(rows + rows[: len(rows) // 3]))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(trip_rows)
def test_cleaning_and_dedup_are_idempotent_and_partition_the_input(spark, rows):
    raw = trips_df(spark, rows)
    clean = cleaning.clean_trips(raw)
    assert clean.count() + cleaning.rejected_trips(raw).count() == len(rows)
    assert cleaning.clean_trips(clean).exceptAll(clean).count() == 0
    fact = warehouse.build_fact(clean)
    again = warehouse.build_fact(fact.drop("id"))
    assert sorted(fact.collect()) == sorted(again.collect())


@SETTINGS
@given(trip_rows)
def test_report_counts_sum_to_the_fact(spark, rows):
    fact = warehouse.build_fact(cleaning.clean_trips(trips_df(spark, rows)))
    n = fact.count()
    assert sum(r.nb_trips for r in reports.trips_by_hour(fact).collect()) == n
    zones = spark.createDataFrame(
        [(i, f"Zone {i}", "Boro Zone", 1 + i % 7, f"B{1 + i % 7}") for i in range(1, 266)],
        "location_id int, zone_name string, service_zone string, borough_id int, borough_name string",
    )
    by_borough = reports.borough_metrics(fact, zones).collect()
    for role in ("pickup", "dropoff"):
        assert sum(r.volume for r in by_borough if r.role == role) == n
    trips = {r.RatecodeID: r.trips for r in reports.metric_by_rate_code(fact).collect()}
    assert len(trips) == 7 and sum(trips.values()) == n
