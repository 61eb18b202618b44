"""Scatter cells, quantiles over spans of months, and routes by way of other zones."""

import math

import pytest
from compare import assert_same_rows
from rows import trip, trips_df
from meterline.operators import distributions, routing
from meterline.operators.warehouse import build_fact
from meterline.plans import dashboard, quoting


def test_scatter_equals_reference_sql(spark, sf001):
    assert_same_rows(dashboard.measure_scatter(spark, sf001), dashboard.MEASURE_SCATTER_SQL, sf001)


def test_scatter_of_odd_values(spark):
    # Made-up trips: no tip is positive, one distance is unknown, one total is far above the rest.
    rows = [trip(trip_distance=float(i), tip_amount=-1.0, total_amount=float(i)) for i in range(1, 101)]
    rows += [trip(trip_distance=float("nan"), tip_amount=None, total_amount=1e9)]
    found = distributions.measure_scatter(build_fact(trips_df(spark, rows))).collect()
    totals = {pair: sum(r.trips for r in found if (r.x, r.y) == pair) for pair in {(r.x, r.y) for r in found}}
    assert len(totals) == 10
    assert totals["trip_distance", "total_amount"] == totals["trip_distance", "tip_amount"] == 100
    assert totals["fare_amount", "total_amount"] == 101
    assert {r.y_cell for r in found if r.y == "tip_amount"} == {0}
    assert distributions.measure_scatter(build_fact(trips_df(spark, []))).collect() == []


def quickest(legs):
    """Minutes between all zones by trying every zone as a stop on the way."""
    zones = {z for pair in legs for z in pair}
    best = dict(legs)
    for via in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), math.inf), best[a, via] + best[via, b])
    return best


def test_routes_by_way_of_other_zones(spark, sf001):
    legs = {(1, 2): 5.0, (2, 3): 4.0, (1, 3): 20.0, (3, 4): 1.0, (5, 5): 2.0, (4, 264): 1.0}
    table = spark.createDataFrame([(a, b, 1, m / 2, m) for (a, b), m in legs.items()],
                                  "PULocationID int, DOLocationID int, trips long, median_distance double, median_minutes double")
    found = {(r.PULocationID, r.DOLocationID): (r.known, r.minutes, r.distance) for r in routing.chained_routes(table).collect()}
    assert found == {(1, 2): (True, 5, 2.5), (2, 3): (True, 4, 2), (1, 3): (True, 20, 10), (3, 4): (True, 1, 0.5), (2, 4): (False, 5, 2.5), (1, 4): (False, 10, 5)}

    history = quoting.zone_pair_history(spark, sf001).where("PULocationID < 80 and DOLocationID < 80 and PULocationID <> DOLocationID")
    legs = {(r.PULocationID, r.DOLocationID): r.median_minutes for r in history.collect()}
    expected = quickest(legs) | legs
    found = {(r.PULocationID, r.DOLocationID): r for r in routing.chained_routes(history).collect()}
    assert set(found) == set(expected)
    assert all(r.minutes == pytest.approx(expected[pair]) and r.known == (pair in legs) for pair, r in found.items())
