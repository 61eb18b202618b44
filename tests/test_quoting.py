import math

import pytest

from compare import assert_same_rows
from meterline.plans import quoting

SQL_JOBS = [
    (quoting, "validate_fare_requests"),
    (quoting, "route_features"),
    (quoting, "zone_pair_history"),
    (quoting, "zone_polygons"),
    (quoting, "zone_shape_problems"),
    (quoting, "locate_zones"),
    (quoting, "estimate_routes"),
]


@pytest.mark.parametrize("module,name", SQL_JOBS, ids=[n for _, n in SQL_JOBS])
def test_job_matches_reference_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(df, getattr(module, f"{name.upper()}_SQL"), sf001)


def test_paid_fares_cancel_reversals_and_count_repeats_once(spark):
    # Made-up charges: request 1 was charged, reversed and charged again, with a repeated row; request 2 was reversed.
    rows = [(1, 1, 23.0, 3.0), (1, 3, -23.0, -3.0), (1, 1, 18.0, 3.0), (1, 1, 18.0, 3.0), (2, 1, 9.0, 1.0), (2, 3, -9.0, -1.0),
            (3, 1, None, 1.0), (4, 1, 8.0, float("nan")), (5, 1, 8.0, 1.0), (5, 1, 4.0, None)]
    charges = spark.createDataFrame(rows, "request_id long, payment_type long, total_amount double, tip_amount double")
    assert {r.request_id: r.paid_fare for r in quoting.paid_fares(charges).collect()} == {1: 15.0, 5: 7.0}


def test_quote_accuracy_covers_paid_quotes(spark, sf001):
    rows = quoting.quote_accuracy(spark, sf001).collect()
    assert rows and len({r.request_id for r in rows}) == len(rows)
    assert all(math.isclose(r.error, r.quoted_fare - r.paid_fare) for r in rows)
    by_day = spark.read.parquet(quoting.quote_errors_dir(spark, sf001)).collect()
    assert sum(r.requests for r in by_day) == len(rows)


def _inside(ring, x, y):
    inside = False
    n = len(ring)
    for i in range(n):
        (xi, yi), (xj, yj) = ring[i][:2], ring[(i + 1) % n][:2]
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


def _on_edge(ring, x, y):
    n = len(ring)
    for i in range(n):
        (xi, yi), (xj, yj) = ring[i][:2], ring[(i + 1) % n][:2]
        if (xj - xi) * (y - yi) - (yj - yi) * (x - xi) == 0 and min(xi, xj) <= x <= max(xi, xj) and min(
            yi, yj
        ) <= y <= max(yi, yj):
            return True
    return False


def _brute_zone(features, x, y):
    if x is None or y is None or math.isnan(x) or math.isnan(y):
        return (264, "Unknown", "Unknown")
    for idx, loc, zone, borough, parts in features:
        rings = [r for part in parts for r in part]
        if any(_on_edge(r, x, y) for r in rings):
            continue
        for part in parts:
            if _inside(part[0], x, y) and not any(_inside(h, x, y) for h in part[1:]):
                return (loc, zone, borough)
    return (264, "Unknown", "Unknown")
