import json
import math
from datetime import datetime

from pyspark.sql import functions as F

from meterline.operators import geo, routing

SHAPES_SCHEMA = "feature_index int, locationid string, zone string, borough string, geometry_type string, coordinates string"


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _shapes(spark):
    # Made-up zone outlines for the test.
    with_hole = [_square(0.0, 0.0, 1.0, 1.0), _square(0.4, 0.4, 0.6, 0.6)]
    multi = [[_square(2.0, 0.0, 3.0, 1.0)], [_square(5.0, 5.0, 6.0, 6.0)]]
    overlap_early = [_square(0.9, 0.0, 1.9, 1.0)]
    rows = [
        (0, "10.0", "Holey ", "Queens", "Polygon", json.dumps(with_hole)),
        (1, "20", "Twin", "Bronx", "MultiPolygon", json.dumps(multi)),
        (2, "30", "Overlap", "Brooklyn", "Polygon", json.dumps(overlap_early)),
        (3, "264", "N/A", "Unknown", None, None),
        (4, "40", "Broken", "EWR", "Polygon", "[[[0.0, 0.0], [1.0"),  # deliberately truncated for the test
    ]
    return spark.createDataFrame(rows, SHAPES_SCHEMA)


def test_zone_polygons_rings_and_problems(spark):
    shapes = _shapes(spark)
    rings = {(r.feature_index, r.part, r.ring): r for r in geo.zone_polygons(shapes).collect()}
    assert set(rings) == {(0, 0, 0), (0, 0, 1), (1, 0, 0), (1, 1, 0), (2, 0, 0)}
    assert rings[(0, 0, 1)].is_hole and rings[(0, 0, 0)].location_id == 10 and rings[(0, 0, 0)].n_points == 5
    problems = {r.feature_index: r.problem for r in geo.zone_shape_problems(shapes).collect()}
    assert problems == {3: "missing geometry", 4: "malformed coordinates"}


def test_point_location_cases(spark):
    points = spark.createDataFrame(
        [
            (1, 0.2, 0.2),  # inside the first zone
            (2, 0.5, 0.5),  # in its hole
            (3, 1.0, 0.5),  # on its edge, but strictly inside the overlapping zone
            (10, 3.0, 0.5),  # on an edge of the multipolygon, in no other zone
            (4, 9.0, 9.0),  # outside every zone
            (5, 0.95, 0.5),  # in two zones: the earlier feature wins
            (6, 5.5, 5.5),  # in the second part of a multipolygon
            (7, float("nan"), 0.5),
            (8, None, 0.5),
            (9, 1.5, 0.5),  # only in the later overlapping zone
        ],
        "k int, lon double, lat double",
    )
    got = {r.k: (r.location_id, r.zone) for r in geo.locate_points(points, ["k"], "lon", "lat", _shapes(spark)).collect()}
    assert got == {
        1: (10, "Holey "),
        2: (264, "Unknown"),
        3: (30, "Overlap"),
        4: (264, "Unknown"),
        5: (10, "Holey "),
        6: (20, "Twin"),
        7: (264, "Unknown"),
        8: (264, "Unknown"),
        9: (30, "Overlap"),
        10: (264, "Unknown"),
    }


def test_route_reply_parsing(spark):
    # Made-up router replies for the test.
    ok = json.dumps({"code": "Ok", "routes": [{"distance": 1609.34, "duration": 120.0}], "waypoints": []})
    rows = [
        (1, datetime(2026, 1, 1, 10, 0), 200, ok),
        (2, datetime(2026, 1, 1, 10, 0), 200, json.dumps({"code": "NoRoute", "routes": []})),
        (3, datetime(2026, 1, 1, 10, 0), 200, json.dumps({"code": "Ok", "routes": []})),
        (4, datetime(2026, 1, 1, 10, 0), 200, ok[:30]),  # deliberately truncated for the test
        (5, datetime(2026, 1, 1, 10, 0), 429, None),
        (6, datetime(2026, 1, 1, 10, 0), 429, None),
        (6, datetime(2026, 1, 1, 10, 5), 200, ok),  # a later retry wins
        (7, datetime(2026, 1, 1, 10, 0), 400, ok),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, fetched_at timestamp_ntz, http_status int, body string")
    got = {r.request_id: (r.code, r.miles, r.minutes) for r in routing.route_features(df).collect()}
    assert got[1][0] == "Ok" and math.isclose(got[1][1], 1.0) and math.isclose(got[1][2], 2.0)
    assert got[2] == ("NoRoute", None, None)
    assert got[3] == ("Ok", None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None)
    assert got[6][0] == "Ok" and math.isclose(got[6][1], 1.0)
    assert got[7] == ("Ok", None, None)


def test_exact_medians_where_one_pair_and_distance_hold_most_rows(spark):
    from meterline.operators.quantiles import exact_group_medians

    rows = [(1, float(v), 1.0) for v in range(1, 1001)] + [(2, 5.0, None), (2, 7.0, 2.0), (3, float("nan"), 3.0), (3, 4.0, 4.0)]
    rows += [(4, 2.5, 9.0)] * 5000 + [(4, 1.0, 8.0)] * 10 + [(5, None, None)]
    df = spark.createDataFrame(rows, "g int, v double, w double").repartition(5)
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        got = {r.g: (r.median_v, r.median_w) for r in exact_group_medians(df, ["g"], ["v", "w"]).collect()}
        assert got == {1: (500.5, 1.0), 2: (6.0, 2.0), 3: (4.0, 3.5), 4: (2.5, 9.0)}
    spark.conf.unset("spark.sql.exchange.reuse")


def test_chains_of_routes_are_compared_without_shuffling_them(spark):
    legs = [(1, 2, 5.0, 1.0), (2, 3, 4.0, 1.0), (1, 3, 20.0, 2.0), (3, 1, 1.0, 1.0), (2, 1, 3.0, 1.0)]
    df = spark.createDataFrame(legs, "PULocationID int, DOLocationID int, minutes double, distance double")
    routes = df.select("PULocationID", "DOLocationID", F.struct("minutes", "distance").alias("route"))
    following = df.toDF("via", "to", "more", "further")
    best = routing.quicker_chains(routes, following, routes)
    assert {(r.PULocationID, r.DOLocationID, *r.found) for r in best.collect()} == {(1, 3, 9.0, 2.0), (3, 2, 6.0, 2.0)}
    plan = best._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1
