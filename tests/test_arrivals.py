"""Jobs that keep state, called again after a monthly file has arrived; zone shapes that are damaged."""

import json

import pytest
from meterline.operators import geo
from meterline.plans import  warehouse
from meterline.sources.trips import read_trip_months


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_reader_takes_files_of_any_name(spark, sf0001, tmp_dir):
    import shutil

    shutil.copy(f"{sf0001}/trip_records.parquet", f"{tmp_dir}/a.parquet")
    shutil.copy(f"{sf0001}/trip_records.parquet", f"{tmp_dir}/b.parq")
    shutil.copy(f"{sf0001}/trip_records_v2.parquet", f"{tmp_dir}/c")
    one = spark.read.parquet(f"{sf0001}/trip_records.parquet").count()
    two = spark.read.parquet(f"{sf0001}/trip_records_v2.parquet").count()
    assert read_trip_months(spark, [tmp_dir]).count() == 2 * one + two


# Invented shapes: each is damaged in one way.
SQUARE = [[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]
HOLE = [[0.4, 0.4], [0.4, 0.6], [0.6, 0.6], [0.6, 0.4], [0.4, 0.4]]


@pytest.mark.parametrize("coordinates", [[], {"a": 1}, [1, 2, 3], [[[0.0, 0.0], [1.0, 1.0]]], [[[0.0, 0.0], [1.0, 1.0]], HOLE]])
def test_damaged_shapes_are_reported_and_hold_no_point(spark, coordinates):
    rows = [(0, "7", "Z", "B", "Polygon", json.dumps(coordinates)), (1, "8", "Y", "B", "Polygon", json.dumps([SQUARE, HOLE]))]
    shapes = spark.createDataFrame(rows, "feature_index int, locationid string, zone string, borough string, geometry_type string, coordinates string")
    assert [(r.feature_index, r.problem) for r in geo.zone_shape_problems(shapes).collect()] == [(0, "malformed coordinates")]
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.1, 0.2)], "p int, lon double, lat double")
    found = {r.p: r.location_id for r in geo.locate_points(points, ["p"], "lon", "lat", shapes).collect()}
    assert found == {1: 264, 2: 8}
