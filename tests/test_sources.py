import json
import os

import pyarrow.parquet as pq
from meterline.operators import geo
from meterline.sources.zones import read_zone_geojson, read_zone_lookup


def test_zone_lookup_csv_keeps_literal_na(spark, tmp_dir):
    path = os.path.join(tmp_dir, "lookup.csv")  # made-up zones for the test
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Airfield","EWR"\n264,"Unknown","N/A","N/A"\n')
    rows = read_zone_lookup(spark, path).collect()
    assert [tuple(r) for r in rows] == [(1, "EWR", "Airfield", "EWR"), (264, "Unknown", "N/A", "N/A")]


def test_geojson_features_feed_zone_location(spark, tmp_dir):
    # A made-up feature collection for the test, not a real zone file.
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"locationid": 57.0, "zone": "A", "borough": "Queens"},
             "geometry": {"type": "Polygon", "coordinates": square}},
            {"type": "Feature", "properties": {"locationid": "264", "zone": "N/A", "borough": "Unknown"},
             "geometry": None},
            {"type": "Feature", "properties": {"locationid": "9", "zone": "B", "borough": "Bronx"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[2.0, 0.0], [3.0, 0.0], [3.0, 1.0], [2.0, 0.0]]]]}},
        ],
    }
    path = os.path.join(tmp_dir, "zones.geojson")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    shapes = read_zone_geojson(spark, path)
    assert [r.feature_index for r in shapes.collect()] == [0, 1, 2]
    rings = geo.zone_polygons(shapes).collect()
    assert {(r.feature_index, r.location_id, r.part) for r in rings} == {(0, 57, 0), (2, 9, 0)}
    assert [r.feature_index for r in geo.zone_shape_problems(shapes).collect()] == [1]
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 2.6, 0.2)], "k int, lon double, lat double")
    got = {r.k: r.location_id for r in geo.locate_points(points, ["k"], "lon", "lat", shapes).collect()}
    assert got == {1: 57, 2: 9}
