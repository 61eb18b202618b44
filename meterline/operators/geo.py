"""Zone shapes and point-to-zone assignment.

Shapes arrive as one row per feature with the geometry coordinates as JSON
text. They are parsed once into typed rings; points are matched to zones by
an equi-join on a grid cell against the (small, size-checked) table of cells
each zone part covers, then confirmed with an exact point-in-polygon test.
No point is compared with every zone, and no point table is shuffled to
meet the shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.geometry import strictly_inside
from meterline.operators.joins import broadcast_if_small

POLYGON_JSON = "array<array<array<double>>>"
MULTIPOLYGON_JSON = "array<array<array<array<double>>>>"
UNKNOWN_ZONE = (264, "Unknown", "Unknown")
DEFAULT_CELL_DEGREES = 0.01


def _parsed_parts():
    coords, kind = F.col("coordinates"), F.col("geometry_type")
    valid = F.try_parse_json(coords).isNotNull()
    return (
        F.when(valid & (kind == "Polygon"), F.array(F.from_json(coords, POLYGON_JSON)))
        .when(valid & (kind == "MultiPolygon"), F.from_json(coords, MULTIPOLYGON_JSON))
    )


def _ring_ok(r):
    """At least three points with both coordinates; false for a missing ring."""
    points = F.forall(r, lambda p: (F.size(p) >= 2) & F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull())
    return F.coalesce((F.size(r) >= 3) & points, F.lit(False))


def _any_usable_part():
    return F.coalesce(F.exists(_parsed_parts(), lambda rings: _ring_ok(F.get(rings, F.lit(0)))), F.lit(False))


def shape_parts(zone_shapes: DataFrame) -> DataFrame:
    """One row per (feature, part) with its rings, for parts with a usable outer ring, which comes first."""
    parsed = zone_shapes.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        F.trim(F.col("locationid")).try_cast("double").try_cast("int").alias("location_id"),
        "zone",
        "borough",
        _parsed_parts().alias("parts"),
    ).where(F.col("parts").isNotNull())
    return parsed.select(
        "feature_index", "location_id", "zone", "borough", F.posexplode("parts").alias("part", "rings")
    ).where(_ring_ok(F.get("rings", F.lit(0))))


def zone_polygons(zone_shapes: DataFrame) -> DataFrame:
    """One row per ring of every usable feature: part, ring number, hole flag, point count."""
    parts = shape_parts(zone_shapes)
    return parts.select(
        "feature_index", "location_id", "part", F.posexplode("rings").alias("ring", "points")
    ).select(
        "feature_index",
        "location_id",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        (F.col("ring") > 0).alias("is_hole"),
        F.size("points").cast("int").alias("n_points"),
    )


def zone_shape_problems(zone_shapes: DataFrame) -> DataFrame:
    """Features without usable geometry, with the reason."""
    kind = F.col("geometry_type")
    problem = (
        F.when(kind.isNull() | F.col("coordinates").isNull(), F.lit("missing geometry"))
        .when(~kind.isin("Polygon", "MultiPolygon"), F.lit("unsupported geometry type"))
        .when(~_any_usable_part(), F.lit("malformed coordinates"))
    )
    return zone_shapes.select("feature_index", "locationid", "zone", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def zone_part_table(zone_shapes: DataFrame) -> DataFrame:
    """Per (feature, part): outer ring, holes, all rings of the feature, bounding box."""
    # The outer ring is known to be usable, so it stays first and no hole takes its place.
    parts = shape_parts(zone_shapes).withColumn("rings", F.filter("rings", _ring_ok))
    all_rings = parts.groupBy("feature_index").agg(F.flatten(F.collect_list("rings")).alias("feature_rings"))
    outer = F.get("rings", F.lit(0))
    lons = F.transform(outer, lambda p: F.get(p, F.lit(0)))
    lats = F.transform(outer, lambda p: F.get(p, F.lit(1)))
    return parts.join(all_rings, "feature_index").select(
        "feature_index",
        "location_id",
        "zone",
        "borough",
        "part",
        outer.alias("outer"),
        F.slice("rings", F.lit(2), F.size("rings")).alias("holes"),
        "feature_rings",
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )


def zone_cells(part_table: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """(cell_x, cell_y) -> (feature_index, part) for every grid cell a part's box touches."""
    def span(lo: str, hi: str):
        return F.sequence(F.floor(F.col(lo) / cell).cast("long"), F.floor(F.col(hi) / cell).cast("long"))

    return part_table.select(
        "feature_index",
        "part",
        F.explode(span("min_lon", "max_lon")).alias("cell_x"),
        span("min_lat", "max_lat").alias("ys"),
    ).select("feature_index", "part", "cell_x", F.explode("ys").alias("cell_y"))


def _candidates(points: DataFrame, lon: str, lat: str, zone_shapes: DataFrame, cell: float) -> DataFrame:
    """Every point with each zone part whose grid cell it shares, and whether it is strictly inside.

    Both joins are left joins to broadcast tables that depend only on the
    zone file (size-checked), so the point table is never shuffled here and
    points outside every cell, or with a NULL or NaN coordinate, are kept.
    """
    parts = zone_part_table(zone_shapes)
    cells = broadcast_if_small(zone_cells(parts, cell))
    shapes = broadcast_if_small(parts.drop("min_lon", "max_lon", "min_lat", "max_lat"))
    x, y = F.col(lon), F.col(lat)
    usable = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    framed = points.select(
        "*",
        F.when(usable, F.floor(x / cell).cast("long")).alias("cell_x"),
        F.when(usable, F.floor(y / cell).cast("long")).alias("cell_y"),
    )
    joined = framed.join(cells, ["cell_x", "cell_y"], "left").join(shapes, ["feature_index", "part"], "left")
    inside = F.col("feature_index").isNotNull() & strictly_inside(
        F.col("outer"), F.col("holes"), F.col("feature_rings"), x, y
    )
    return joined.withColumn("inside", F.coalesce(inside, F.lit(False)))


def _first_containing(condition=None):
    """The containing zone with the lowest feature index (NULL when none), as an aggregate."""
    hit = F.col("inside") if condition is None else F.col("inside") & condition
    return F.min_by(F.struct("location_id", "zone", "borough"), F.when(hit, F.col("feature_index")))


def _zone_or_unknown(z: str, prefix: str) -> list:
    uid, uzone, uborough = UNKNOWN_ZONE
    return [
        F.coalesce(F.col(f"{z}.location_id"), F.lit(uid)).cast("int").alias(f"{prefix}location_id"),
        F.coalesce(F.col(f"{z}.zone"), F.lit(uzone)).alias(f"{prefix}zone"),
        F.coalesce(F.col(f"{z}.borough"), F.lit(uborough)).alias(f"{prefix}borough"),
    ]


def locate_points(
    points: DataFrame,
    keys: list[str],
    lon: str,
    lat: str,
    zone_shapes: DataFrame,
    cell: float = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """Zone of each point: the lowest-numbered feature strictly containing it, else 264 'Unknown'.

    Points with equal ``keys`` must be copies of one point. Cells and shapes
    depend only on the zone file, so both are broadcast (after a size check);
    the one shuffle is the grouped choice among a point's few candidates,
    which merges partial results.
    """
    best = _candidates(points, lon, lat, zone_shapes, cell).groupBy(*keys).agg(_first_containing().alias("z"))
    return best.select(*keys, *_zone_or_unknown("z", ""))


def locate_zones(requests: DataFrame, zone_shapes: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Pickup and dropoff zones of each distinct request (one copy per id, see ``distinct_requests``).

    After the copy is chosen, one grouped pass per request picks both roles'
    zones, so no join back or pivot shuffle is needed.
    """
    from meterline.operators.features import distinct_requests

    requests = distinct_requests(requests)
    roles = F.array(
        F.struct(F.lit("pu").alias("role"), F.col("pickup_lon").alias("lon"), F.col("pickup_lat").alias("lat")),
        F.struct(F.lit("do").alias("role"), F.col("dropoff_lon").alias("lon"), F.col("dropoff_lat").alias("lat")),
    )
    points = requests.select("request_id", F.inline(roles))
    best = _candidates(points, "lon", "lat", zone_shapes, cell).groupBy("request_id").agg(
        _first_containing(F.col("role") == "pu").alias("pu"),
        _first_containing(F.col("role") == "do").alias("do"),
    )
    return best.select("request_id", *_zone_or_unknown("pu", "pu_"), *_zone_or_unknown("do", "do_"))
