"""Zone sources: the zone lookup list and zone outlines.

Both are small, fixed reference files. The lookup arrives as CSV with a
header; outlines as a GeoJSON FeatureCollection, which is flattened to one
row per feature with its coordinates kept as JSON text, the layout the zone
operators read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import ZONE_LOOKUP_SCHEMA

# A GeoJSON feature collection; coordinates stay raw JSON text because their
# nesting depth differs between Polygon and MultiPolygon.
_GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("locationid", T.StringType()),
                                    T.StructField("zone", T.StringType()),
                                    T.StructField("borough", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone list from a CSV file with a header, with an explicit schema (no inference)."""
    return spark.read.option("header", "true").schema(ZONE_LOOKUP_SCHEMA).csv(path)


def read_zone_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Zone outlines from a GeoJSON FeatureCollection, one row per feature in file order.

    Columns: feature_index, locationid, zone, borough, geometry_type,
    coordinates (JSON text). A missing file raises; a feature without a
    geometry keeps NULL geometry columns, to be reported downstream.
    """
    doc = spark.read.schema(_GEOJSON_SCHEMA).option("multiLine", "true").json(path)
    features = doc.select(F.posexplode("features").alias("feature_index", "f"))
    return features.select(
        F.col("feature_index").cast("int"),
        F.col("f.properties.locationid").alias("locationid"),
        F.col("f.properties.zone").alias("zone"),
        F.col("f.properties.borough").alias("borough"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )
