"""Table schemas: raw trips, the warehouse, zones and quote requests."""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen trip columns in their original order and raw types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
SOURCE_FILE = "source_file"

RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS] + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)

# The warehouse narrows these three codes from bigint to int.
FACT_INT_COLUMNS = ("passenger_count", "RatecodeID", "payment_type")

FACT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), False)]
    + [
        T.StructField(n, T.IntegerType() if n in FACT_INT_COLUMNS else t, True)
        for n, t in TRIP_FIELDS
    ]
)

DIM_TIME_SCHEMA = T.StructType(
    [
        T.StructField("full_datetime", T.TimestampNTZType(), False),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("quarter", T.IntegerType(), True),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType(), False),
        T.StructField("zone_name", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
        T.StructField("borough_id", T.IntegerType(), True),
    ]
)

ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# Column names and numeric types of one fare-model feature row.
FEATURE_FIELDS: list[tuple[str, T.DataType]] = [
    ("hour", T.IntegerType()),
    ("day", T.IntegerType()),
    ("duration", T.DoubleType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("passenger_count", T.IntegerType()),
    ("RatecodeID", T.IntegerType()),
    ("VendorID", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
]
FEATURE_COLUMNS: list[str] = [n for n, _ in FEATURE_FIELDS]
CATEGORICAL_FEATURES: list[str] = ["hour", "day", "PULocationID", "DOLocationID", "RatecodeID", "VendorID"]
NUMERIC_FEATURES: list[str] = ["duration", "passenger_count", "trip_distance"]
LABEL = "final_amount"
