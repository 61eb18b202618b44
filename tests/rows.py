"""Builders for small trip rows made up for the operator tests (not real trips)."""

from datetime import datetime, timedelta

from meterline.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS

BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=datetime(2025, 7, 7, 8, 0, 0),
    tpep_dropoff_datetime=datetime(2025, 7, 7, 8, 10, 0),
    passenger_count=1,
    trip_distance=2.0,
    RatecodeID=1,
    store_and_fwd_flag="N",
    PULocationID=100,
    DOLocationID=101,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=16.0,
    congestion_surcharge=2.5,
    Airport_fee=0.0,
    source_file="taxi_trips_2025-07.parquet",
)


def trip(**changes):
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in [*TRIP_COLUMNS, "source_file"])


def trips_df(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def minutes(n):
    return timedelta(minutes=n)
