"""Join helpers that keep the large side in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bytes a dimension may take and still be broadcast to every task.
BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most about ``max_bytes``, else ``df`` unchanged.

    Rows are measured by their length as JSON, which counts long values such
    as polygon rings in full. Above the bound, the planner is left to pick a
    shuffle join, so a dimension that grows never overloads executors.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def with_time(fact: DataFrame, dim_time: DataFrame, instant: str = "tpep_pickup_datetime") -> DataFrame:
    """Fact rows with the calendar parts of one instant (inner join on the instant).

    Both sides are large, so this is a shuffle join; reports that only need
    calendar parts compute them from the instant instead, which gives the same
    rows because the calendar holds exactly the fact's instants.
    """
    parts = dim_time.withColumnRenamed("full_datetime", instant)
    return fact.join(parts, instant, "inner")


def with_location(fact: DataFrame, zones: DataFrame, role: str = "pickup", prefix: str = "") -> DataFrame:
    """Fact rows with the zone and borough of the pickup or dropoff zone (inner join).

    ``zones`` is ``location_with_borough``; it is broadcast after a size check.
    """
    key = "PULocationID" if role == "pickup" else "DOLocationID"
    labels = zones.select(
        F.col("location_id").alias(key),
        *[F.col(c).alias(f"{prefix}{c}") for c in ("zone_name", "service_zone", "borough_id", "borough_name")],
    )
    return fact.join(broadcast_if_small(labels), key, "inner")


def with_both_locations(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows with origin (``pu_``) and destination (``do_``) zone labels."""
    return with_location(with_location(fact, zones, "pickup", "pu_"), zones, "dropoff", "do_")


def with_all_members(members: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Every member of a dimension with its (pre-aggregated) figures, NULL where it has none.

    The aggregate, not the fact, is the right side, so the outer join moves
    one row per key instead of every trip.
    """
    return members.join(per_key, key, "left")


def with_code_dimension(fact: DataFrame, members: DataFrame, fact_key: str, member_key: str) -> DataFrame:
    """Fact rows with a code dimension's label (inner join; codes without members drop)."""
    return fact.join(broadcast_if_small(members.withColumnRenamed(member_key, fact_key)), fact_key, "inner")
