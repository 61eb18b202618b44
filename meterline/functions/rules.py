"""Named row rules: trip cleaning, modelling bounds and quote-request checks.

Each rule is a boolean Column that is true when the row passes. A NULL in a
tested value makes the rule NULL, which a filter treats as failing; ``failed``
turns that into an explicit true. NaN compares greater than any number in
Spark, so the rules on doubles reject it explicitly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes the cleaning job accepts.
KNOWN_VENDORS = (1, 2, 6, 7)
KNOWN_RATECODES = (1, 2, 3, 4, 5, 6, 99)
KNOWN_PAYMENTS = (0, 1, 2, 3, 4, 5, 6)
ZONE_MIN, ZONE_MAX = 1, 265


def _positive_number(name: str) -> Column:
    c = F.col(name)
    return (c > 0) & ~F.isnan(c)


def cleaning_rules() -> list[tuple[str, Column]]:
    """The cleaning job's rules, in reporting order."""
    return [
        ("dropoff_after_pickup", F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")),
        ("passengers_positive", F.col("passenger_count") > 0),
        ("distance_positive", _positive_number("trip_distance")),
        ("fare_positive", _positive_number("fare_amount")),
        ("total_positive", _positive_number("total_amount")),
        ("pickup_zone_range", F.col("PULocationID").between(ZONE_MIN, ZONE_MAX)),
        ("dropoff_zone_range", F.col("DOLocationID").between(ZONE_MIN, ZONE_MAX)),
        ("vendor_known", F.col("VendorID").isin(*KNOWN_VENDORS)),
        ("ratecode_known", F.col("RatecodeID").isin(*KNOWN_RATECODES)),
        ("payment_known", F.col("payment_type").between(KNOWN_PAYMENTS[0], KNOWN_PAYMENTS[-1])),
    ]


def outlier_rules(
    max_distance: float = 50.0,
    min_fare: float = 2.5,
    max_fare: float = 150.0,
    max_zone_exclusive: int = 264,
    max_passengers_exclusive: int = 7,
) -> list[tuple[str, Column]]:
    """Modelling bounds: strict inequalities on distance, fare, total, duration, zones, riders."""
    dist, fare, total = F.col("trip_distance"), F.col("fare_amount"), F.col("total_amount")
    return [
        ("distance_range", (dist > 0) & (dist < max_distance) & ~F.isnan(dist)),
        ("total_positive", (total > 0) & ~F.isnan(total)),
        ("dropoff_after_pickup", F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")),
        ("pickup_zone_range", F.col("PULocationID") < max_zone_exclusive),
        ("dropoff_zone_range", F.col("DOLocationID") < max_zone_exclusive),
        ("fare_range", (fare > min_fare) & (fare < max_fare) & ~F.isnan(fare)),
        (
            "passengers_range",
            (F.col("passenger_count") > 0) & (F.col("passenger_count") < max_passengers_exclusive),
        ),
    ]


def all_pass(rules: list[tuple[str, Column]]) -> Column:
    """Conjunction for a filter; stays pushdown-friendly (no coalesce wrapper)."""
    return reduce(lambda a, b: a & b, [rule for _, rule in rules])


def failed(rule: Column) -> Column:
    """True when the rule is false or NULL."""
    return ~F.coalesce(rule, F.lit(False))


def failed_rule_names(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of every failing rule, in rule order."""
    return F.filter(
        F.array(*[F.when(failed(rule), F.lit(name)) for name, rule in rules]),
        lambda x: x.isNotNull(),
    )
