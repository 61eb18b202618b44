"""Snowflake warehouse: seeded code dimensions, locations, the fact and the calendar.

The fact holds one row per distinct clean trip with a content-derived key,
so the same trip keeps the same key on every run, whichever file it came in
and however the data is partitioned. Referential and key constraints are
checked by audit queries rather than enforced on write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.hashing import content_key
from meterline.schemas import FACT_INT_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS

# Payment codes and their labels.
PAYMENT_MEMBERS = [
    (0, "Flex Fare trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Rate codes and their labels.
RATECODE_MEMBERS = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Null/unknown"),
]

# Meter vendors and their names.
VENDOR_MEMBERS = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
]

# Boroughs and their codes; 7 holds unknown and out-of-city zones.
BOROUGH_MEMBERS = [
    (1, "Bronx"),
    (2, "Brooklyn"),
    (3, "EWR"),
    (4, "Manhattan"),
    (5, "Queens"),
    (6, "Staten Island"),
    (7, "Unknown"),
]
UNKNOWN_BOROUGH_ID = 7
UNKNOWN_ZONE_IDS = (264, 265)
WHITE_SPACE = " \t\n\r\f\v"

# Fact columns: key first, then the nineteen trip columns.
FACT_COLUMNS = ["id", *TRIP_COLUMNS]

FACT_FIELDS: list[tuple[str, T.DataType]] = [
    (n, T.IntegerType() if n in FACT_INT_COLUMNS else t) for n, t in TRIP_FIELDS
]


def _members(spark: SparkSession, rows, key: str, label: str) -> DataFrame:
    schema = T.StructType([T.StructField(key, T.IntegerType(), False), T.StructField(label, T.StringType(), False)])
    return spark.createDataFrame(rows, schema)


def dim_payment(spark: SparkSession) -> DataFrame:
    return _members(spark, PAYMENT_MEMBERS, "payment_id", "payment_type")


def dim_ratecode(spark: SparkSession) -> DataFrame:
    return _members(spark, RATECODE_MEMBERS, "RatecodeID", "description")


def dim_vendor(spark: SparkSession) -> DataFrame:
    return _members(spark, VENDOR_MEMBERS, "vendorID", "vendor_name")


def dim_borough(spark: SparkSession) -> DataFrame:
    return _members(spark, BOROUGH_MEMBERS, "borough_id", "borough_name")


def dim_location_rows(zone_lookup: DataFrame) -> DataFrame:
    """Location dimension: trimmed names, 'N/A' read as 'Unknown', borough codes.

    The borough code comes from a lookup expression over the seven seeded
    labels, so no join is needed and nothing depends on the lookup's size.
    """
    def text(c: str):
        trimmed = F.btrim(F.col(c), F.lit(WHITE_SPACE))
        return F.when(trimmed == F.lit("N/A"), F.lit("Unknown")).otherwise(trimmed)

    label_to_id = F.create_map(*[v for code, name in BOROUGH_MEMBERS for v in (F.lit(name), F.lit(code))])
    borough = F.btrim(F.col("Borough"), F.lit(WHITE_SPACE))
    borough_id = (
        F.when(F.col("LocationID").isin(*UNKNOWN_ZONE_IDS), F.lit(UNKNOWN_BOROUGH_ID))
        .when(borough.isin("Unknown", "N/A"), F.lit(UNKNOWN_BOROUGH_ID))
        .otherwise(F.try_element_at(label_to_id, borough))
    )
    return zone_lookup.select(
        F.col("LocationID").cast("int").alias("location_id"),
        text("Zone").alias("zone_name"),
        text("service_zone").alias("service_zone"),
        borough_id.cast("int").alias("borough_id"),
    )


def location_with_borough(dim_location: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Zones joined to their borough labels (inner): location_id, zone_name, borough_id, borough_name."""
    spark = spark or dim_location.sparkSession
    return dim_location.join(F.broadcast(dim_borough(spark)), "borough_id", "inner").select(
        "location_id", "zone_name", "service_zone", "borough_id", "borough_name"
    )


def fact_type_columns() -> list[Column]:
    """The nineteen trip columns with the three code columns narrowed to int."""
    return [F.col(n).try_cast("int").alias(n) if n in FACT_INT_COLUMNS else F.col(n) for n in TRIP_COLUMNS]


def conform_fact_types(clean: DataFrame) -> DataFrame:
    return clean.select(*fact_type_columns())


def with_trip_id(typed: DataFrame) -> DataFrame:
    """Prefix the content key ``id``; equal trips get equal ids on every run."""
    return typed.select(content_key(FACT_FIELDS).alias("id"), *TRIP_COLUMNS)


def build_fact(clean: DataFrame) -> DataFrame:
    """Typed, de-duplicated trips with their keys.

    ``dropDuplicates`` over the nineteen columns is a hash aggregate with a
    map-side partial step, so re-sent rows are collapsed before the shuffle.
    The key spans every column, so a hot zone or hour does not skew it.
    """
    return with_trip_id(conform_fact_types(clean).dropDuplicates(TRIP_COLUMNS))


def build_dim_time(fact: DataFrame) -> DataFrame:
    """One row per distinct pickup or dropoff instant, with calendar parts.

    A single scan emits both instants of each trip; the distinct is a hash
    aggregate with partial aggregation.
    """
    instants = fact.select(
        F.explode(F.array("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("full_datetime")
    ).where(F.col("full_datetime").isNotNull())
    ts = F.col("full_datetime")
    return instants.distinct().select(
        ts,
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        F.quarter(ts).cast("int").alias("quarter"),
    )


def _key_offenders(df: DataFrame, table: str, key: str) -> DataFrame:
    counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("k").isNull() | (F.col("rows") > 1)).select(
        F.lit(table).alias("table_name"), F.col("k").cast("string").alias("key_value"), "rows"
    )


def audit_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys that are NULL or occur more than once, per table.

    ``tables`` maps a table name to (DataFrame, key column). Each check is a
    grouped count with partial aggregation; empty output means all keys hold.
    """
    parts = [_key_offenders(df, name, key) for name, (df, key) in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """Non-null child values with no parent, counted (pre-aggregated before the anti join)."""
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("v"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # An anti join does not need unique parents, so no distinct (and no extra
    # shuffle) is spent on a large parent such as the calendar.
    parents = parent.select(F.col(parent_col).alias("v"))
    return values.join(parents, "v", "left_anti").select(
        F.lit(name).alias("reference"), F.col("v").cast("string").alias("child_value"), "rows"
    )


def audit_foreign_keys(references: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """References (name, child, child column, parent, parent column) that do not resolve.

    Child values are grouped first, so the anti join sees one row per
    distinct value rather than one per trip; a NULL reference is allowed.
    """
    parts = [_orphans(c, cc, p, pc, name) for name, c, cc, p, pc in references]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# The key of every warehouse table.
WAREHOUSE_KEYS = {
    "fact": "id",
    "dim_time": "full_datetime",
    "dim_location": "location_id",
    "payment": "payment_id",
    "ratecode": "RatecodeID",
    "vendor": "vendorID",
    "borough": "borough_id",
}

# References between them: name, child, its column, parent. They point at the parent's key.
WAREHOUSE_REFERENCES = [
    ("fact.VendorID", "fact", "VendorID", "vendor"),
    ("fact.RatecodeID", "fact", "RatecodeID", "ratecode"),
    ("fact.payment_type", "fact", "payment_type", "payment"),
    ("fact.PULocationID", "fact", "PULocationID", "dim_location"),
    ("fact.DOLocationID", "fact", "DOLocationID", "dim_location"),
    ("fact.pickup", "fact", "tpep_pickup_datetime", "dim_time"),
    ("fact.dropoff", "fact", "tpep_dropoff_datetime", "dim_time"),
    ("dim_location.borough_id", "dim_location", "borough_id", "borough"),
]


def warehouse_tables(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> dict[str, DataFrame]:
    """The seven tables of a warehouse, with the four fixed code dimensions, by the names audits use."""
    spark = fact.sparkSession
    return {
        "fact": fact, "dim_time": dim_time, "dim_location": dim_location, "payment": dim_payment(spark),
        "ratecode": dim_ratecode(spark), "vendor": dim_vendor(spark), "borough": dim_borough(spark),
    }


def warehouse_references(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, DataFrame, str]]:
    """The eight references of the warehouse, for ``audit_foreign_keys``."""
    return [(name, tables[child], column, tables[parent], WAREHOUSE_KEYS[parent]) for name, child, column, parent in WAREHOUSE_REFERENCES]


def warehouse_keys(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str]]:
    """The seven tables and keys of the warehouse, for ``audit_primary_keys``."""
    return {name: (tables[name], key) for name, key in WAREHOUSE_KEYS.items()}
