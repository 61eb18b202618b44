"""Cleaning and raw-data profiling operators.

All of these are single scans followed by hash aggregates with map-side
partial aggregation, so a file or code that holds a large share of the rows
never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.rules import (
    all_pass,
    cleaning_rules,
    failed,
    failed_rule_names,
    outlier_rules,
)
from meterline.schemas import SOURCE_FILE, TRIP_COLUMNS

REJECTED_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "total_amount",
    SOURCE_FILE,
]

CODE_COLUMNS = [
    "VendorID",
    "RatecodeID",
    "payment_type",
    "store_and_fwd_flag",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
]


def clean_trips(raw: DataFrame) -> DataFrame:
    """Rows passing every cleaning rule, unchanged (repeats kept).

    The range and set rules reach the Parquet scan as pushed filters; the
    pickup/dropoff comparison runs right after it.
    """
    return raw.where(all_pass(cleaning_rules()))


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with every failing rule named in order."""
    flagged = raw.withColumn("failed_rules", failed_rule_names(cleaning_rules()))
    return flagged.where(F.size("failed_rules") > 0).select(*REJECTED_COLUMNS, "failed_rules")


def rule_failure_counts(raw: DataFrame) -> DataFrame:
    """Per rule: rows breaking it and the total row count, in one pass."""
    rules = cleaning_rules()
    row = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(failed(rule)).alias(name) for name, rule in rules],
    )
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed_rows")) for name, _ in rules])
        ).alias("r"),
        "raw_rows",
    ).select("r.rule", "r.failed_rows", "raw_rows")


def trip_groups(clean: DataFrame) -> DataFrame:
    """One row per distinct nineteen-column trip: copies and sorted source files.

    The grouping is one hash shuffle of the clean rows; ``files`` is bounded by
    the number of monthly files, never by the number of copies.
    """
    return clean.groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_set(SOURCE_FILE)).alias("files"),
    )


def duplicate_trip_groups(clean: DataFrame) -> DataFrame:
    """Trips that occur more than once across the files (NULL equals NULL)."""
    return trip_groups(clean).where(F.col("copies") > 1)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Per file and overall (``ALL``): rows read, rows kept, distinct kept trips.

    Clean rows are grouped by trip content once; each trip then counts for
    every file that holds it and once for ``ALL``.
    """
    keep = F.coalesce(all_pass(cleaning_rules()), F.lit(False))
    none = F.lit(0).cast("bigint")
    rows = raw.select(F.explode(F.array(F.col(SOURCE_FILE), F.lit("ALL"))).alias(SOURCE_FILE), keep.alias("keep"))
    rows = rows.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if("keep").alias("clean_rows"))
    trips = trip_groups(clean_trips(raw)).select(F.explode(F.array_append("files", F.lit("ALL"))).alias(SOURCE_FILE))
    trips = trips.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("distinct_clean_rows"))
    empty = raw.sparkSession.range(1).select(F.lit("ALL").alias(SOURCE_FILE))  # the total is there without any row, too
    counts = ["raw_rows", "clean_rows", "distinct_clean_rows"]
    parts = rows.unionByName(trips, allowMissingColumns=True).unionByName(empty, allowMissingColumns=True)
    return parts.groupBy(SOURCE_FILE).agg(*[F.coalesce(F.sum(c), none).alias(c) for c in counts])


def file_month_start(source_file: str = SOURCE_FILE):
    """First instant of the YYYY-MM month named in a monthly file's name."""
    year = F.regexp_extract(F.col(source_file), r"(\d{4})-(\d{2})", 1)
    month = F.regexp_extract(F.col(source_file), r"(\d{4})-(\d{2})", 2)
    return F.try_make_timestamp_ntz(
        year.try_cast("int"),
        month.try_cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )


def late_rows_report(raw: DataFrame) -> DataFrame:
    """Per file: pickups before, within and after the month its name carries."""
    start = file_month_start()
    pickup = F.col("tpep_pickup_datetime")
    framed = raw.select(
        SOURCE_FILE,
        pickup.alias("pickup"),
        start.alias("month_start"),
        F.add_months(start, 1).cast("timestamp_ntz").alias("next_month"),
    )
    p = F.col("pickup")
    return framed.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p >= F.col("month_start")) & (p < F.col("next_month"))).alias("in_month_rows"),
        F.count_if(p < F.col("month_start")).alias("earlier_rows"),
        F.count_if(p >= F.col("next_month")).alias("later_rows"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
    )


# What a total is made of.
CHARGES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "Airport_fee", "cbd_congestion_fee",
]
# Half a cent: smaller gaps are rounding.
GAP = 0.005


def charge_audit(raw: DataFrame) -> DataFrame:
    """Per file and payment type: how far totals differ from the sum of their charges.

    ``raw`` has all ``CHARGES``; a NULL charge counts as 0. Rows without a
    total, or with an amount that is NaN or infinite, are only counted.
    """
    amounts = [F.col(c) for c in ("total_amount", *CHARGES)]
    odd = [F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(False)) for c in amounts]
    unknown = reduce(Column.__or__, odd, amounts[0].isNull())
    gap = amounts[0] - reduce(Column.__add__, [F.coalesce(c, F.lit(0.0)) for c in amounts[1:]])
    rows = raw.select(SOURCE_FILE, "payment_type", unknown.alias("unknown"), F.when(~unknown, gap).alias("gap"))
    return rows.groupBy(SOURCE_FILE, "payment_type").agg(
        F.count("*").alias("trips"),
        F.count_if("unknown").alias("unknown"),
        F.count_if(F.abs("gap") > GAP).alias("unexplained"),
        F.coalesce(F.sum(F.when(F.col("gap") > GAP, F.col("gap"))), F.lit(0.0)).alias("missing_charges"),
        F.coalesce(F.sum(F.when(F.col("gap") < -GAP, -F.col("gap"))), F.lit(0.0)).alias("excess_charges"),
    )


def filter_outliers(clean: DataFrame, **bounds) -> DataFrame:
    """Clean rows inside the modelling bounds (all strict; NULL or NaN drops)."""
    return clean.where(all_pass(outlier_rules(**bounds)))


def column_profile(raw: DataFrame, where=None) -> DataFrame:
    """Non-null, null and NaN counts of every column, in one aggregation pass.

    ``where`` (a boolean Column) restricts the profile to matching rows.
    """
    if where is not None:
        raw = raw.where(where)
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
    row = raw.agg(*aggs)
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("non_null"),
            (F.col("__rows") - F.col(f"n{i}")).alias("null_count"),
            F.col(f"x{i}").alias("nan_count"),
        )
        for i, f in enumerate(fields)
    ]
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def code_value_counts(raw: DataFrame, columns: list[str] = CODE_COLUMNS) -> DataFrame:
    """Frequency of each distinct value (NULL included) of each code column.

    One scan: every row is expanded to (column, value) pairs and counted with
    partial aggregation before the shuffle, so output size, not input size,
    bounds what moves.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return (
        raw.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
