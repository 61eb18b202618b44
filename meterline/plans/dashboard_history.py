"""The dashboard's figures after every load, kept up to date from what each load changed.

Figures are sums, so the trips a load added count for and those it removed
count against the figures before it; the fact itself isn't read again. Money
is summed in decimals, which add up exactly in any order and can be taken away
without leaving a trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.timecols import weekday_name
from meterline.session import path_exists

_SUMS = ["trips", "revenue", "tips", "endless_revenue", "endless_tips"]


def _report_members() -> Column:
    """One (report, member) for each figure that a trip counts in."""
    members = {
        "all": F.lit("all"), "hour": F.hour("tpep_pickup_datetime"), "weekday": weekday_name("tpep_pickup_datetime"),
        "pickup_zone": F.col("PULocationID"), "dropoff_zone": F.col("DOLocationID"), "vendor": F.col("VendorID"),
        "rate": F.col("RatecodeID"), "payment": F.col("payment_type"),
    }
    return F.array(*[F.struct(F.lit(name).alias("report"), member.cast("string").alias("member")) for name, member in members.items()])


def _amount(column: str) -> tuple[Column, Column]:
    """An amount as a decimal of nine places, and 1 or -1 in its place if it is infinite; null and NaN are 0."""
    value = F.when(F.isnan(column), 0.0).otherwise(F.coalesce(column, F.lit(0.0)))
    endless = F.abs(value) == float("inf")
    return F.when(endless, 0.0).otherwise(value).cast("decimal(28,9)"), F.when(endless, F.signum(value)).otherwise(0).cast("int")


def trip_figures(changes: DataFrame) -> DataFrame:
    """Sums per ``report`` and ``member`` over trips that were added, less those over trips that were removed."""
    sign = F.when(F.col("change") == "added", 1).otherwise(-1)
    (revenue, endless_revenue), (tips, endless_tips) = _amount("total_amount"), _amount("tip_amount")
    each = changes.select(sign.alias("trips"), (sign * revenue).cast("decimal(28,9)").alias("revenue"), (sign * tips).cast("decimal(28,9)").alias("tips"),
                          (sign * endless_revenue).alias("endless_revenue"), (sign * endless_tips).alias("endless_tips"), F.inline(_report_members()))
    return _added_up(each)


def _added_up(figures: DataFrame) -> DataFrame:
    money = {"revenue", "tips"}
    return figures.groupBy("report", "member").agg(*[F.sum(c).cast("decimal(38,9)" if c in money else "long").alias(c) for c in _SUMS])


def record_load(spark: SparkSession, root: str, load: int, changes: DataFrame) -> None:
    """Store the figures of load number ``load`` from those of the load before it and the trips it changed.

    ``changes`` has the fact's trip columns and ``change``, 'added' or
    'removed'. Recording a load again replaces its figures; earlier loads stay as they are.
    """
    figures = trip_figures(changes)
    if load > 1:
        figures = _added_up(figures.unionByName(spark.read.parquet(f"{root}/figures/load={load - 1}").select(*figures.columns)))
    figures.where("trips > 0").coalesce(1).write.mode("overwrite").parquet(f"{root}/figures/load={load}")


def load_figures(spark: SparkSession, root: str) -> DataFrame:
    """Figures of all loads recorded at ``root``: ``load``, ``report``, ``member``, ``trips``, ``revenue`` and ``tips``."""
    if not path_exists(spark, f"{root}/figures"):
        return spark.createDataFrame([], "load int, report string, member string, trips long, revenue double, tips double")
    money = lambda c: F.when(F.col(f"endless_{c}") == 0, F.col(c).cast("double")).otherwise(F.col(f"endless_{c}") * float("inf")).alias(c)
    return spark.read.parquet(f"{root}/figures").select("load", "report", "member", "trips", money("revenue"), money("tips"))
