"""How trip measures are distributed: against each other, and over any span of months."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCATTER_MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
# Cells per measure; one more holds everything at or above the top.
CELLS = 50
# Share of a measure's values, in percent, that its top has to reach.
TOP_PERCENT = 99
# Size of a quantile sketch; ranks are then off by about 0.2% of all trips, and not at all for up to this many trips.
SKETCH_SIZE = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def measure_tops(fact: DataFrame, measures: list[str] = SCATTER_MEASURES) -> dict[str, float]:
    """The smallest value of each measure that at least 99% of its values don't exceed; NULL and NaN aren't values.

    Equal values are counted first, so what is put in order is every different value once.
    """
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    counts = fact.select(F.inline(each)).where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("measure", "value").count()
    group = Window.partitionBy("measure")
    enough = 100 * F.sum("count").over(group.orderBy("value")) >= TOP_PERCENT * F.sum("count").over(group)
    tops = counts.select("measure", "value", enough.alias("enough")).where("enough").groupBy("measure").agg(F.min("value").alias("top"))
    return {r.measure: r.top for r in tops.collect()}


def measure_scatter(fact: DataFrame, measures: list[str] = SCATTER_MEASURES) -> DataFrame:
    """Trips per cell of every two measures, over all trips: the data behind a scatter plot of any size.

    Returns ``x``, ``y``, ``x_cell``, ``y_cell``, where the cells begin
    (``x_start``, ``y_start``) and ``trips``. Cells part the range from 0 to a
    measure's top; larger values lie in the last cell, negative ones in the
    first. A trip without one of the two values is left out of that pair.
    """
    tops = measure_tops(fact, measures)
    measures = [m for m in measures if m in tops]
    if len(measures) < 2:
        return fact.sparkSession.createDataFrame([], "x string, y string, x_cell int, y_cell int, x_start double, y_start double, trips long")

    def cell(m: str):
        value, top = F.col(m).cast("double"), tops[m]
        inside = F.when(value >= top, CELLS).otherwise(F.greatest(F.lit(0), F.floor(CELLS * value / top))) if top > 0 else F.lit(0)
        return F.when(value.isNotNull() & ~F.isnan(value), inside).cast("int").alias(m)

    # Trips that agree in all cells are counted as one before they are counted for each pair.
    counted = fact.select(*map(cell, measures)).groupBy(*measures).agg(F.count("*").alias("trips"))
    start = lambda m: F.col(m) * tops[m] / CELLS
    pairs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("x_cell"), F.col(y).alias("y_cell"),
                      start(x).alias("x_start"), start(y).alias("y_start")) for x, y in combinations(measures, 2)]
    each = counted.select(F.inline(F.array(*pairs)), "trips").where("x_cell is not null and y_cell is not null")
    return each.groupBy("x", "y", "x_cell", "y_cell", "x_start", "y_start").agg(F.sum("trips").alias("trips"))


def monthly_fare_sketches(fact: DataFrame) -> DataFrame:
    """Trips and a mergeable sketch of their totals per pickup zone and month (its first day)."""
    month = F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month")
    return fact.groupBy("PULocationID", month.alias("month")).agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("total_amount", SKETCH_SIZE).alias("sketch"))


def fares_by_span(sketches: DataFrame) -> DataFrame:
    """Trips and quantiles of their totals per pickup zone and span of months, from :func:`monthly_fare_sketches`.

    A span runs from one month that occurs to the same or a later one
    (``first_month``, ``last_month``). The trips themselves aren't read.
    """
    months = F.array(*[F.lit(r[0]) for r in sketches.select("month").distinct().orderBy("month").collect()]).cast("array<date>")
    firsts, lasts = F.filter(months, lambda m: m <= F.col("month")), F.filter(months, lambda m: m >= F.col("month"))
    each = sketches.withColumn("first_month", F.explode(firsts)).withColumn("last_month", F.explode(lasts))
    merged = each.groupBy("PULocationID", "first_month", "last_month").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUANTILES.values())))
    return merged.select("PULocationID", "first_month", "last_month", "trips", found.alias("found")).select(
        "PULocationID", "first_month", "last_month", "trips", *[F.col("found")[i].alias(name) for i, name in enumerate(QUANTILES)])
