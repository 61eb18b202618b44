"""Exact medians per group from counts of distinct values.

``percentile`` or a window over the rows would put a whole group in one task.
Here equal values are counted first, with partial sums before the shuffle, and
the middle is found among those counts. A group then costs as many rows as it
has different values: meter readings come in hundredths of a mile and whole
seconds, so a busy zone pair has thousands, however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_group_medians(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``keys`` + ``median_<value>`` per group; NULL and NaN values are ignored.

    The median of an even count is the mean of the two middle values. A group
    without any value in any of the columns gives no row.
    """
    measures = F.array(*[F.struct(F.lit(v).alias("__measure"), F.col(v).cast("double").alias("__v")) for v in values])
    counted = (
        df.select(*keys, F.inline(measures))
        .where(F.col("__v").isNotNull() & ~F.isnan("__v"))
        .groupBy(*keys, "__measure", "__v")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    group = Window.partitionBy(*keys, "__measure")
    ranked = counted.withColumns({"__upto": F.sum("__n").over(group.orderBy("__v")), "__all": F.sum("__n").over(group)})

    def at_rank(measure: str, rank):
        here = (rank > F.col("__upto") - F.col("__n")) & (rank <= F.col("__upto"))
        return F.max(F.when((F.col("__measure") == measure) & here, F.col("__v")))

    # Middle ranks (1-based): equal for an odd count, adjacent for an even one.
    low, high = F.floor((F.col("__all") + 1) / 2), F.floor(F.col("__all") / 2) + 1
    return ranked.groupBy(*keys).agg(*[((at_rank(v, low) + at_rank(v, high)) / 2).alias(f"median_{v}") for v in values])
