"""Number rows without gaps, in many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers, about.
_RUN = 20_000


def number_rows(df: DataFrame, name: str, by: list[str], spread: Column, rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each group ``by``.

    ``spread`` is a hash that differs from row to row; it deals each group's
    rows to runs, whose sizes are summed to give every run its first number.
    So even a single group is numbered by many tasks. ``rows`` is about how
    many rows there are. Equal hashes follow each other in any order, so only
    rows that are alike may share one.
    """
    dealt = df.withColumns({"_spread": spread, "_run": F.pmod(spread, F.lit(max(1, rows // _RUN)))})
    run = [*by, "_run"]
    before = Window.partitionBy(*by).orderBy("_run")
    firsts = dealt.groupBy(*run).count().select(*run, (F.sum("count").over(before) - F.col("count")).alias("_first"))
    within = F.row_number().over(Window.partitionBy(*run).orderBy("_spread")) - 1
    return dealt.withColumn("_at", within).join(firsts, run).withColumn(name, F.col("_first") + F.col("_at")).drop(
        "_spread", "_run", "_first", "_at")
