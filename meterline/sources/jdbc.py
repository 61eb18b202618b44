"""Relational database sink and source for the warehouse tables.

The warehouse can be copied into a database that dashboards query directly.
Writes replace a table's contents (``truncate`` keeps its definition and
grants); reads split a numeric or date key into ranges so that executors
fetch in parallel instead of one connection pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Replace the contents of ``table`` with ``df``."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int = 16,
) -> DataFrame:
    """Read ``table`` (or a ``(query) AS t`` subquery), in parallel when a partition column is given."""
    reader = spark.read.option("preferTimestampNTZ", "true")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.jdbc(url, table, properties=properties or {})


def export_warehouse(fact: DataFrame, dim_time: DataFrame, url: str, properties: dict[str, str] | None = None):
    """Replace ``fact_trips`` and ``dim_time`` in the database; errors propagate."""
    write_jdbc(fact, url, "fact_trips", properties)
    write_jdbc(dim_time, url, "dim_time", properties)
