"""Trip file sources and sinks.

Monthly trip files drift in schema: a later feed stores passenger_count and
RatecodeID as double, spells ``airport_fee`` in lower case and adds columns.
Neither ``mergeSchema`` nor one explicit read schema can read such files
together, so files whose types agree are scanned together and conformed by name
to the trip schema, and these scans are unioned.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import RAW_TRIP_SCHEMA, SOURCE_FILE

_LONG_LIMIT = 2.0**63  # one more than the largest bigint


def whole_number_as_long(c: Column) -> Column:
    """Double to bigint when the value is a whole number in range, else NULL."""
    return F.when(
        ~F.isnan(c) & (c % F.lit(1.0) == F.lit(0.0)) & (c >= F.lit(-_LONG_LIMIT)) & (c < F.lit(_LONG_LIMIT)),
        c.cast("bigint"),
    )


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by case-insensitive name, cast to its types.

    Missing columns become typed NULLs; extra columns are dropped. Fractional
    or non-finite doubles headed for an integral column become NULL instead
    of being truncated; everything else is carried unchanged.
    """
    by_name = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for target in schema.fields:
        source = by_name.get(target.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        c = F.col(f"`{source.name}`")
        integral = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
        if source.dataType == target.dataType:
            pass
        elif isinstance(source.dataType, (T.DoubleType, T.FloatType)) and isinstance(target.dataType, integral):
            c = whole_number_as_long(c).try_cast(target.dataType)
        else:
            c = c.try_cast(target.dataType)
        columns.append(c.alias(target.name))
    return df.select(columns)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Every data file under ``path`` as a full URI, by Spark's own rule for hidden files, whatever its name."""
    plain = spark.read.schema("_ string").option("recursiveFileLookup", "true").parquet(path)
    return sorted(plain.inputFiles())


# The last part of a path that ends in a month: a monthly file, or the folder that holds its parts.
_MONTHLY_NAME = r"^.*/([^/]*\d{4}-\d{2}\.parquet)(?:/.*)?$"


def _merged_scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    rows = _plain_scan(spark, paths)
    if SOURCE_FILE in rows.columns:
        return rows
    return rows.withColumn(SOURCE_FILE, F.nullif(F.regexp_extract("_metadata.file_path", _MONTHLY_NAME, 1), F.lit("")))


def _plain_scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true")
    try:
        return reader.parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # No file lies in the folder itself: every month has a folder of its own.
        return reader.option("recursiveFileLookup", "true").parquet(*paths)


def _readable_together(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Scans of ``paths``, one for each run of files whose column types agree.

    Spark reads all footers in one parallel job and merges them. Only where
    types conflict are the files halved, in name order, so a schema revision
    costs a few more such jobs, however many files there are.
    """
    try:
        return [_merged_scan(spark, paths)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        files = [file for path in paths for file in data_files(spark, path)] if len(paths) == 1 else paths
        if len(files) == 1:
            raise
        middle = len(files) // 2
        return _readable_together(spark, files[:middle]) + _readable_together(spark, files[middle:])


def read_trip_months(spark: SparkSession, paths: list[str], schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """All rows of the given trip files or folders, conformed to ``schema``.

    A folder may hold months of several schema versions. One scan per run of
    files that can be read together, then ``unionByName``; repeated rows stay
    repeated and no value is altered beyond the type conformance. Where files
    have no ``source_file`` column, it is taken from the month in their path.
    """
    parts = [conform_to(part, schema) for part in _readable_together(spark, paths)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_trips(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions_dynamic(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions that ``df`` carries; others stay as they were.

    No shuffle by partition value: a month can hold a large share of all
    rows, and hashing on it would hand that month to a single task. Each task
    writes its own rows to whichever partitions they fall in.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
