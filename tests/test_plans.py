"""Physical plan checks: pushed filters, no broadcast of the fact, no Python in reports."""
from meterline.plans import dashboard, warehouse


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_report_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(dashboard.trips_by_hour(spark, sf001))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan
