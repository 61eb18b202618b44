"""Structured Streaming ingest of monthly trip files, with running aggregates.

Trip files are read as file streams, one per feed (a folder and file pattern
per schema version), conformed to the trip schema, and handed to
``foreachBatch`` one micro-batch at a time. Each micro-batch is processed as
a batch job:

1. rejected rows go to ``quarantine/epoch=<n>``;
2. clean rows are typed, keyed and de-duplicated with a map-side partial
   merge, so even a batch made mostly of copies of one trip is collapsed
   before any shuffle;
3. trips already appended by earlier micro-batches are removed with an anti
   join on (pickup month, key), reading only the months this batch touches;
4. the new trips go to ``fact_trips/epoch=<n>``, and per-batch partial sums
   of the running aggregates to ``hourly/epoch=<n>`` and ``zone_day/epoch=<n>``;
5. a marker ``committed/epoch=<n>`` is written last.

Every write replaces its epoch folder, and the stream's checkpoint re-runs an
unfinished epoch on restart with the same input files, so a stop at any
point neither loses nor duplicates a trip. Readers see committed epochs only.
The store of earlier trips is the fact itself, so no state grows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.rules import cleaning_rules, failed_rule_names
from meterline.operators.cleaning import REJECTED_COLUMNS, clean_trips
from meterline.operators.warehouse import FACT_COLUMNS, build_fact
from meterline.schemas import RAW_TRIP_SCHEMA
from meterline.session import path_exists
from meterline.sources.trips import conform_to


def trip_file_stream(
    spark: SparkSession, sources: list[tuple[str, str]], max_bytes_per_trigger: int = 8 << 30
) -> DataFrame:
    """Conformed raw trip rows from file streams, one per (folder, file glob) feed.

    Each feed is one schema version; its schema is taken from the footers of
    the files present when the stream starts. A micro-batch takes files of
    each feed up to ``max_bytes_per_trigger``, and one at least.
    """
    streams = []
    for folder, glob in sources:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
        raw = (
            spark.readStream.schema(schema)
            .option("pathGlobFilter", glob)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(folder)
        )
        streams.append(conform_to(raw, RAW_TRIP_SCHEMA))
    result = streams[0]
    for s in streams[1:]:
        result = result.unionByName(s)
    return result


def _pickup_month():
    return F.date_format("tpep_pickup_datetime", "yyyy-MM")


def _committed(spark: SparkSession, base: str, table: str) -> DataFrame | None:
    """Rows of ``table`` from finished micro-batches; None before the first."""
    if not path_exists(spark, f"{base}/committed") or not path_exists(spark, f"{base}/{table}"):
        return None
    finished = spark.read.parquet(f"{base}/committed").select("epoch")
    stored = spark.read.option("basePath", f"{base}/{table}").parquet(f"{base}/{table}")
    return stored.join(finished, "epoch", "left_semi")


def process_micro_batch(batch: DataFrame, epoch: int, base: str) -> None:
    """Append one micro-batch of conformed raw rows to the fact, quarantine and aggregates.

    The files are read again for each use: unpacked, a batch is many times
    their size, and a task would take its whole share of it from the cache.
    """
    spark = batch.sparkSession
    rejected = batch.withColumn("failed_rules", failed_rule_names(cleaning_rules())).where(
        F.size("failed_rules") > 0
    )
    rejected.select(*REJECTED_COLUMNS, "failed_rules").write.mode("overwrite").parquet(
        f"{base}/quarantine/epoch={epoch}"
    )
    clean = clean_trips(batch)
    new = build_fact(clean).withColumn("pickup_month", _pickup_month())
    earlier = _committed(spark, base, "fact_trips")
    if earlier is not None:
        months = [r[0] for r in clean.select(_pickup_month()).distinct().collect()]
        keys = earlier.where((F.col("epoch") < epoch) & F.col("pickup_month").isin(months))
        new = new.join(keys.select("pickup_month", "id"), ["pickup_month", "id"], "left_anti")
    new.write.mode("overwrite").partitionBy("pickup_month").parquet(f"{base}/fact_trips/epoch={epoch}")
    added = spark.read.parquet(f"{base}/fact_trips/epoch={epoch}")
    hourly_partials(added).write.mode("overwrite").parquet(f"{base}/hourly/epoch={epoch}")
    zone_day_partials(added).write.mode("overwrite").parquet(f"{base}/zone_day/epoch={epoch}")
    marker = spark.createDataFrame([(epoch,)], "epoch_written int")
    marker.write.mode("overwrite").parquet(f"{base}/committed/epoch={epoch}")


def hourly_partials(trips: DataFrame) -> DataFrame:
    """Trips and revenue per whole clock hour of pickup, for one batch of new trips."""
    # window() keeps TIMESTAMP_NTZ wall-clock hours; no session time zone applies.
    hour = F.window("tpep_pickup_datetime", "1 hour").start
    return trips.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def zone_day_partials(trips: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pickup zone and pickup date, for one batch of new trips."""
    return trips.groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )


def start_trip_ingest(
    spark: SparkSession,
    sources: list[tuple[str, str]],
    base: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream writing under ``base``; progress is kept in ``checkpoint``.

    With ``available_now`` the stream processes every file present and
    stops; otherwise it keeps watching the feeds for new files.
    """
    rows = trip_file_stream(spark, sources)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        process_micro_batch(batch, epoch, base)

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_trip_ingest(spark: SparkSession, sources: list[tuple[str, str]], base: str, checkpoint: str) -> None:
    """Process all files present now, then stop; safe to call again after a stop."""
    start_trip_ingest(spark, sources, base, checkpoint).awaitTermination()


def streamed_fact(spark: SparkSession, base: str) -> DataFrame | None:
    """All committed trips appended by the stream, in fact-table columns."""
    fact = _committed(spark, base, "fact_trips")
    return None if fact is None else fact.select(*FACT_COLUMNS)


def streamed_quarantine(spark: SparkSession, base: str) -> DataFrame | None:
    rejected = _committed(spark, base, "quarantine")
    return None if rejected is None else rejected.select(*REJECTED_COLUMNS, "failed_rules")


def running_hourly_trip_counts(spark: SparkSession, base: str) -> DataFrame | None:
    """Current hourly figures: the committed per-batch partial sums, merged."""
    partials = _committed(spark, base, "hourly")
    if partials is None:
        return None
    return partials.groupBy("window_start").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").alias("revenue")
    )


def running_zone_day_revenue(spark: SparkSession, base: str) -> DataFrame | None:
    """Current per zone and date figures: the committed per-batch partial sums, merged."""
    partials = _committed(spark, base, "zone_day")
    if partials is None:
        return None
    return partials.groupBy("PULocationID", "pickup_date").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.sum("tips").alias("tips"),
    )
