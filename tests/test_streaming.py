import tempfile

from compare import assert_same_rows
from meterline.operators.cleaning import clean_trips
from meterline.operators.warehouse import build_fact
from meterline.schemas import RAW_TRIP_SCHEMA
from meterline.sources.trips import conform_to
from meterline.streaming import jobs, trips
from meterline.streaming.trips import zone_day_partials
from rows import trip, trips_df


def test_stream_restart_adds_nothing(spark, sf001):
    first = jobs.stream_ingest_trips(spark, sf001).count()
    again = jobs.stream_ingest_trips(spark, sf001).count()
    assert first == again


def test_running_aggregates_match_reference_sql(spark, sf001):
    assert_same_rows(jobs.stream_hourly_trip_counts(spark, sf001), jobs.STREAM_HOURLY_TRIP_COUNTS_SQL, sf001)
    assert_same_rows(jobs.stream_zone_day_revenue(spark, sf001), jobs.STREAM_ZONE_DAY_REVENUE_SQL, sf001)


def test_stream_picks_up_a_file_arriving_later(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    feed = f"{work}/feed"
    raw = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    months = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    raw.where(raw.source_file == months[0]).write.parquet(f"{feed}/a")
    sources = [(f"{feed}/a", "*.parquet")]
    trips.run_trip_ingest(spark, sources, f"{work}/out", f"{work}/ck")
    n1 = trips.streamed_fact(spark, f"{work}/out").count()
    # The next month's file arrives, with a third of its rows repeated.
    second = raw.where(raw.source_file == months[1])
    second.unionByName(second.limit(second.count() // 3)).write.mode("append").parquet(f"{feed}/a")
    trips.run_trip_ingest(spark, sources, f"{work}/out", f"{work}/ck")
    streamed = trips.streamed_fact(spark, f"{work}/out")
    assert streamed.count() > n1
    two_months = conform_to(raw.where(raw.source_file.isin(months[:2])), RAW_TRIP_SCHEMA)
    expected = build_fact(clean_trips(two_months))
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0


def test_a_micro_batch_is_not_held_in_the_cache(spark, tmp_path, monkeypatch):
    held = []
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = cached()
    monkeypatch.setattr(trips, "zone_day_partials", lambda added: held.append(cached() - before) or zone_day_partials(added))
    trips.process_micro_batch(trips_df(spark, [trip(), trip(fare_amount=-1.0)]), 0, str(tmp_path))
    assert held == [set()]
    assert trips.streamed_fact(spark, str(tmp_path)).count() == trips.streamed_quarantine(spark, str(tmp_path)).count() == 1
