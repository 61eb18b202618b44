import math

import pytest
from meterline.plans import quoting


def test_quotes_are_given_exactly_for_valid_requests(spark, sf001):
    quotes = quoting.quote_fares(spark, sf001).collect()
    requests = spark.read.parquet(f"{sf001}/fare_requests.parquet").select("request_id").distinct().count()
    assert len(quotes) == requests
    for q in quotes:
        assert q.is_valid == (len(q.errors) == 0)
        assert (q.predicted_fare is not None) == q.is_valid
        assert ("no_route" in q.errors) == (q.trip_distance is None or q.duration is None)
        if q.is_valid:
            assert math.isfinite(q.predicted_fare)
