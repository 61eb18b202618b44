"""Trip distance and duration for quote requests: stored router replies and trip history.

The road router is not called from Spark. Its stored replies are parsed in
bulk, and where no usable reply exists, the median distance and duration of
past trips between the same two zones stand in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.timecols import minutes_between
from meterline.operators.features import distinct_requests
from meterline.operators.quantiles import exact_group_medians
from meterline.operators.warehouse import UNKNOWN_ZONE_IDS
from meterline.session import reliable_checkpoint

METRES_PER_MILE = 1609.34


def route_features(responses: DataFrame) -> DataFrame:
    """Per request: the latest reply's code, and miles and minutes of its first route.

    A body counts only when it is valid JSON (a truncated body is rejected as
    a whole, not read in part). The latest reply per request is chosen with a
    grouped ``max`` over a struct, which merges partial results, so a
    request with many retries never needs one task to hold all of them.
    """
    body = F.try_parse_json(F.col("body"))
    code = F.try_variant_get(body, "$.code", "string")
    n_routes = F.size(F.try_variant_get(body, "$.routes", "array<variant>"))
    distance = F.try_variant_get(body, "$.routes[0].distance", "double")
    duration = F.try_variant_get(body, "$.routes[0].duration", "double")
    usable = (F.col("http_status") == 200) & (code == "Ok") & (n_routes > 0)
    replies = responses.select(
        "request_id",
        "fetched_at",
        code.alias("code"),
        F.when(usable, distance / F.lit(METRES_PER_MILE)).alias("miles"),
        F.when(usable, duration / F.lit(60.0)).alias("minutes"),
    ).withColumn("has_values", (F.col("miles").isNotNull() & F.col("minutes").isNotNull()).cast("int"))
    # The whole reply is the ordering key after (fetched_at, has_values), so
    # even two replies with the same arrival time resolve the same way on
    # every run.
    latest = replies.groupBy("request_id").agg(
        F.max(F.struct("fetched_at", "has_values", "code", "miles", "minutes")).alias("r")
    )
    return latest.select("request_id", "r.code", "r.miles", "r.minutes")


def zone_pair_history(fact: DataFrame) -> DataFrame:
    """Trips and exact median distance and minutes per (pickup zone, dropoff zone)."""
    trips = fact.select(
        "PULocationID",
        "DOLocationID",
        "trip_distance",
        minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("minutes"),
    )
    counts = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    medians = exact_group_medians(trips, ["PULocationID", "DOLocationID"], ["trip_distance", "minutes"])
    return counts.join(medians, ["PULocationID", "DOLocationID"], "left").select(
        "PULocationID",
        "DOLocationID",
        "trips",
        F.col("median_trip_distance").alias("median_distance"),
        F.col("median_minutes").alias("median_minutes"),
    )


def _valid_manual(c: str):
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x >= 0)


def estimate_routes(requests: DataFrame, routes: DataFrame, zones: DataFrame, history: DataFrame) -> DataFrame:
    """Distance and duration per distinct request: manual values, else the reply, else history.

    ``zones`` is the output of ``locate_zones``; ``history`` of ``zone_pair_history``.
    """
    distinct = distinct_requests(requests).select(
        "request_id", "manual_mode", "manual_distance", "manual_duration"
    )
    pairs = history.select(
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        "median_distance",
        "median_minutes",
    )
    joined = (
        distinct.join(routes.select("request_id", "miles", "minutes"), "request_id", "left")
        .join(zones.select("request_id", "pu_location_id", "do_location_id"), "request_id", "left")
        .join(pairs, ["pu_location_id", "do_location_id"], "left")
    )
    manual = F.coalesce(F.col("manual_mode"), F.lit(False)) & _valid_manual("manual_distance") & _valid_manual(
        "manual_duration"
    )
    routed = F.col("miles").isNotNull() & F.col("minutes").isNotNull()
    known = F.col("median_distance").isNotNull() & F.col("median_minutes").isNotNull()
    source = F.when(manual, "manual").when(routed, "route").when(known, "history")
    return joined.select(
        "request_id",
        F.when(manual, F.col("manual_distance"))
        .when(routed, F.col("miles"))
        .when(known, F.col("median_distance"))
        .alias("trip_distance"),
        F.when(manual, F.col("manual_duration"))
        .when(routed, F.col("minutes"))
        .when(known, F.col("median_minutes"))
        .alias("duration"),
        source.alias("source"),
    )


def quicker_chains(newest: DataFrame, following: DataFrame, routes: DataFrame) -> DataFrame:
    """The best one-leg extension of ``newest`` per pair of zones, where it beats the pair's route in ``routes``.

    Every route meets every leg that starts where it ends, hundreds of chains a
    pair. Legs and routes are no more than pairs of zones, so they are
    broadcast, and a zone's chains are made and compared in the task that
    holds its routes: only the routes themselves are shuffled.
    """
    tasks = newest.sparkSession.sparkContext.defaultParallelism
    longer = newest.repartition(tasks, "PULocationID").withColumnRenamed("DOLocationID", "via").join(F.broadcast(following), "via")
    longer = longer.where(F.col("PULocationID") != F.col("to")).select("PULocationID", F.col("to").alias("DOLocationID"), F.struct(
        (F.col("route.minutes") + F.col("more")).alias("minutes"), (F.col("route.distance") + F.col("further")).alias("distance")).alias("found"))
    so_far = routes.select("PULocationID", "DOLocationID", F.col("route.minutes").alias("to_beat"))
    quicker = longer.join(F.broadcast(so_far), ["PULocationID", "DOLocationID"], "left").where(
        F.col("to_beat").isNull() | (F.col("found.minutes") < F.col("to_beat")))
    return quicker.groupBy("PULocationID", "DOLocationID").agg(F.min("found").alias("found"))


def chained_routes(history: DataFrame) -> DataFrame:
    """Minutes and distance between any two zones that known zone pairs connect, however many it takes.

    ``history`` comes from :func:`zone_pair_history`. A pair with trips of its
    own (``known``) keeps its own medians; any other gets the quickest chain of
    known pairs. Zones that are no places are left out. Each round extends only
    the routes that the last one found or made quicker, so it ends with the
    longest quickest chain; there are never more routes than pairs of zones.
    """
    places = lambda c: ~F.col(c).isin(*UNKNOWN_ZONE_IDS)
    legs = history.where(places("PULocationID") & places("DOLocationID") & (F.col("PULocationID") != F.col("DOLocationID"))).select(
        "PULocationID", "DOLocationID", F.col("median_minutes").alias("minutes"), F.col("median_distance").alias("distance"))
    legs = reliable_checkpoint(legs)
    pair = ["PULocationID", "DOLocationID"]
    # Of equally quick chains the shorter one counts.
    route = F.struct("minutes", "distance").alias("route")
    routes = newest = legs.select(*pair, route)
    following = legs.select(F.col("PULocationID").alias("via"), F.col("DOLocationID").alias("to"), F.col("minutes").alias("more"), F.col("distance").alias("further"))
    while not newest.isEmpty():
        best = quicker_chains(newest, following, routes)
        both = reliable_checkpoint(routes.join(best, pair, "full").withColumn(
            "better", F.col("found").isNotNull() & (F.col("route").isNull() | (F.col("found.minutes") < F.col("route.minutes")))))
        routes = both.select(*pair, F.when(F.col("better"), F.col("found")).otherwise(F.col("route")).alias("route"))
        newest = routes.join(both.where("better").select(*pair), pair, "left_semi")
    own = legs.select(*pair, F.lit(True).alias("known"), F.struct("minutes", "distance").alias("own"))
    found = routes.join(own, pair, "left").withColumn("route", F.coalesce("own", "route"))
    return found.select(*pair, F.coalesce("known", F.lit(False)).alias("known"), "route.minutes", "route.distance")
