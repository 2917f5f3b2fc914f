"""Stop events, stop-to-stop segments and their time, distance and speed.

Physical plan in brief: ``stop_times`` is shuffled once by ``trip_id``; the
de-duplication, terminal flags and next-call pairing are windows over that one
partitioning, and the join to ``trips`` reuses it. ``routes`` and ``stops``
are dimension tables that Catalyst broadcasts when their size is under the
broadcast threshold. Distances are computed once per distinct stop pair (a
table bounded by the network, not by the timetable) and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramline.functions.geodesic import with_geodesic_km
from tramline.operators.common import top_k
from tramline.functions.route_types import route_type_name
from tramline.functions.times import (RUSH_HOURS, clock_seconds, hour_of_clock, with_gtfs_seconds,
                                      rush_hour_flag as rush_flag_expr,
                                      time_period as time_period_expr)


def _trip_order():
    return Window.partitionBy("trip_id").orderBy("stop_sequence")


def _trip():
    return Window.partitionBy("trip_id")


def with_times(stop_times: DataFrame) -> DataFrame:
    """Add service-day seconds, wrapped clock seconds, arrival hour and its labels."""
    return (with_gtfs_seconds(stop_times, {"arrival_seconds": "arrival_time",
                                           "departure_seconds": "departure_time"})
            .withColumn("arrival_clock", clock_seconds("arrival_seconds"))
            .withColumn("departure_clock", clock_seconds("departure_seconds"))
            .withColumn("hour", hour_of_clock("arrival_clock"))
            .withColumn("is_rush_hour", rush_flag_expr("hour"))
            .withColumn("time_period", time_period_expr("hour")))


def normalize_times(stop_times: DataFrame) -> DataFrame:
    """Every call with its times as service-day seconds and as wrapped clock seconds."""
    return with_times(stop_times).select(
        "trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time",
        "arrival_seconds", "departure_seconds", "arrival_clock", "departure_clock")


def rush_hour_flag(stop_times: DataFrame) -> DataFrame:
    """Every call with the hour of its wrapped arrival and the rush-hour flag."""
    return with_times(stop_times).select("trip_id", "stop_sequence", "stop_id", "hour",
                                         "is_rush_hour")


def time_period(stop_times: DataFrame) -> DataFrame:
    """Every call with its arrival hour and period-of-day label."""
    return with_times(stop_times).select("trip_id", "stop_sequence", "hour", "time_period")


def with_terminal_flags(stop_times: DataFrame, first_stop: str = "one") -> DataFrame:
    """Add ``is_first_stop`` and ``is_last_stop`` (a window over each trip).

    ``first_stop='one'`` marks sequence 1 as first, so trips numbered from 0
    or in tens get a wrong first stop or none; ``'min'`` marks the trip's
    lowest sequence instead.
    """
    seq = F.col("stop_sequence")
    if first_stop == "one":
        first = F.when(seq.isNotNull(), (seq == 1).cast("int"))
    elif first_stop == "min":
        first = F.when(seq.isNotNull(), (seq == F.min(seq).over(_trip())).cast("int"))
    else:
        raise ValueError(f"first_stop must be 'one' or 'min', not {first_stop!r}")
    last = F.when(seq.isNotNull(), (seq == F.max(seq).over(_trip())).cast("int"))
    return stop_times.withColumn("is_first_stop", first).withColumn("is_last_stop", last)


def terminal_stop_flags(stop_times: DataFrame, first_stop: str = "one") -> DataFrame:
    """Every call flagged as its trip's first and last stop."""
    return with_terminal_flags(stop_times, first_stop).select(
        "trip_id", "stop_sequence", "stop_id", "is_first_stop", "is_last_stop")


def call_features(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, first_stop: str = "one") -> DataFrame:
    """Every call with its times, labels, terminal flags, route and mode; unknown trips and routes leave nulls."""
    # The flags window shuffles by trip first, so the time parsing runs after
    # that shuffle, spread over its partitions rather than over the scan's.
    return with_route(with_times(with_terminal_flags(stop_times, first_stop)), trips, routes)


def with_route(calls: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the route and mode of each call's trip; unknown trips and routes leave nulls."""
    return (calls.join(trips.select("trip_id", "route_id"), "trip_id", "left")
            .join(routes.select("route_id", "route_type"), "route_id", "left")
            .withColumn("route_type_name", route_type_name("route_type")))


def stop_event_features(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                        stops: DataFrame, first_stop: str = "one") -> DataFrame:
    """Every call widened with trip, route and stop attributes and derived features.

    Left joins keep calls whose trip, route or stop is unknown, with nulls.
    """
    stop_dim = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon")
    return (call_features(stop_times, trips, routes, first_stop)
            .join(stop_dim, "stop_id", "left")
            .select("trip_id", "stop_id", "stop_sequence", "route_id", "route_type",
                    "stop_name", "stop_lat", "stop_lon", "arrival_seconds",
                    "departure_seconds", "hour", "is_rush_hour", "time_period", "route_type_name",
                    "is_first_stop", "is_last_stop"))


def distinct_calls(stop_times: DataFrame) -> DataFrame:
    """Calls with a trip id, one per (trip_id, stop_sequence).

    Rows that share trip and sequence are copies of one call, so the first of
    them in the trip's order is kept. This is a window over the trip, so the
    result stays partitioned by ``trip_id`` for later trip-level work.
    """
    return (stop_times.where(F.col("trip_id").isNotNull())
            .withColumn("_prev_seq", F.lag("stop_sequence").over(_trip_order()))
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("stop_sequence")))
            .drop("_prev_seq"))


def consecutive_calls(stop_times: DataFrame) -> DataFrame:
    """Pairs of consecutive calls of each trip, whatever their times.

    Calls are ordered by ``stop_sequence`` within ``trip_id``; a call repeated
    at the same sequence is a copy and counts once. One shuffle by trip.
    Each call's times are parsed once, after that shuffle and before the
    pairing, so a filter on the seconds reads a column instead of parsing
    again. Columns: trip_id, from/to stop id and sequence, departure and
    arrival text and seconds.
    """
    calls = with_gtfs_seconds(
        distinct_calls(stop_times.select("trip_id", "stop_sequence", "stop_id",
                                         "arrival_time", "departure_time")),
        {"departure_seconds": "departure_time", "arrival_seconds": "arrival_time"})
    nxt = {c: F.lead(c).over(_trip_order())
           for c in ("stop_id", "stop_sequence", "arrival_time", "arrival_seconds")}
    return (calls
            .select("trip_id",
                    F.col("stop_id").alias("from_stop_id"),
                    nxt["stop_id"].alias("to_stop_id"),
                    F.col("stop_sequence").alias("from_stop_sequence"),
                    nxt["stop_sequence"].alias("to_stop_sequence"),
                    "departure_time",
                    nxt["arrival_time"].alias("arrival_time"),
                    "departure_seconds",
                    nxt["arrival_seconds"].alias("arrival_seconds"))
            .where(F.col("to_stop_sequence").isNotNull()))


def pair_distances(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """Geodesic km for each distinct (from_stop_id, to_stop_id) in ``pairs``."""
    distinct_pairs = pairs.select("from_stop_id", "to_stop_id").distinct()
    coords = stops.select("stop_id", "stop_lat", "stop_lon")
    located = (distinct_pairs
               .join(coords.toDF("from_stop_id", "lat1", "lon1"), "from_stop_id", "left")
               .join(coords.toDF("to_stop_id", "lat2", "lon2"), "to_stop_id", "left"))
    return with_geodesic_km(located, "lat1", "lon1", "lat2", "lon2").select(
        "from_stop_id", "to_stop_id", "distance_km")


def segment_distances(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Distance of every distinct ordered pair of consecutive stops, timed or not."""
    return pair_distances(consecutive_calls(stop_times), stops)


def timed_segments(stop_times: DataFrame) -> DataFrame:
    """Consecutive-call pairs whose departure and next arrival both parse, with minutes."""
    return (consecutive_calls(stop_times)
            .where(F.col("departure_seconds").isNotNull() & F.col("arrival_seconds").isNotNull())
            .withColumn("travel_time_minutes",
                        (F.col("arrival_seconds") - F.col("departure_seconds")) / 60.0))


def speed_kmh(distance_km: str = "distance_km", minutes: str = "travel_time_minutes"):
    """km/h when distance is above 0 and time is positive, else null."""
    km, mins = F.col(distance_km), F.col(minutes)
    return F.when((km > 0) & (mins > 0), km / (mins / 60.0))


def trip_segments(stop_times: DataFrame, stops: DataFrame, distances: DataFrame | None = None) -> DataFrame:
    """Timed stop-to-stop segments with travel time, distance and speed.

    ``distances`` may hold the result of :func:`segment_distances`. Without it
    the timetable is paired twice: for the segments and for their stop pairs.
    """
    segs = timed_segments(stop_times)
    dist = pair_distances(segs, stops) if distances is None else distances
    return (segs.join(dist, ["from_stop_id", "to_stop_id"], "left")
            .withColumn("speed_kmh", speed_kmh())
            .select("trip_id", "from_stop_id", "to_stop_id", "from_stop_sequence",
                    "to_stop_sequence", "departure_time", "arrival_time",
                    "travel_time_minutes", "distance_km", "speed_kmh"))


def segment_speeds(segments: DataFrame) -> DataFrame:
    """Speed of every timed segment."""
    return segments.select(
        "trip_id", "from_stop_sequence", "to_stop_sequence", "distance_km",
        "travel_time_minutes", "speed_kmh")


def travel_time_summary(segments: DataFrame) -> DataFrame:
    """One row: segment count and mean minutes, km and km/h, each skipping its nulls."""
    return segments.agg(F.count(F.lit(1)).alias("num_segments"),
                        F.avg("travel_time_minutes").alias("mean_travel_time_minutes"),
                        F.avg("distance_km").alias("mean_distance_km"),
                        F.avg("speed_kmh").alias("mean_speed_kmh"))


def rush_hour_slowest_routes(stop_times: DataFrame, trips: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the longest mean segment time among rush-hour departures."""
    segs = timed_segments(stop_times).where(
        hour_of_clock(clock_seconds("departure_seconds")).isin(*RUSH_HOURS))
    per_route = (segs.join(trips.select("trip_id", "route_id")
                           .where(F.col("route_id").isNotNull()), "trip_id")
                 .groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("num_segments"),
                      # Whole seconds add up alike in any order, so equal means stay equal.
                      (F.avg(F.col("arrival_seconds") - F.col("departure_seconds")) / 60.0)
                      .alias("mean_travel_time_minutes")))
    return top_k(per_route, [F.desc("mean_travel_time_minutes"), F.asc("route_id")], k,
                 ["route_id", "num_segments", "mean_travel_time_minutes"])

