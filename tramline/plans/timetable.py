"""Runnable timetable, route and map queries over a feed directory.

Each function takes a session and a directory holding the feed tables
(``<table>.parquet``) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.graph.iterate import materialize
from tramline.operators import calendar as cal, geo, headways, routes as rt, timetable as tt
from tramline.sources.feed import input_version, load_feed, read_table


def _tables(spark: SparkSession, feed_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, feed_dir, n) for n in names)


def normalize_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Arrival and departure as service-day and clock seconds, for every call."""
    (st,) = _tables(spark, feed_dir, "stop_times")
    return tt.normalize_times(st)


def rush_hour_flag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Arrival hour and rush-hour flag of every call."""
    (st,) = _tables(spark, feed_dir, "stop_times")
    return tt.rush_hour_flag(st)


def time_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Period-of-day label of every call."""
    (st,) = _tables(spark, feed_dir, "stop_times")
    return tt.time_period(st)


def terminal_stop_flags(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First- and last-stop flags of every call."""
    (st,) = _tables(spark, feed_dir, "stop_times")
    return tt.terminal_stop_flags(st)


def stop_event_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every call widened with trip, route and stop attributes and derived features."""
    st, trips, routes, stops = _tables(spark, feed_dir, "stop_times", "trips", "routes", "stops")
    return tt.stop_event_features(st, trips, routes, stops)


_DISTANCES: dict[tuple, DataFrame] = {}


def stop_pair_distances(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Geodesic km of every distinct consecutive stop pair, written once per session while the tables stay as they are."""
    key = input_version(spark, feed_dir, "stop_times", "stops")
    if key not in _DISTANCES:
        _DISTANCES[key] = materialize(spark, segment_distances(spark, feed_dir), "stop-pair-distances")
    return _DISTANCES[key]


def trip_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Timed stop-to-stop segments with minutes, km and km/h."""
    st, stops = _tables(spark, feed_dir, "stop_times", "stops")
    return tt.trip_segments(st, stops, stop_pair_distances(spark, feed_dir))


def segment_distances(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Geodesic km of every distinct consecutive stop pair."""
    st, stops = _tables(spark, feed_dir, "stop_times", "stops")
    return tt.segment_distances(st, stops)


def segment_speeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Speed of every timed segment."""
    return tt.segment_speeds(trip_segments(spark, feed_dir))


def travel_time_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Overall segment count and mean minutes, km and km/h."""
    return tt.travel_time_summary(trip_segments(spark, feed_dir))


def rush_hour_slowest_routes(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k routes with the longest mean rush-hour segment time."""
    st, trips = _tables(spark, feed_dir, "stop_times", "trips")
    return tt.rush_hour_slowest_routes(st, trips, k)


def route_type_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mode name of every route."""
    (routes,) = _tables(spark, feed_dir, "routes")
    return rt.route_type_names(routes)


def route_type_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Routes per mode with their share."""
    (routes,) = _tables(spark, feed_dir, "routes")
    return rt.route_type_counts(routes)


def feed_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts of agency, routes, stops, trips and stop_times."""
    feed = load_feed(spark, feed_dir, tables=("agency", "routes", "stops", "trips", "stop_times"))
    return rt.feed_summary(spark, feed.agency, feed.routes, feed.stops, feed.trips,
                           feed.stop_times)


def located_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops with coordinates, as labelled map points."""
    (stops,) = _tables(spark, feed_dir, "stops")
    return geo.located_stops(stops)


def network_center(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean position of the located stops."""
    (stops,) = _tables(spark, feed_dir, "stops")
    return geo.network_center(stops)


def route_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct stops served by each route."""
    st, trips = _tables(spark, feed_dir, "stop_times", "trips")
    return rt.route_stops(st, trips)


def route_patterns(spark: SparkSession, feed_dir: str,
                   route_ids: list[str] | None = None) -> DataFrame:
    """Distinct ordered stop lists per route with trip counts."""
    st, trips = _tables(spark, feed_dir, "stop_times", "trips")
    return rt.route_patterns(st, trips, route_ids)


def route_geometries(spark: SparkSession, feed_dir: str,
                     route_ids: list[str] | None = None) -> DataFrame:
    """Coordinate lines of each route pattern."""
    st, trips, stops = _tables(spark, feed_dir, "stop_times", "trips", "stops")
    return rt.route_geometries(st, trips, stops, route_ids)


def route_length_histogram(spark: SparkSession, feed_dir: str, bins: int = 20) -> DataFrame:
    """Route lengths in equal-width bins."""
    (trips,) = _tables(spark, feed_dir, "trips")
    return rt.route_length_histogram(trip_segments(spark, feed_dir), trips, bins)


def route_speeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Commercial speed of each route."""
    (trips,) = _tables(spark, feed_dir, "trips")
    return rt.route_speeds(trip_segments(spark, feed_dir), trips)


def top_routes_by_trips(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k routes with the most trips."""
    (trips,) = _tables(spark, feed_dir, "trips")
    return rt.top_routes_by_trips(trips, k)


def top_routes_by_stops(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k routes with the most calls per trip on average."""
    st, trips = _tables(spark, feed_dir, "stop_times", "trips")
    return rt.top_routes_by_stops(st, trips, k)


def service_day_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Services and trips running on each service date of the calendar."""
    trips = read_table(spark, feed_dir, "trips")
    calendar = read_table(spark, feed_dir, "calendar", required=False)
    calendar_dates = read_table(spark, feed_dir, "calendar_dates", required=False)
    return cal.service_day_trips(trips, calendar, calendar_dates)


def route_headways(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Departures and the gaps between them, for each service date, route, direction and stop."""
    st, trips = _tables(spark, feed_dir, "stop_times", "trips")
    calendars = (read_table(spark, feed_dir, t, required=False) for t in ("calendar", "calendar_dates"))
    return headways.route_headways(st, trips, cal.active_services(*calendars))
