"""Route-level operators: modes, served stops, stop patterns, lengths and speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.route_types import route_type_name
from tramline.graph.iterate import materialize
from tramline.operators.common import equal_width_histogram, top_k
from tramline.operators.geo import located_stops
from tramline.operators.timetable import distinct_calls


def route_type_names(routes: DataFrame) -> DataFrame:
    """Every route with its mode name (null for codes without one)."""
    return routes.select("route_id", "route_type",
                         route_type_name("route_type").alias("route_type_name"))


def route_type_counts(routes: DataFrame) -> DataFrame:
    """Routes per non-null type with the mode name and the share of typed routes."""
    counts = (routes.where(F.col("route_type").isNotNull())
              .groupBy("route_type").agg(F.count(F.lit(1)).alias("num_routes")))
    total = counts.agg(F.sum("num_routes").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "route_type", route_type_name("route_type").alias("route_type_name"),
        "num_routes", (F.col("num_routes") / F.col("_total")).alias("share"))


def feed_summary(spark, agency: DataFrame | None, routes: DataFrame | None,
                 stops: DataFrame | None, trips: DataFrame | None,
                 stop_times: DataFrame | None) -> DataFrame:
    """One row of table row counts; a column whose table is absent is null."""
    row = spark.range(1).select()
    for name, df in (("num_agencies", agency), ("num_routes", routes), ("num_stops", stops),
                     ("num_trips", trips), ("num_stop_times", stop_times)):
        if df is None:
            row = row.withColumn(name, F.lit(None).cast("bigint"))
        else:
            row = row.crossJoin(df.agg(F.count(F.lit(1)).alias(name)))
    return row


def route_stops(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct (route_id, stop_id) served; calls of unknown trips are skipped."""
    return (stop_times.select("trip_id", "stop_id")
            .join(trips.select("trip_id", "route_id"), "trip_id")
            .where(F.col("route_id").isNotNull() & F.col("stop_id").isNotNull())
            .select("route_id", "stop_id").distinct())


def trip_patterns(stop_times: DataFrame) -> DataFrame:
    """Each trip's ordered list of stop ids; a call repeated at one sequence counts once.

    One shuffle by ``trip_id`` serves both the de-duplication window and the
    grouping; a trip's calls are few, so each collected list is small.
    """
    calls = distinct_calls(stop_times.select("trip_id", "stop_sequence", "stop_id"))
    return (calls.groupBy("trip_id")
            .agg(F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id"))).alias("calls"))
            .select("trip_id", F.col("calls.stop_id").alias("pattern")))


def route_patterns(stop_times: DataFrame, trips: DataFrame,
                   route_ids: list[str] | None = None) -> DataFrame:
    """Distinct ordered stop lists per route with the number of trips following each."""
    trip_dim = trips.select("trip_id", "route_id").where(F.col("route_id").isNotNull())
    st = stop_times
    if route_ids is not None:
        trip_dim = trip_dim.where(F.col("route_id").isin(list(route_ids)))
        st = st.join(trip_dim.select("trip_id"), "trip_id", "left_semi")
    return (trip_patterns(st).join(trip_dim, "trip_id")
            .groupBy("route_id", "pattern").agg(F.count(F.lit(1)).alias("num_trips")))


def route_geometries(stop_times: DataFrame, trips: DataFrame, stops: DataFrame,
                     route_ids: list[str] | None = None) -> DataFrame:
    """Ordered coordinates of each route pattern's located stops; at least two points."""
    patterns = route_patterns(stop_times, trips, route_ids).select("route_id", "pattern")
    points = located_stops(stops).select("stop_id", F.col("stop_lat").alias("lat"),
                                         F.col("stop_lon").alias("lon"))
    exploded = patterns.select("route_id", "pattern",
                               F.posexplode("pattern").alias("pos", "stop_id"))
    return (exploded.join(points, "stop_id")
            .groupBy("route_id", "pattern")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "lat", "lon"))).alias("pts"))
            .select("route_id", "pattern",
                    F.transform("pts", lambda p: F.struct(p["lat"].alias("lat"),
                                                          p["lon"].alias("lon"))).alias("points"))
            .where(F.size("points") > 1))


def route_lengths(segments: DataFrame, trips: DataFrame) -> DataFrame:
    """A route's length: the largest sum of segment km over its trips."""
    # Counting known distances in the aggregate (rather than filtering rows
    # first) keeps the distance join a left join with the small pair table on
    # the build side.
    trip_len = (segments.groupBy("trip_id")
                .agg(F.sum("distance_km").alias("length_km"),
                     F.count("distance_km").alias("_known"))
                .where(F.col("_known") > 0).drop("_known"))
    return (trip_len.join(trips.select("trip_id", "route_id"), "trip_id")
            .where(F.col("route_id").isNotNull())
            .groupBy("route_id").agg(F.max("length_km").alias("length_km")))


def route_length_histogram(segments: DataFrame, trips: DataFrame, bins: int = 20) -> DataFrame:
    """Route lengths in equal-width bins."""
    # One row per route: small, and written once so the histogram's two passes
    # do not recompute the segments.
    lengths = materialize(segments.sparkSession, route_lengths(segments, trips), "route-lengths")
    return equal_width_histogram(lengths, "length_km", bins, "lower_km", "upper_km",
                                 "num_routes")


def route_speeds(segments: DataFrame, trips: DataFrame) -> DataFrame:
    """Total km over total hours per route, over segments that have a speed."""
    return (segments.where(F.col("speed_kmh").isNotNull())
            .join(trips.select("trip_id", "route_id"), "trip_id")
            .where(F.col("route_id").isNotNull())
            .groupBy("route_id")
            .agg(F.try_divide(F.sum("distance_km"),
                              F.sum(F.col("travel_time_minutes") / 60.0)).alias("speed_kmh")))


def top_routes_by_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the most trips."""
    counts = (trips.where(F.col("route_id").isNotNull())
              .groupBy("route_id").agg(F.count(F.lit(1)).alias("num_trips")))
    return top_k(counts, [F.desc("num_trips"), F.asc("route_id")], k, ["route_id", "num_trips"])


def top_routes_by_stops(stop_times: DataFrame, trips: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the highest mean number of calls per trip."""
    calls = (distinct_calls(stop_times.select("trip_id", "stop_sequence"))
             .groupBy("trip_id").agg(F.count(F.lit(1)).alias("n_calls")))
    per_route = (calls.join(trips.select("trip_id", "route_id")
                            .where(F.col("route_id").isNotNull()), "trip_id")
                 .groupBy("route_id").agg(F.avg("n_calls").alias("mean_calls")))
    return top_k(per_route, [F.desc("mean_calls"), F.asc("route_id")], k,
                 ["route_id", "mean_calls"])
